"""Lines that many documents share, dropped from every document that holds them.

Menus, licence notes and the like repeat line by line over a corpus. A line is known by its key: white
space stripped at both ends, A-Z in lower case. Only hashes of keys are shuffled and counted, never the
lines themselves. The places of the lines to drop are then gathered for each document and its other lines
joined again. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import stored

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at both ends and with A-Z in lower case; other letters stay."""
    bare = F.btrim(line, F.lit(BLANKS))
    is_ascii = F.octet_length(bare) == F.char_length(bare)
    return F.when(is_ascii, F.lower(bare)).otherwise(F.translate(bare, ascii_uppercase, ascii_lowercase))


def _two_hashes(*columns: Column, names: tuple[str, str]) -> list[Column]:
    """128 bits, since 64 would give chance matches among the lines of a very large corpus."""
    return [F.xxhash64(*columns).alias(names[0]), F.xxhash64(F.lit(1), *columns).alias(names[1])]


def _without(lines: Column, places: Column) -> Column:
    """The array without the elements at the given places (from 0, ascending): the slices between them."""
    starts = F.concat(F.array(F.lit(0)), F.transform(places, lambda p: p + 1))
    ends = F.concat(places, F.array(F.size(lines)))
    return F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a)))


def drop_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", least_documents: int = 10,
                      least_chars: int = 1) -> DataFrame:
    """``docs`` with the lines of ``text`` dropped whose keys are found in ``least_documents`` or more documents.

    ``n_lines`` (before dropping) and ``n_dropped`` follow; columns of ``docs`` with these names are replaced.
    Keys of fewer than ``least_chars`` code points, so empty lines, always stay. A null or empty text has one
    empty line and comes out empty. A document is one value of ``key``: its repeated rows count once, each
    losing the same lines, and rows without a key count as one document.
    """
    row = _two_hashes(F.col(key), F.col(text), names=("__row1", "__row2"))
    whole = F.coalesce(F.col(text), F.lit(""))
    keyed = (docs.select(*row, F.col(key).alias("doc"), F.posexplode(F.split(whole, "\n")).alias("place", "line"))
             .withColumn("line", line_key(F.col("line"))).where(F.char_length("line") >= least_chars))
    lines = stored(keyed.select("__row1", "__row2", "doc", "place",
                                *_two_hashes(F.col("line"), names=("line1", "line2"))), "line-hashes")
    # a line that is in every document is first spread by document, then counted within each task
    shared = (lines.select("line1", "line2", "doc").distinct()
              .groupBy("line1", "line2").count().where(F.col("count") >= least_documents))
    dropped = (lines.join(shared, ["line1", "line2"], "left_semi").groupBy("__row1", "__row2")
               .agg(F.array_sort(F.collect_set("place")).alias("__places")))

    new = ("n_lines", "n_dropped")
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in (*new, text.lower())]
    split = docs.select(*kept, *row, F.split(whole, "\n").alias("__lines"))
    places = F.coalesce(F.col("__places"), F.array().cast("array<int>"))
    out = split.join(dropped, ["__row1", "__row2"], "left")
    return out.select(
        *[F.array_join(_without(F.col("__lines"), places), "\n").alias(c) if c.lower() == text.lower()
          else F.col(f"`{c}`") for c in docs.columns if c.lower() not in new],
        F.size("__lines").cast("bigint").alias("n_lines"), F.size(places).cast("bigint").alias("n_dropped"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document had and lost, and the hash of the text that is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
