"""The best documents for each item of a set of queries, by their terms: a search turned around.

The items are indexed instead of the documents: for each term, the items that have it. Every task holds this
index and streams its documents through it. A document's terms give it a score for every item that shares
one, and each item keeps a heap of its best documents so far. The heaps of all tasks are merged at the end. So
the documents are never shuffled, and what leaves a task doesn't grow with its number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from repoflow.llm.columns import text_bytes
from repoflow.operators.ranking import top_k

#: Text of the items indexed at once. More items are searched for in further passes over the documents.
INDEX_BYTES = 1 << 24

_INSIDE = {ord(c) for c in ascii_letters + digits} | set(range(0x80, 0x100))
_FOLD = bytes(c if c in _INSIDE else ord(" ") for c in range(256)).translate(
    bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode()))


def terms(text: bytes) -> list[bytes]:
    """The runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case."""
    return text.translate(_FOLD).split()


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[bytes]:
    data, ends = text_bytes(batch.column(column))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield data[a:b].tobytes()


def item_blocks(items: DataFrame, text: str, key: str, most: int) -> Iterator[tuple[list, dict[bytes, np.ndarray]]]:
    """Blocks of items with about ``most`` bytes of text: their keys, and for each term the places of its items.

    Rows that repeat a key are one item with the terms of all of them.
    """
    keys, postings, size = [], {}, 0
    for row in items.select(F.col(key).alias("k"), F.col(text).alias("t")).orderBy("k").toLocalIterator():
        if not keys or row.k != keys[-1]:
            if size > most:
                yield keys, {t: np.array(sorted(p)) for t, p in postings.items()}
                keys, postings, size = [], {}, 0
            keys.append(row.k)
        found = (row.t or "").encode()
        size += len(found)
        for term in terms(found):
            postings.setdefault(term, set()).add(len(keys) - 1)
    if keys:
        yield keys, {t: np.array(sorted(p)) for t, p in postings.items()}


def _counts(docs: DataFrame, known: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with any term, all their terms, and for each known term the documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having, total, n = Counter(), 0, 0
        for batch in batches:
            for text in _texts(batch, 0):
                found = terms(text)
                total += len(found)
                n += bool(found)
                having.update(known.intersection(found))
        yield pa.RecordBatch.from_arrays([pa.array([None, *having], pa.binary()), pa.array([n, *having.values()], pa.int64()),
                                          pa.array([total] + [0] * len(having), pa.int64())], ["term", "n", "total"])

    rows = (docs.select("t").mapInArrow(count, "term binary, n bigint, total bigint")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect())
    having = {bytes(r.term): r.n for r in rows if r.term is not None}
    n, total = next(((r.n, r.total) for r in rows if r.term is None), (0, 0))
    return n, total, having


def _search(docs: DataFrame, keys: list, postings: dict[bytes, np.ndarray], k: int) -> DataFrame:
    """Each task's ``k`` best documents for each item: columns item, doc, score."""
    n_docs, n_terms, having = _counts(docs, set(postings))
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in having.items()}
    schema = StructType.fromDDL("item int, doc bigint, score bigint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in keys]
        least = np.ones(len(keys), np.int64)  # what a document must score to enter an item's heap
        for batch in batches:
            for doc, text in zip(batch.column(1).to_pylist(), _texts(batch, 0)):
                found = terms(text)
                shared = Counter(filter(weights.__contains__, found))
                if not shared or doc is None:
                    continue
                length = 10 + 90 * len(found) * n_docs // n_terms
                worth = [weights[t] * (1_000_000_000 * tf // (1000 * tf + 8 * length)) for t, tf in shared.items()]
                having_term = [postings[t] for t in shared]
                scores = np.zeros(len(keys), np.int64)
                np.add.at(scores, np.concatenate(having_term), np.repeat(worth, [len(p) for p in having_term]))
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = best[item], (int(scores[item]), -doc)  # of equal scores the smaller id is better
                    if len(heap) < k:
                        heappush(heap, entry)
                    else:
                        heappushpop(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        rows = [(item, -doc, score) for item, heap in enumerate(best) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 3, [pa.int32(), pa.int64(), pa.int64()])], schema.names)

    return docs.mapInArrow(search, schema)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id",
                   item_text: str = "text", item_key: str = "item_id", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """For each item its ``k`` documents of the highest score above 0: ``item_key``, rank, ``key``, score.

    A term weighs more the fewer documents have it, and counts for less the longer the document is and the more
    often it has occurred there before. Equal scores are ranked by the smaller key, an integer.

    Null and empty texts have no terms: such items get no rows, and such documents are in none. Each row of
    ``docs`` is a document, also where a key repeats; rows without a key count, but aren't ranked. Rows that
    repeat an item's key are one item.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(text).alias("t"), F.col(key).cast("bigint").alias("d"))
    item_type = items.schema[item_key].dataType
    out = spark.createDataFrame([], StructType([
        StructField(item_key, item_type), StructField("rank", IntegerType()), StructField(key, LongType()),
        StructField("score", LongType())]))
    for keys, postings in item_blocks(items, item_text, item_key, index_bytes):
        found = _search(rows, keys, postings, k)
        # Two steps, so that the heaps of very many tasks for one item needn't meet in one place.
        order = [F.desc("score"), F.asc("doc")]
        some = top_k(found.withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(64))), ["item", "part"], order, k)
        best = top_k(some.drop("rank"), ["item"], order, k)
        names = spark.createDataFrame(list(enumerate(keys)), StructType([
            StructField("item", IntegerType()), StructField(item_key, item_type)]))
        out = out.union(best.join(names, "item").select(item_key, F.col("rank").cast("int"), F.col("doc"), "score"))
    return out


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
