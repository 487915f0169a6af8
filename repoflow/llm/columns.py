"""Text columns as numpy bytes, and table functions that append columns batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repoflow.session import new_output_dir

#: Bytes of text worked on at once, so that numpy's temporary arrays stay small.
SLICE_BYTES = 1 << 21
#: Bytes of rows that Spark sends to Python at once. Executors and their Python workers hold several such batches.
BATCH_BYTES = 1 << 22


def send_small_batches(spark: SparkSession) -> None:
    """Bound batches by their bytes: ten thousand texts, Spark's usual bound, may take any amount of memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a column end to end, and the ends: text i lies in
    ``data[ends[i]:ends[i + 1]]``. A null text is empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8), ends.astype(np.int64)


def slices(ends: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most ``most`` bytes together; a longer text is alone."""
    first, n = 0, len(ends) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def append_columns(df: DataFrame, inputs: list[str], schema: str,
                   start: Callable[[], Callable[..., list]]) -> DataFrame:
    """``df`` with the columns of ``schema`` appended, computed from the columns ``inputs``.

    ``start`` runs once a task and returns a function from Arrow arrays to a list of arrays. Columns
    of ``df`` named like new ones (in any case) are replaced. Python gets each column once.
    """
    send_small_batches(df.sparkSession)
    new = StructType.fromDDL(schema)
    kept = [c for c in df.columns if c.lower() not in {f.name.lower() for f in new}]
    sent = kept + [c for c in inputs if c not in kept]
    source = df.select(*[F.col(f"`{c}`").alias(f"__{i}") for i, c in enumerate(sent)])
    out = StructType([df.schema[c] for c in kept] + list(new))
    places = [sent.index(c) for c in inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            if batch.num_rows:
                made = make(*[batch.column(i) for i in places])
                yield pa.RecordBatch.from_arrays(
                    batch.columns[:len(kept)] + [x if isinstance(x, pa.Array) else pa.array(x) for x in made],
                    names=out.names)

    return source.mapInArrow(run, out)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which ends its lineage."""
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``__node``, their place in ``group`` by ``order`` from 0, and ``__size``, the group's number of rows.

    Rows are sorted over all tasks by ranges, so no group has to fit into one. What precedes a task's part
    of a group is counted from one row for each task and group.
    """
    by = [group, *order]
    spread = stored(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                    .withColumn("__at", F.monotonically_increasing_id()), "numbered")
    spread = spread.withColumn("__part", F.shiftright("__at", 33))
    runs = spread.groupBy(group, "__part").agg(F.min("__at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    runs = runs.select(group, "__part", F.sum("n").over(whole).alias("__size"), (
        F.col("first") - F.sum("n").over(whole.orderBy("__part")) + F.col("n")).alias("shift"))
    return (spread.join(runs, [group, "__part"])
            .withColumn("__node", F.col("__at") - F.col("shift")).drop("__at", "__part", "shift"))


def held_out(key: str, folds: int):
    """Whether crc32 of the key's decimal text falls into the fold kept out of training."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == 2, F.lit(False))
