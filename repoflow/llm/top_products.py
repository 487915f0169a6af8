"""Exact search for the largest inner products, by buckets of vectors of similar length.

An inner product is the two lengths times a cosine. Once a query has k scores, a bucket's longest vector
gives the least cosine that could still matter there. If that is above one, the bucket is skipped. If it
is high, the query's largest coordinates rule vectors out; else only their lengths do. What is left is
verified by exact integer products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns, stored

BUCKET_ROWS = 4096
QUERY_ROWS = 8192
#: From this local cosine threshold on, coordinates prune more than they cost.
COORDINATES_FROM = 0.5
#: Room for rounding in the pruning bounds.
SLACK = 1e-9


def integers(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """A list column as an integer matrix of ``size`` columns; shorter vectors end in zeros."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(flat.offsets.to_numpy())
    if (lengths == size).all():
        return flat.flatten().to_numpy().reshape(len(flat), size)
    out = np.zeros((len(flat), size), np.int64)
    out[np.arange(size) < lengths[:, None]] = flat.flatten().to_numpy()
    return out


def candidates(unit: np.ndarray, lengths: np.ndarray, query: np.ndarray, length: float, least: float) -> np.ndarray:
    """Rows of a bucket whose product with ``query`` may reach ``least``; ``unit`` has its vectors at length one."""
    longest = lengths.max()
    if least <= 0 or length == 0:
        return np.arange(len(lengths))
    local = least / (length * max(longest, SLACK)) - SLACK
    if local > 1:
        return np.zeros(0, int)
    rows = np.flatnonzero(lengths * length >= least * (1 - SLACK))
    if local >= COORDINATES_FROM:
        direction = query / length
        for c in np.argsort(-np.abs(direction))[:4]:
            reach = np.sqrt(max(0.0, (1 - local ** 2) * (1 - direction[c] ** 2))) + SLACK
            # a cosine above the threshold also lies within reach of this coordinate from above
            low = local * direction[c] - reach if direction[c] > 0 else -1.0
            high = local * direction[c] + reach if direction[c] < 0 else 1.0
            rows = rows[(unit[rows, c] >= low) & (unit[rows, c] <= high)]
    return rows


def top_products(vectors: DataFrame, queries, k: int = 10, vector: str = "x", key: str = "vec_id") -> DataFrame:
    """For each row of ``vectors`` for which ``queries`` holds, the ``k`` other rows with the largest
    inner products: query_id, rank from 1, vec_id, score. Ties go to the smaller key.

    ``vector`` holds arrays of whole numbers. Rows without a key or vector take no part. Repeated rows
    are rows of their own. Scores are exact below 2**63.
    """
    squares = F.aggregate("x", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = (vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(vector).cast("array<bigint>").alias("x"),
                           queries.alias("asks"))
            .where("vec_id is not null and x is not null").withColumn("length", F.sqrt(squares)))
    count, size = rows.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    buckets = max(1, -(-count // BUCKET_ROWS))
    rows = rows.repartitionByRange(buckets, "length", F.xxhash64("vec_id"))
    rows = stored(rows.withColumns({"bucket": F.spark_partition_id(), "row": F.monotonically_increasing_id()}),
                  "length-buckets")
    longest = rows.orderBy(F.desc("length"), "row").limit(BUCKET_ROWS).select("row", "x").toArrow()
    first, first_rows = integers(longest["x"], size), longest["row"].to_numpy()

    def start():  # k scores of the longest vectors give each query a threshold
        def make(xs: pa.Array, row: pa.Array) -> list:
            least = np.full(len(row), -np.inf)
            if len(first_rows) > k:
                for i, (q, own) in enumerate(zip(integers(xs, size), row.to_numpy())):
                    least[i] = np.partition((first @ q)[first_rows != own], -k)[-k]
            return [least]
        return make

    asked = append_columns(rows.where("asks").drop("asks", "bucket"), ["x", "row"], "least double", start)
    asked = stored(asked, "queries")
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    asked = (asked.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
             .withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))))
    held = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    names = ["row", "query_id", "vec_id", "score"]

    def search(own, asking):
        found = [np.zeros((0, 4), np.int64)]
        if own.num_rows and asking.num_rows:
            x, lengths, ids, at = integers(own["x"], size), own["length"].to_numpy(), own["vec_id"].to_numpy(), own["row"].to_numpy()
            unit = x / np.maximum(lengths, SLACK)[:, None]
            for q, length, least, row, query in zip(integers(asking["x"], size), *(asking[c].to_numpy() for c in (
                    "length", "least", "row", "vec_id"))):
                near = candidates(unit, lengths, q, length, least)
                near = near[at[near] != row]
                scores = x[near] @ q
                best = np.lexsort([ids[near], -scores])[:k]
                found.append(np.stack([np.full(len(best), row), np.full(len(best), query), ids[near][best], scores[best]], axis=1))
        return pa.table(list(np.concatenate(found).T), names=names)

    cells = (held.select("bucket", "part", "row", "vec_id", "x", "length").groupBy("bucket", "part")
             .cogroup(asked.select("bucket", "part", "row", "vec_id", "x", "length", "least").groupBy("bucket", "part"))
             .applyInArrow(search, "row bigint, query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(vector: str, steps: int = 1024):
    """A vector column as whole numbers floor(steps * x); null if it is null or holds a null or
    non-finite component."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(v, lambda x: F.floor(F.lit(steps) * x.cast("double"))))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest integer inner products of every hundredth embedding with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("x", quantised("embedding"))
    return top_products(vectors, F.col("vec_id") % 100 == 0)
