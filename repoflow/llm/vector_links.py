"""Near-duplicate vectors found through a pivot-permutation index.

A sample of the vectors serves as reference points, the pivots. Each vector is described by its nearest
pivots in order. Inverted lists hold, for every two pivots, the vectors that have both among their
nearest, so vectors meet exactly when they share at least two pivots. The cosine of every such pair is
then verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns, stored
from repoflow.llm.links import components, meetings, spanning, unit_blocks

PIVOTS = 128
NEAREST = 5
LEAST_COSINE = 0.93
#: Pivots lie further apart than this cosine, so that a dense group does not take many of them.
PIVOT_COSINE = 0.8


def matrix(column: pa.Array | pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """A list column without nulls, and with lists of one length, as a matrix."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def usable(vector: str):
    """Whether a vector column holds a non-empty vector of finite components that is not all zero."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` vectors at length one, out of the eight times as many with the smallest hashes."""
    sample = vectors.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(8 * pivots).toArrow()
    points = [np.array(x, np.float64) for x in sample["v"].to_pylist()]
    size = max(map(len, points), default=0)
    points = np.array([np.pad(p, (0, size - len(p))) for p in points]).reshape(len(points), size)
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
    chosen: list[int] = []
    for i, point in enumerate(points):
        if len(chosen) < pivots and not (points[chosen] @ point > PIVOT_COSINE).any():
            chosen.append(i)
    return points[chosen]


def near_links(vectors: DataFrame, least: float = LEAST_COSINE, pivots: int = PIVOTS,
               nearest: int = NEAREST) -> DataFrame:
    """From distinct vectors (node, label, v, copies): ``links``, how many other vectors, copies
    included, each node is linked to, and rows (node, root) that join the same nodes as all links."""
    points = choose_pivots(vectors, pivots)

    def start():
        def make(column: pa.Array) -> list:
            rows = []
            for v in column.to_pylist():  # vectors of other lengths than the pivots' are cut or padded
                rows.append(np.pad(np.array(v[:points.shape[1]], np.float64), (0, max(0, points.shape[1] - len(v)))))
            order = np.argsort(-(np.array(rows) @ points.T), axis=1, kind="stable")[:, :max(2, nearest)]
            return [pa.array(np.sort(order, axis=1).tolist(), pa.list_(pa.int32()))]
        return make

    indexed = append_columns(vectors, ["v"], "near array<int>", start)
    both = F.flatten(F.transform("near", lambda p: F.transform(
        F.filter("near", lambda q: q > p), lambda q: F.struct(p.alias("p"), q.alias("q")))))
    both = F.when(F.size("near") > 1, both).otherwise(F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q"))))
    posted = (indexed.withColumn("pair", F.explode(both))
              .withColumn("list", F.struct("label", F.size("v"), "pair")))
    dealt = meetings(posted.select("node", "v", "copies", "near", "pair", "list"), "list", "node")

    def compare(batches):
        for block in unit_blocks(batches):
            unit = block["unit"].to_numpy()
            for rows in np.split(np.arange(len(unit)), np.flatnonzero(unit[1:] != unit[:-1]) + 1):
                part = block.slice(rows[0], len(rows))
                v = matrix(part["v"])
                v /= np.abs(v).max(axis=1, keepdims=True)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                linked = v @ v.T >= least
                np.fill_diagonal(linked, False)
                if not linked.any():
                    continue
                # each pair counts in one unit only: the list of the first two pivots that it shares,
                # and of two slices only the pairs between them
                own, same = part["own_slice"].to_numpy(), part["one_slice"].to_numpy(zero_copy_only=False)
                counted = linked & ((own[:, None] != own[None, :]) | same[:, None])
                near, pair = matrix(part["near"], np.int64), part["pair"][0].as_py()
                if near.shape[1] > 1:
                    upto = np.zeros((len(near), max(points.shape[0], 1)), np.float32)
                    np.put_along_axis(upto, near, 1, axis=1)
                    upto[:, pair["q"] + 1:] = 0
                    counted &= upto @ upto.T == 2  # p and q themselves, and none before or between
                links = counted @ part["copies"].to_numpy()
                node = part["node"].to_numpy()
                a, root = spanning(linked)
                to = node.copy()
                to[a] = node[root]
                keep = linked.any(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(node[keep]), pa.array(to[keep]), pa.array(links[keep])],
                                                 ["node", "root", "links"])

    return dealt.select("unit", "node", "v", "copies", "near", "pair", "own_slice", "one_slice").mapInArrow(
        compare, "node bigint, root bigint, links bigint")


def near_duplicates(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label",
                    least: float = LEAST_COSINE) -> DataFrame:
    """For each row its key, ``n_links``, ``component_id`` and ``kept``.

    Vectors are held against others of the same label. Those without a label or key, and those that are
    null, empty, all zero or hold null or non-finite components, have no links and are kept. Equal
    vectors are compared once and counted each; repeated rows count as copies.
    """
    own = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    able = own.where(usable("v") & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    distinct = stored(able.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                      "distinct-vectors")
    # a key given to several vectors still needs a node for each
    found = stored(near_links(distinct, least), "vector-links")
    parts = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (distinct.join(counts, "node", "left").join(parts, "node", "left")
             .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (own.join(named, ["label", "v"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
