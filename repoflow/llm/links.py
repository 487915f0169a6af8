"""Finding pairs within groups of any size, block by block, and the components that links form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflow.llm.columns import stored

#: Rows of a group compared at once. Larger groups are sliced, and every two slices meet once.
SLICE = 1024


def meetings(rows: DataFrame, group: str, item: str, slice_rows: int = SLICE) -> DataFrame:
    """``rows`` dealt so that every two rows of a group meet in some task, sorted by ``unit``.

    Groups of one row are left out. A group of at most ``slice_rows`` rows is one unit. The rows of a
    larger one are sliced by a hash of ``item``, and each pair of slices is a unit. ``own_slice`` and
    ``unit_slices`` (two neighbouring ones, or one twice) tell which pairs a unit is responsible for.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("__n")).where("__n > 1")
    dealt = (rows.join(sizes, group)
             .withColumn("__slices", F.ceil(F.col("__n") / slice_rows).cast("int"))
             .withColumn("own_slice", F.pmod(F.xxhash64(item), F.col("__slices")).cast("int"))
             .withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__slices") - 1)))
             .withColumn("one_slice", F.col("__other") == F.col("own_slice"))
             .withColumn("unit", F.xxhash64(group, F.least("own_slice", "__other"), F.greatest("own_slice", "__other"))))
    # a unit of two slices holds each row once; that of one slice is marked by one_slice
    return dealt.drop("__n", "__slices", "__other").repartition("unit").sortWithinPartitions("unit")


def unit_blocks(batches: Iterator[pa.RecordBatch], least: int = SLICE) -> Iterator[pa.Table]:
    """Tables of whole units, sorted as they come, of at least ``least`` rows but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= least:
            table = pa.Table.from_batches(held)
            unit = table["unit"].to_numpy()
            starts = np.flatnonzero(unit[1:] != unit[:-1]) + 1
            if not len(starts):
                break
            cut = int(starts[min(np.searchsorted(starts, least), len(starts) - 1)])
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same rows as the symmetric matrix ``linked``: each row with its component's first."""
    root = np.full(len(linked), -1)
    for first in np.flatnonzero(linked.any(axis=1)):
        if root[first] >= 0:
            continue
        root[first], wave = first, [first]
        while wave:
            near = np.flatnonzero(linked[wave.pop()] & (root < 0))
            root[near] = first
            wave.extend(near)
    nodes = np.flatnonzero((root >= 0) & (root != np.arange(len(root))))
    return nodes, root[nodes]


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for every node of ``links`` (a, b).

    Alternates two steps until nothing changes: each node's larger neighbours move to its smallest
    neighbour, then its smaller ones do. The number of rounds grows with the logarithm of a
    component's size, and hubs are only ever aggregated and joined, never gathered.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u <> v").distinct())
    edges, before = stored(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(moved.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
    stars = edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "node")
    return stars.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
