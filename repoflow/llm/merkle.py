"""A Merkle manifest of a dataset: one root that stands for all rows, and for each row the proof that it is in.

Each group of rows has its own binary tree, and the roots of the groups are the leaves of one more tree. The
trees are worked through by time-forward processing: a node's digest is a message to its parent, and a queue
ordered by node delivers it when the parent's turn comes. Between blocks of neighbouring nodes Spark's sorted
shuffle is that queue, which spills to disk; within a block it is a heap. A sweep in reverse then hands
each node what its proof has above it, from the root down to the leaves. A group of n rows takes
log(n) / log(256) shuffles in either direction, however the rows are spread over groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repoflow.llm.columns import numbered, stored

#: Levels of a tree that one block of neighbouring nodes climbs.
LEVELS = 8
NODE = "__tree string, __node bigint, __size bigint, __digest string"
#: Takes the place of a node's own digest in a step of its proof.
OWN = ":"


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the values, each after its length in bytes, so that no two records look alike."""
    def coded(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(coded, columns)), 256)


def _combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _families(block: pa.Table) -> Iterator[tuple[tuple[int, int], list[tuple[int, str]], str]]:
    """The parents over a block's nodes, from the lowest level up: (level, node), children, digest."""
    size = block["__size"][0].as_py()
    levels = min(LEVELS, (size - 1).bit_length())
    queue = [(1, node >> 1, node, digest)
             for node, digest in zip(block["__node"].to_pylist(), block["__digest"].to_pylist())]
    heapify(queue)
    while queue[0][0] <= levels:
        parent, children = queue[0][:2], []
        while queue and queue[0][:2] == parent:
            children.append(heappop(queue)[2:])
        digest = _combined([d for _, d in children])
        yield parent, children, digest
        heappush(queue, (parent[0] + 1, parent[1] >> 1, parent[1], digest))


def _top(block: pa.Table) -> pa.Table:
    """The node above a whole block."""
    digest = block["__digest"][0].as_py()
    for _, _, digest in _families(block):
        pass
    size = block["__size"][0].as_py()
    return pa.table({"__tree": block["__tree"][:1], "__node": [block["__node"][0].as_py() >> LEVELS],
                     "__size": [-(-size >> LEVELS)], "__digest": [digest]})


def _block() -> Column:
    return F.shiftright("__node", LEVELS).alias("__block")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The nodes of all trees at every ``LEVELS`` levels, from the leaves to one node for each tree."""
    rounds = [leaves]
    most = leaves.agg(F.max("__size")).first()[0] or 1
    while len(rounds) == 1 or most > 1:
        nodes = rounds[-1].select("__tree", "__node", "__size", "__digest")
        rounds.append(stored(nodes.groupBy("__tree", _block()).applyInArrow(_top, NODE), "merkle-nodes"))
        most = -(-most >> LEVELS)
    return rounds


def _handed_down(names: list[str], block: pa.Table, above: pa.Table) -> pa.Table:
    """The columns ``names`` of a block, with the steps from each node to the root and what else comes from above."""
    families = list(_families(block))
    tail = above["proof"][0].as_py()
    level, top = min(LEVELS, (block["__size"][0].as_py() - 1).bit_length()), block["__node"][0].as_py()
    proofs = {(level, top >> level): tail}
    for (level, parent), children, _ in reversed(families):
        rest = proofs[level, parent]
        for child, _ in children:
            step = "".join(OWN if other == child else digest for other, digest in children)
            proofs[level - 1, child] = [step, *rest]
    made = {"proof": pa.array([proofs[0, node] for node in block["__node"].to_pylist()], pa.list_(pa.string()))}
    for name in ("subroot", "root"):
        made[name] = pa.array([above[name][0].as_py()] * len(block), pa.string())
    return pa.table({name: made[name] if name in made else block[name] for name in names})


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of ``rounds`` with ``proof``, ``subroot`` and ``root``, given those of the trees' tops."""
    for nodes in reversed(rounds[:-1]):
        schema = StructType([*nodes.schema, *above.select("proof", "subroot", "root").schema])
        hand_down = partial(_handed_down, schema.names)
        above = (nodes.groupBy("__tree", _block()).cogroup(above.groupBy("__tree", "__node"))
                 .applyInArrow(hand_down, schema))
    return above


def manifest(rows: DataFrame, group: str, order: list[str], digest: str) -> DataFrame:
    """``rows`` with the ``subroot`` of their group's tree, the ``root`` of all and their ``proof``.

    Within a group (null is one, the first) leaves ascend by ``order`` and then by ``digest``; every two
    neighbours become the digest of theirs until one is left, and an odd last one becomes its own digest's.
    The groups' subroots, by the bytes of the group's name, form the last tree in the same way. Each step of
    a proof holds the digests to combine, with ``:`` in place of the row's own: see ``folded``.

    Repeated rows are leaves of their own. An empty table gives no rows. ``rows`` may have any other
    columns; those named ``subroot``, ``root`` or ``proof`` are replaced.
    """
    rows = rows.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = rows.withColumn("__tree", tree).withColumn("__digest", F.col(digest))
    groups = _climb(numbered(leaves, "__tree", [*order, "__digest"]))
    tops = groups[-1].select("__digest", F.col("__tree").alias("subtree"), F.lit("").alias("__tree"))
    over = _climb(numbered(tops, "__tree", ["subtree"]))
    root = over[-1].select("__tree", "__node", F.array().cast("array<string>").alias("proof"),
                           F.lit(None).cast("string").alias("subroot"), F.col("__digest").alias("root"))
    above = _descend(over, root).select(F.col("subtree").alias("__tree"), F.lit(0).cast("bigint").alias("__node"),
                                        "proof", F.col("__digest").alias("subroot"), "root")
    return _descend(groups, above).select(*rows.columns, "subroot", "root", "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to along its proof."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.replace(step, F.lit(OWN), own), 256))


def siblings_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf's up to the root's."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def document_manifest(spark: SparkSession, folder: str, every: int = 7) -> DataFrame:
    """The manifest of all documents by language, checked against a copy with some of them tampered with.

    In the copy, ``n_chars`` is one higher where ``every`` divides the CRC-32 of the document's id.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % every == 0
    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(tampered, leaf(F.col("n_chars") + 1)).alias("tampered"))
    found = manifest(rows, "lang", ["doc_id"], "leaf")
    result = found.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("proof")).alias("proof_sha256"),
                          folded(F.coalesce("tampered", "leaf"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
