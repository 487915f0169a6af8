"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints that differ in at most r bits agree on all but r of r + 2 segments. Those that share two
segments are compared bit-sliced. The fingerprints of a block are stored as bit planes, so that one
machine word holds one bit of 64 fingerprints, and carry-save counters add up the differences of 64
pairs at a time. Words in which every pair has exceeded the radius are abandoned.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns, stored
from repoflow.llm.links import components, meetings, spanning, unit_blocks

SHINGLE = 3
RADIUS = 2
SEED = 42

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    last = (ends[shingle - 1:] if len(words) >= shingle else ends[-1:]) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 14):
        bits = np.unpackbits(hashes[i:i + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with ``simhash``, the fingerprint as a signed long. Null and blank texts have 0."""
    def start():
        return lambda column: [np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in column],
                                        np.uint64).view(np.int64)]

    return append_columns(docs, [text], "simhash bigint", start)


def within_radius(prints: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """A matrix of which two different fingerprints (uint64) differ in at most ``radius`` bits."""
    n = len(prints)
    words = -(-n // 64)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").T
    padded = np.pad(bits, ((0, 0), (0, words * 64 - n)))
    planes = np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(np.uint64)
    own = np.where(bits, _ALL, np.uint64(0))
    row, word = np.divmod(np.arange(n * words), words)
    beyond = np.zeros(n * words, np.uint64)
    if n % 64:
        beyond[word == words - 1] = _ALL << np.uint64(n % 64)
    # counters start so high that the difference after the last allowed one carries out of the top
    width = (radius + 1).bit_length()
    first = (1 << width) - 1 - radius
    counters = [np.full(n * words, _ALL if first >> k & 1 else 0, np.uint64) for k in range(width)]
    for plane in range(64):
        carry = planes[plane][word] ^ own[plane][row]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        beyond |= carry
        if plane % 12 == 11:
            live = np.flatnonzero(beyond != _ALL)
            row, word, beyond, counters = row[live], word[live], beyond[live], [c[live] for c in counters]
    out = np.zeros((n, words, 64), bool)
    out[row, word] = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = out.reshape(n, -1)[:, :n]
    np.fill_diagonal(out, False)
    return out


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between the ``node`` values of distinct ``simhash`` values within ``radius`` bits.

    They join the same fingerprints as all pairs within the radius would, without listing every pair.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    segments = [(int(a), int(b - a)) for a, b in zip(edges[:-1], edges[1:])]
    keys = []
    for i, ((a, n), (b, m)) in enumerate(combinations(segments, 2)):
        part = [F.shiftrightunsigned("simhash", s).bitwiseAND(F.lit((1 << w) - 1)) for s, w in ((a, n), (b, m))]
        keys.append(F.xxhash64(F.lit(i), *part))
    dealt = meetings(prints.select("node", "simhash", F.explode(F.array(*keys)).alias("segments")), "segments", "simhash")

    def compare(batches):
        for block in unit_blocks(batches):
            own, where = np.unique(block["simhash"].to_numpy().view(np.uint64), return_index=True)
            a, b = spanning(within_radius(own, radius))
            node = block["node"].to_numpy()[where]
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return dealt.select("unit", "node", "simhash").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    radius: int = RADIUS) -> DataFrame:
    """For each row its key, ``fingerprint`` (16 hex digits) and ``component_id``: the smallest key
    reachable over links. Rows without a key are linked, but never name a component; a component
    without any key is null."""
    own = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    prints = stored(add_fingerprints(own, "text", shingle).drop("text"), "fingerprints")
    # without a key, a node needs another number: one above all keys' range of use
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("least")).withColumn(
        "node", F.coalesce("least", F.lit((1 << 63) - 1) - F.abs(F.col("simhash") % (1 << 40))))
    nodes = stored(nodes, "fingerprint-nodes")
    found = components(near_links(nodes, radius))
    named = (nodes.join(found, "node", "left")
             .select("simhash", F.coalesce("component", "node").alias("component"), "least"))
    named = named.withColumn("component", F.when(F.col("component") <= (1 << 62), F.col("component")))
    return prints.join(named, "simhash").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id. Where rows repeat this id, any
    one of them stays, also if their texts differ. Documents without an id all stay. Null texts and those
    without words are alike and form one group."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")).select(*docs.columns))
