"""Removal of long byte strings that occur more than once in a corpus.

A sparse suffix array answers which strings of ``length`` bytes repeat. Only sampled suffixes are named
and sorted; the order of all others is induced from them where it matters:

1. In every window of ``length`` bytes, the place with the smallest hash of its next bytes is sampled.
   Equal windows sample the same place, and a run of windows shares one.
2. Samples are grouped by these bytes, and then by the whole text that their run of windows covers. If
   that text repeats, so does every window of the run.
3. Only where one sample stands in different texts are single windows told apart. Their tuples are
   sorted, which brings equal windows together, and neighbours with a common prefix of ``length`` bytes
   are marked.

Spark's sort and shuffle spill to disk, so shards may be far larger than memory. Strings are compared by
64-bit hashes of their whole content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import SLICE_BYTES, append_columns, send_small_batches, slices, stored, text_bytes

LENGTH = 400
#: Bytes from which a passage counts as repeated prose: some fifty words, with their spaces.
PASSAGE = 250
#: Bytes hashed to choose a sample; at most half the length keeps runs of windows long.
SAMPLE = 128

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(24)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    done, power = 1, base
    while done < count:
        more = min(done, count - done)
        out[done:done + more] = out[:more] * np.uint64(power)
        done, power = done + more, power * power & _MASK
    return out


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class StringHashes:
    """Hashes of any substring of some bytes, from running sums of a polynomial modulo 2**64."""

    _letters = np.random.default_rng(11).integers(0, _MASK, 256, dtype=np.uint64, endpoint=True)
    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self._up) <= len(data):
            size = max(len(data) + 1, SLICE_BYTES + (1 << 12))
            StringHashes._up, StringHashes._down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._letters[data] * self._up[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self._down[starts])

    def of_all(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, by its start."""
        return _mixed((self.sums[length:] - self.sums[:-length]) * self._down[:len(self.sums) - length])


def sampled_runs(data: np.ndarray, ends: np.ndarray, length: int, sample: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that sample the same place: text, first and last window start, hash of the
    sampled bytes, hash of all that the run's windows cover. Windows never cross texts."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes, places = StringHashes(data), (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    grams = hashes.of_all(sample)
    least = (grams & ~places) | np.arange(len(grams), dtype=np.uint64)  # the first of equal ones wins
    reach, span = 1, length - sample + 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & places).astype(np.int64)
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))[:len(place)]
    inside = np.arange(len(place)) + length <= ends[text + 1]
    new = (place[1:] != place[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    last = np.append(first[1:], len(place)) - 1
    first, last = first[inside[first]], last[inside[first]]
    at = place[first]
    cover = hashes.of(first, last + length) + _mixed(((at - first) << 32 | (last - first)).astype(np.uint64))
    return text[first], first, last, grams[at], cover


def _pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a column's texts (first text, offset in it, bytes, ends). Texts longer than a slice
    come in parts that overlap, so that each window lies in exactly one."""
    data, ends = text_bytes(column)
    for a, b in slices(ends):
        for skip in range(0, max(1, int(ends[b] - ends[a]) - length + 1), SLICE_BYTES) if b == a + 1 else (0,):
            own = data[ends[a] + skip:ends[b]]
            if b == a + 1:
                own = own[:SLICE_BYTES + length - 1]
                yield a, skip, own, np.array([0, len(own)])
            else:
                yield a, 0, own, ends[a:b + 1] - ends[a]


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows by key and content: repeated rows share both, and all that is found for them."""
    return docs.select(F.coalesce(F.col(key).cast("bigint"), F.lit(-1)).alias("doc"),
                       F.xxhash64(F.col(text)).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("t"))


def beside_equals(batches: Iterator[pa.RecordBatch], by: str, other: str) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by ``by``, those with an equal neighbour, and whether such a neighbour differs in ``other``."""
    def found(rows: pa.Table, first: int, last: int) -> list[pa.RecordBatch]:
        key, value = rows[by].to_numpy(), rows[other].to_numpy()
        same = np.concatenate([[False], key[1:] == key[:-1], [False]])
        differ = same & np.concatenate([[False], value[1:] != value[:-1], [False]])
        place = np.flatnonzero((same[1:] | same[:-1])[first:last]) + first
        return rows.take(place).append_column("differ", pa.array((differ[1:] | differ[:-1])[place])).combine_chunks().to_batches()

    held, passed = [], 0  # the last row waits for its right neighbour; the one before it has been passed on
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch])
            yield from found(rows, passed, len(rows) - 1)
            held = rows.slice(max(0, len(rows) - 2)).combine_chunks().to_batches()
            passed = min(1, len(rows) - 1)
    if held:
        yield from found(pa.Table.from_batches(held), passed, passed + 1)


def repeated_spans(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH,
                   sample: int = SAMPLE) -> DataFrame:
    """The spans covered by strings of ``length`` bytes that also start anywhere else: doc, content and
    ``spans``, a list of [from, to) pairs that may overlap. Texts without such a string are left out."""
    send_small_batches(docs.sparkSession)
    sample = min(sample, length // 2)

    def sampled(batches):
        for batch in batches:
            for a, skip, data, ends in _pieces(batch.column(2), length):
                own, first, last, gram, cover = sampled_runs(data, ends, length, sample)
                if len(own):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(own + a), batch.column(1).take(own + a), pa.array(first - ends[own] + skip),
                         pa.array((last - first).astype(np.int32)), pa.array(gram.view(np.int64)),
                         pa.array(cover.view(np.int64))], ["doc", "content", "first", "more", "gram", "cover"])

    rows = _keyed(docs, text, key)
    run = "doc bigint, content bigint, first bigint, more int, gram bigint, cover bigint"
    runs = rows.where(F.octet_length("t") >= length).mapInArrow(sampled, run)
    # sorted, so that runs are shuffled once and a sample that is found everywhere needs no memory
    shared = stored(runs.repartition("gram").sortWithinPartitions("gram", "cover").mapInArrow(
        lambda batches: beside_equals(batches, "gram", "cover"), f"{run}, differ boolean"), "shared-samples")
    covers = shared.groupBy("cover").agg(F.count("*").alias("n"), F.max("differ").alias("differ"),
                                         F.min(F.struct("doc", "content", "first", "more")).alias("one"))
    covers = stored(covers.where("n > 1 or differ"), "sample-texts")
    whole = (shared.join(covers.where("n > 1").select("cover"), "cover")
             .select("doc", "content", F.col("first").alias("from"), (F.col("first") + F.col("more") + length).alias("to")))

    # single windows of one run for each text in doubt
    doubt = (covers.where("differ").select("one.doc", "one.content", F.struct(
        F.col("one.first").alias("first"), F.col("one.more").alias("more"), "cover").alias("run"))
        .groupBy("doc", "content").agg(F.collect_list("run").alias("runs")))
    texts = rows.join(doubt, ["doc", "content"]).select("t", "runs")

    def windows(batches):
        for batch in batches:
            for t, held in zip(batch.column(0), batch.column(1)):
                data = np.frombuffer(t.as_py().encode(), np.uint8)
                first, more, cover = (x.to_numpy() for x in held.values.flatten())
                for part in range(0, len(first), 4096):
                    count = more[part:part + 4096].astype(np.int64) + 1
                    run = np.repeat(np.arange(len(count)), count)
                    step = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
                    start = first[part:part + 4096][run] + step
                    low = int(start.min())
                    hashes = StringHashes(data[low:int(start.max()) + length])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.of(start - low, start - low + length).view(np.int64)),
                         pa.array(cover[part:part + 4096][run]), pa.array(step.astype(np.int32))], ["w", "cover", "step"])

    tuples = texts.mapInArrow(windows, "w bigint, cover bigint, step int").repartition("w").sortWithinPartitions("w")
    # a run has fewer than `length` windows; those that start side by side are one span
    marks = tuples.mapInArrow(lambda batches: beside_equals(batches, "w", "cover"),
                              "w bigint, cover bigint, step int, differ boolean").groupBy("cover").agg(
        F.sort_array(F.collect_list("step")).alias("steps"))
    opening = F.filter("steps", lambda x, i: F.coalesce(x - F.get("steps", i - 1) > 1, F.lit(True)))
    closing = F.filter("steps", lambda x, i: F.coalesce(F.get("steps", i + 1) - x > 1, F.lit(True)))
    single = marks.join(covers.where("n = 1").select("cover", "one"), "cover").select(
        "one.doc", "one.content", F.zip_with(opening, closing, lambda a, b: F.struct(
            (F.col("one.first") + a).alias("from"), (F.col("one.first") + b + length).alias("to"))).alias("spans"))
    whole = whole.select("doc", "content", F.array(F.struct("from", "to")).alias("spans"))
    return whole.unionByName(single).groupBy("doc", "content").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: np.ndarray) -> np.ndarray:
    """Overlapping and touching [from, to) rows as the fewest rows, in order."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > reach[:-1]])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:], len(spans)) - 1]], axis=1)


def _cut(t: pa.Scalar, spans: pa.Scalar) -> tuple[bytes, np.ndarray, bytes]:
    data = (t.as_py() or "").encode()
    runs = np.zeros((0, 2), np.int64)
    if spans.is_valid:
        runs = merged(np.stack([x.to_numpy() for x in spans.values.flatten()], axis=1))
    ends = np.concatenate([[0], runs.ravel(), [len(data)]]).tolist()
    return data, runs, b"".join([data[a:b] for a, b in zip(ends[::2], ends[1::2])])


def removal_report(docs: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """For each row its key, its bytes, how many of them repeat and in how many runs, and the SHA-256 of
    the rest. A null text is empty; texts shorter than ``length`` bytes keep all."""
    def start():
        def make(texts: pa.Array, spans: pa.Array) -> list:
            cut = [_cut(t, s) for t, s in zip(texts, spans)]
            return [pa.array([len(d) for d, _, _ in cut], pa.int64()),
                    pa.array([len(d) - len(k) for d, _, k in cut], pa.int64()),
                    pa.array([len(r) for _, r, _ in cut], pa.int64()), [hashlib.sha256(k).hexdigest() for _, _, k in cut]]
        return make

    # the same rows, dealt in the same way, as in repeated_spans: Spark shuffles the texts once for both
    found = _keyed(docs, text, key).join(repeated_spans(docs, text, key, length), ["doc", "content"], "left")
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return append_columns(found.select(F.when(F.col("doc") != -1, F.col("doc")).alias("doc_id"), "t", "spans"), ["t", "spans"], schema, start).drop("t", "spans")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from, and what is left of, every document."""
    return removal_report(spark.read.parquet(f"{folder}/documents.parquet"))


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str, length: int = PASSAGE) -> DataFrame:
    """The documents without the bytes of repeated strings of ``length`` bytes; characters cut in half go too.

    A text that repeats as a whole comes out empty in each of its rows, and a null text comes out empty.
    """
    def start():
        return lambda texts, spans: [pa.array([_cut(t, s)[2].decode(errors="ignore") for t, s in zip(texts, spans)], pa.string())]

    keyed = docs.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)), "__content": F.xxhash64("text")})
    spans = repeated_spans(docs, length=length).select(*[F.col(c).alias(f"__{c}") for c in ("doc", "content", "spans")])
    cut = append_columns(keyed.join(spans, ["__doc", "__content"], "left"), ["text", "__spans"], "text string", start)
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)
