"""Byte-level BPE encoding and decoding with a two-tier lookup.

A pre-token that is itself in the vocabulary resolves through a minimal perfect hash: one probe and
one comparison. Any other pre-token is merged: a heap holds the neighbouring pairs of a linked list
of parts, and the pair with the lowest rank joins first.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns

#: How the rank files split a text into pre-tokens, each encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs that start and end where every text splits under PATTERN, in most cases single pre-tokens:
#: Latin letters, digits or signs with their end in sight, else all up to the next white space. The
#: white space is spelled out because libraries differ on the separators 0x1C to 0x1F.
_WHITE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_SIGNS = "!-&(-/:-@\\[-`{-~"
_RUNS = re.compile(
    rf" ?[{_LETTERS}]+(?=[\x00-@\[-`{{-\x7f]|\Z)| ?[{_SIGNS}]+(?=[{_LETTERS}{_WHITE}0-9]|\Z)"
    rf"| ?[0-9]+(?=[\x00-/:-\x7f]|\Z)| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]")

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


class PerfectHash:
    """A minimal perfect hash of byte strings: as many slots as keys, and one probe for each look-up.

    Keys fall into small buckets. Starting with the fullest, each bucket gets the first displacement
    that sends all its keys to free slots. A bucket of one key names its slot itself, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = max(1, len(keys)), max(1, len(keys) // 3)
        self.shifts, self.slots = [0] * self.buckets, [-1] * self.size
        groups: dict[int, list[tuple[int, int]]] = {}
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            groups.setdefault(h % self.buckets, []).append((h, i))
        several = sorted((g for g in groups.items() if len(g[1]) > 1), key=lambda g: (-len(g[1]), g[0]))
        for bucket, members in several:
            for shift in range(1 << 24):
                places = {self._slot(h, shift) for h, _ in members}
                if len(places) == len(members) and all(self.slots[p] < 0 for p in places):
                    break
            else:
                raise ValueError("two keys have the same hash")
            self.shifts[bucket] = shift
            for h, i in members:
                self.slots[self._slot(h, shift)] = i
        free = iter([p for p, i in enumerate(self.slots) if i < 0])
        for bucket, members in groups.items():
            if len(members) == 1:
                place = next(free)
                self.shifts[bucket], self.slots[place] = -1 - place, members[0][1]

    def _slot(self, h: int, shift: int) -> int:
        if shift < 0:
            return -1 - shift
        return ((((h ^ (shift * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF) * 0xD6E8FEB86659FD93) >> 40) % self.size

    def index(self, key: bytes) -> int:
        """The index of ``key`` if it is one of the keys; else that of any key, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        return self.slots[self._slot(h, self.shifts[h % self.buckets])]


class ByteBpe:
    """Encoder and decoder for a table of ranks, byte string to id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, whole: PerfectHash | None = None):
        self.ranks, self.tokens, self.ids = ranks, list(ranks), list(ranks.values())
        self.bytes_of = {i: t for t, i in ranks.items()}
        self.whole, self.split = whole or PerfectHash(self.tokens), regex.compile(pattern)

    def _merged(self, piece: bytes) -> list[int]:
        rank, n, width = self.ranks.get, len(piece), len(piece).bit_length()
        ends, before = list(range(1, n + 2)), list(range(-1, n))  # linked: part i is piece[i:ends[i]]
        # a pair is one number: its rank, then where it starts, then where it ends
        heap = [(r << width | i) << width | i + 2 for i in range(n - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        low = (1 << width) - 1
        while heap:
            pair = heapq.heappop(heap)
            end, i = pair & low, pair >> width & low
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:  # one of its parts has changed since
                continue
            ends[i], ends[middle], left = end, 0, before[i]
            if end < n:
                before[end] = i
                if (r := rank(piece[i:ends[end]])) is not None:
                    heapq.heappush(heap, (r << width | i) << width | ends[end])
            if left >= 0 and (r := rank(piece[left:end])) is not None:
                heapq.heappush(heap, (r << width | left) << width | end)
        out, i = [], 0
        while i < n:
            out.append(self.ranks[piece[i:ends[i]]])
            i = ends[i]
        return out

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for part in self.split.findall(text):
            piece = part.encode()
            i = self.whole.index(piece)
            if i >= 0 and self.tokens[i] == piece:
                ids.append(self.ids[i])
            else:
                ids.extend(self._merged(piece))
        return ids

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


class RecentRuns(dict):
    """Results for runs of text, computed on a first look-up. Holds the ``most`` to ``2 * most`` runs
    used last, whatever the size of the corpus."""

    def __init__(self, compute, most: int = 250_000):
        super().__init__()
        self.compute, self.most, self.older = compute, most, {}

    def __missing__(self, run):
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        value = self.older.get(run)
        if value is None:
            value = self.compute(run)
        self[run] = value
        return value


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


_coders: dict[str, ByteBpe] = {}


def _shared(spark: SparkSession, ranks: dict[bytes, int], pattern: str):
    """A function that gives tasks the coder, made once in each Python process from a broadcast table."""
    key = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()
    parts = spark.sparkContext.broadcast((ranks, pattern, PerfectHash(list(ranks))))

    def coder() -> ByteBpe:
        if key not in _coders:
            _coders[key] = ByteBpe(*parts.value)
        return _coders[key]

    return coder


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; null and empty texts have none."""
    shared = _shared(docs.sparkSession, ranks, pattern)

    def start():
        coder = shared()
        runs = RecentRuns(coder.encode)

        def make(column: pa.Array) -> list:
            split = _RUNS.findall
            return [pa.array([[i for run in split(t or "") for i in runs[run]] for t in column.to_pylist()],
                             pa.list_(pa.int32()))]
        return make

    return append_columns(docs, [text], "ids array<int>", start)


def decode(rows: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the bytes that the ids stand for; null and empty lists have none."""
    shared = _shared(rows.sparkSession, ranks, PATTERN)

    def start():
        coder = shared()
        return lambda column: [pa.array([coder.decode(x or ()) for x in column.to_pylist()], pa.binary())]

    return append_columns(rows, [ids], "decoded binary", start)


def digests(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the number of tokens of each whole text, the SHA-256 of its ids as decimals joined
    by commas, and the SHA-256 of the bytes decoded from these ids.

    Ids are digested where they are made, so that they never travel. A null text is empty.
    """
    shared = _shared(docs.sparkSession, ranks, pattern)

    def start():
        coder = shared()

        def both(run: str) -> tuple[bytes, bytes]:
            ids = coder.encode(run)
            return ",".join(map(str, ids)).encode() + b",", coder.decode(ids)

        runs = RecentRuns(both)

        def make(column: pa.Array) -> list:
            counts, ids, decoded = [], [], []
            for t in column:
                parts = [runs[run] for run in _RUNS.findall(t.as_py() or "")]
                joined = b"".join([p[0] for p in parts])
                counts.append(joined.count(b","))
                ids.append(hashlib.sha256(joined[:-1]).hexdigest())
                decoded.append(hashlib.sha256(b"".join([p[1] for p in parts])).hexdigest())
            return [pa.array(counts, pa.int64()), ids, decoded]
        return make

    return append_columns(docs, [text], "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again.

    ``tokenizers`` is the folder with the rank file, TOKENIZER_DIR by default.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.col("text"))
    return digests(docs, ranks).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
