"""Packing of tokenised documents into training sequences by best-fit decreasing.

A document longer than a sequence is first cut into full windows, each a sequence of its own. What is
left of every document is dealt by hash into shards. Within a shard the longest piece goes first, into
the open sequence that it fills best. A segment tree over the remaining capacities finds that sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repoflow.llm.byte_bpe import RecentRuns
from repoflow.llm.columns import send_small_batches, stored

LENGTH = 2048
END = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Pieces packed together. Each shard leaves about one sequence partly filled.
SHARD_PIECES = 25_000
#: Pieces that a task sends on at once.
BATCH_PIECES = 1000

#: Python's white space also holds four separators that tokenizers treat as text.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile("[^\\t-\\r \x85\xa0  -     　]+")


#: Parts of a word that tokenizers split from one another wherever they stand: Latin letters, signs and
#: digits with their end in sight, else all that is left.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
_SIGNS = "!-&(-/:-@\\[-`{-~"
_PARTS = re.compile(rf"([{_LETTERS}]+)(?=[!-@\[-`{{-~]|\Z)|([{_SIGNS}]+(?=[{_LETTERS}0-9]|\Z)|[0-9]+(?=[!-~]|\Z)|.+)", re.S)


class WordCoder:
    """The ids of a word, as bytes.

    A run of Latin letters goes straight to the tokenizer's merges, its letters prepared one by one
    as the tokenizer itself prepares them. All other parts take the tokenizer's full path.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.coder = Tokenizer.from_str(tokenizer)
        self.merge = self.coder.model.tokenize
        self.special = [t.content for t in self.coder.get_added_tokens_decoder().values()]
        self.letters = {ord(c): self._prepared(c) for c in map(chr, range(256)) if re.match(f"[{_LETTERS}]", c)}
        self.others = RecentRuns(self._encoded, 50_000)

    def _prepared(self, letter: str) -> str:
        return self.coder.pre_tokenizer.pre_tokenize_str(self.coder.normalizer.normalize_str(letter))[0][0]

    def _encoded(self, part: str) -> list[int]:
        return self.coder.encode(part, add_special_tokens=False).ids

    def __call__(self, word: str) -> bytes:
        if any(token in word for token in self.special):
            return array("I", self._encoded(word)).tobytes()
        ids: list[int] = []
        for letters, other in _PARTS.findall(word):
            ids += [t.id for t in self.merge(letters.translate(self.letters))] if letters else self.others[other]
        return array("I", ids).tobytes()


class CapacityTree:
    """Open sequences by remaining capacity; a node counts those below it."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        node = capacity + self.size
        while node:
            self.counts[node] += 1
            node >>= 1

    def take_tightest(self, least: int) -> tuple[int, int] | None:
        """Remove and return the open sequence with the smallest capacity of at least ``least``."""
        node = least + self.size
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        capacity = node - self.size
        while node:
            self.counts[node] -= 1
            node >>= 1
        return capacity, self.open[capacity].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """For each length, taken in the given falling order, its sequence and its offset there."""
    tree, sequences, offsets, opened = CapacityTree(capacity), [], [], 0
    for length in lengths:
        room, sequence = tree.take_tightest(length) or (capacity, opened)
        opened += sequence == opened
        sequences.append(sequence)
        offsets.append(capacity - room)
        if room > length:
            tree.add(room - length, sequence)
    return sequences, offsets


def cut(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", length: int = LENGTH,
        end: int = END, keep_ids: bool = False) -> DataFrame:
    """The token pieces of each document: full windows, then the rest.

    ``tokenizer`` is the JSON of a tokenizer that drops white space and parts letters, digits and signs, so
    that each word is encoded by itself, without special tokens. ``end`` follows the last token; a null or empty text is that token
    alone. ``row`` tells documents with equal keys apart.
    """
    schema = "row bigint, doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    schema += ", ids array<int>" if keep_ids else ""
    names = StructType.fromDDL(schema).names
    send_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        words = RecentRuns(WordCoder(shared.value))
        final = array("I", [end]).tobytes()
        rows, pieces = [], []

        def batch_of_pieces() -> pa.RecordBatch:
            columns = [pa.array(c) for c in zip(*rows)]
            if keep_ids:  # straight from the bytes: a Python number for each token would take many times the room
                ends = np.cumsum([0] + [r[3] for r in rows], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), np.int32)))
            rows.clear()
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            for row, doc, t in zip(*batch.columns):
                t = t.as_py() or ""
                parts = _WORDS.findall(t) if _SEPARATORS.search(t) else t.split()
                ids = b"".join([words[w] for w in parts]) + final
                for a in range(0, len(ids), 4 * length):
                    piece = ids[a:a + 4 * length]
                    rows.append((row.as_py(), doc.as_py(), a // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                    if keep_ids:
                        pieces.append(piece)
                if len(rows) >= BATCH_PIECES:
                    yield batch_of_pieces()
        if rows:
            yield batch_of_pieces()

    own = docs.select(F.monotonically_increasing_id(), F.col(key).cast("bigint"), F.col(text))
    return own.mapInArrow(run, schema)


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``length``, none has a gap.

    A sequence's id holds its shard above bit 32, or for full windows 2**62 and more.
    """
    short = pieces.where(F.col("length") < length)
    shards = max(1, -(-short.count() // SHARD_PIECES))
    schema = StructType.fromDDL("row bigint, start bigint, sequence_id bigint, offset bigint")

    def fill(key, shard):
        shard = shard.sort_by([("length", "descending"), ("row", "ascending")])
        sequences, offsets = best_fit_decreasing(shard["length"].to_pylist(), length)
        base = key[0].as_py() << 32
        return pa.table([shard["row"], shard["start"], pa.array([base + s for s in sequences], pa.int64()),
                         pa.array(offsets, pa.int64())], names=schema.names)

    placed = (short.select("row", "start", "length", F.pmod(F.xxhash64("row"), F.lit(shards)).alias("shard"))
              .groupBy("shard").applyInArrow(fill, schema))
    full = pieces.where(F.col("length") == length).withColumns(
        {"sequence_id": F.lit(1 << 62) + F.monotonically_increasing_id(), "offset": F.lit(0).cast("bigint")})
    return short.join(placed, ["row", "start"]).unionByName(full)


def packed(docs: DataFrame, tokenizers: str | None = None, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their places in sequences of at most 2048 tokens.

    ``tokenizers`` is the folder with the tokenizer's file, TOKENIZER_DIR by default.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = stored(cut(docs, file.read(), keep_ids=keep_ids), "token-pieces")
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset",
                               *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut into pieces and packed, one row for each piece."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as packed pieces, with their token ids. Null and empty texts are an end token each, and
    every row of a repeated document is packed."""
    return packed(docs, keep_ids=True)
