"""Toxicity of texts from averaged subword embeddings and a linear softmax, trained together.

A text is read as windows of neighbouring bytes. A window is the bag of its character n-grams; their
embeddings are averaged and a linear softmax over two classes judges the average. Misspelt and
inflected forms share most n-grams with the words seen in training, so they land close to them. The
most toxic window decides, which keeps one insult visible in a text of any length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns, held_out, slices, text_bytes
from repoflow.llm.folding import fold, ngram_buckets
from repoflow.llm.language_id import labelled_sample

#: Lengths of the character n-grams, in bytes.
LENGTHS = (4, 5, 6)
BITS = 17
#: A window is two neighbouring steps of this many bytes, so a word lies whole in some window.
STEP = 24
TOXIC_FROM = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """``votes``: for each n-gram bucket, its embedding times the difference of the softmax's rows."""
    votes: np.ndarray
    bias: float


def step_starts(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each step of each non-empty text starts, and the index of its text."""
    counts = -(-np.diff(ends) // STEP)
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    return ends[text] + (np.arange(len(text)) - first) * STEP, text


def _buckets(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each length, the bucket of the n-gram at each place; 0 where it would reach into the next text."""
    grams = np.stack(ngram_buckets(fold(data), LENGTHS, BITS))
    for row, length in zip(grams, LENGTHS):
        for back in range(1, length):
            row[ends[1:][ends[1:] >= back] - back] = 0
    return grams


def _window_votes(votes: np.ndarray, grams: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The mean vote of the n-grams of each window: a step and the next one of its text.

    A window without n-grams has minus infinity, so that it never decides over one that has some.
    """
    total = np.zeros(grams.shape[1], np.float32)
    count = np.zeros(grams.shape[1], np.uint8)
    for row in grams:
        total += votes[row]
        count += row > 0
    total, count = np.add.reduceat(total, starts), np.add.reduceat(count, starts, dtype=np.int32)
    follows = text[1:] == text[:-1]
    total[:-1] += np.where(follows, total[1:], 0)
    count[:-1] += np.where(follows, count[1:], 0)
    return np.where(count > 0, total / np.maximum(count, 1), -np.inf)


def window_scores(model: ToxicityModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The softmax's log odds of the most toxic window of each text; texts without n-grams get the bias."""
    out = np.full(len(ends) - 1, -np.inf)
    starts, text = step_starts(ends)
    if len(starts):
        np.maximum.at(out, text, _window_votes(model.votes, _buckets(data, ends), starts, text))
    return np.where(np.isfinite(out), out, 0.0) + model.bias


def _first_embedding(grams: np.ndarray, ends: np.ndarray, toxic: np.ndarray, size: int,
                     rng: np.random.Generator) -> np.ndarray:
    """Random embeddings, but for the first coordinate: how much more often toxic texts have the n-gram."""
    seen = np.zeros((2, 1 << BITS), np.float32)
    for i, label in enumerate(toxic):
        seen[label, np.unique(grams[:, ends[i]:ends[i + 1]])] += 1
    shares = (seen + 5) / (np.bincount(toxic, minlength=2)[:, None] + 10)
    out = rng.normal(0, 0.02, (1 << BITS, size)).astype(np.float32)
    out[:, 0] = np.log(shares[1] / shares[0])
    out[0] = 0
    return out


def fit(texts: list[bytes], toxic: np.ndarray, size: int = 8, epochs: int = 20, rate: float = 0.3,
        seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by gradient steps.

    Each epoch first finds the most toxic window of each text under the current weights, the one that
    decides, and then moves the weights by the error on these windows.
    """
    if not len(texts) or toxic.min() == toxic.max():
        share = float(toxic.mean()) if len(texts) else 0.0
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    rng = np.random.default_rng(seed)
    ends = np.cumsum([0] + [len(t) for t in texts])
    grams = np.concatenate([_buckets(np.frombuffer(b"".join(texts[a:b]), np.uint8), ends[a:b + 1] - ends[a])
                            for a, b in slices(ends)], axis=1)
    starts, text = step_starts(ends)
    embedding = _first_embedding(grams, ends, toxic, size, rng)
    softmax, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    softmax[0] = -8, 8
    squares, target = np.full((1 << BITS, 1), 1e-8, np.float32), np.stack([1 - toxic, toxic], axis=1)
    for epoch in range(epochs):
        votes = _window_votes(embedding @ (softmax[:, 1] - softmax[:, 0]), grams, starts, text)
        order = np.lexsort([-votes, text])
        windows = order[np.append(True, text[order][1:] != text[order][:-1])]
        last = np.minimum(starts[windows] + 2 * STEP, ends[text[windows] + 1])
        places = starts[windows][:, None] + np.arange(2 * STEP)
        bag = np.where(places < last[:, None], grams[:, np.minimum(places, grams.shape[1] - 1)], 0)
        bag = bag.transpose(1, 0, 2).reshape(len(windows), -1)
        count = np.maximum((bag > 0).sum(axis=1), 1)[:, None]
        hidden = embedding[bag].sum(axis=1) / count
        if epoch == 0:  # start between the classes
            odds = hidden @ (softmax[:, 1] - softmax[:, 0])
            bias[1] = -(np.median(odds[toxic[text[windows]] == 1]) + np.median(odds[toxic[text[windows]] == 0])) / 2
        logits = hidden @ softmax + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - target[text[windows]]).astype(np.float32) / len(windows)
        back = error @ softmax.T / count
        softmax -= rate * 10 * hidden.T @ error
        bias -= rate * 10 * error.sum(axis=0)
        step = np.stack([np.bincount(bag.ravel(), np.repeat(back[:, k], bag.shape[1]), 1 << BITS)
                         for k in range(size)], axis=1).astype(np.float32)
        step[0] = 0
        squares += (step ** 2).mean(axis=1, keepdims=True)
        embedding -= rate * step / np.sqrt(squares)
    return ToxicityModel((embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
          most_per_class: int = 1500) -> ToxicityModel:
    """Fit on at most ``most_per_class`` labelled documents of each class.

    Rows without a label, key or text are not used. With labels of one class only, or none, every
    text gets that class's share as its score.
    """
    marked = labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")).where("y in (0, 1)")
    chosen = labelled_sample(marked, "y", "k", most_per_class).groupBy("k").agg(F.max("y").alias("y"))
    rows = docs.select(F.col(key).alias("k"), F.col(text).cast("binary").alias("t")).where("length(t) > 0")
    table = rows.join(F.broadcast(chosen), "k").select("k", "t", "y").toArrow().sort_by([("k", "ascending")])
    return fit(table["t"].to_pylist(), table["y"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", toxic_from: float = TOXIC_FROM,
          prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (0 or 1).

    Columns of ``docs`` with these names are replaced, unless a ``prefix`` gives the new ones other names.

    Null and empty texts hold no evidence and get the score of the softmax's bias.
    """
    def start():
        def make(column: pa.Array) -> list:
            data, ends = text_bytes(column)
            odds = np.concatenate([window_scores(model, data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                                   for a, b in slices(ends)])
            p = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            return [p, (p >= toxic_from).astype(np.int32)]
        return make

    return append_columns(docs, [text], f"{prefix}score double, {prefix}predicted int", start)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labels outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("held_out", held_out("doc_id", 4))
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out("doc_id", 4)))
    return score(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "score", "predicted")


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are not predicted to be toxic.

    Null and empty texts are judged by how common toxic texts are, so they stay where these are the fewer.
    Repeated rows stay or go together.
    """
    judged = score(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")), prefix="__")
    return judged.where("__predicted = 0").select(*docs.columns)
