"""Description words: per-language frequencies and top-k rankings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from heapq import nlargest, nsmallest

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflow.config import TOP_WORDS
from repoflow.functions.text import explode_words, split_words
from repoflow.operators.ranking import top_k

#: Parts over which the words of each language are dealt.
PARTS = 8


def words_of(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per word occurrence of each row's cleaned ``description``: ``keys`` + word."""
    return (rows.select(*keys, explode_words("description").alias("word"))
            .where(F.col("word") != ""))


def word_frequencies(rows: DataFrame, keys: Sequence[str] = ("language",)) -> DataFrame:
    """Occurrences of each word per group (a word repeated in one description counts each
    time).  Columns: keys, word, frequency."""
    return words_of(rows, keys).groupBy(*keys, "word").agg(F.count("*").alias("frequency"))


def rank_words(frequencies: DataFrame, keys: Sequence[str] = ("language",),
               k: int = TOP_WORDS) -> DataFrame:
    """Ranks 1..k per group by frequency descending, then word ascending (code point order).
    Columns: keys, rank, word, frequency."""
    ranked = top_k(frequencies, keys, [F.desc("frequency"), F.asc("word")], k)
    return ranked.select(*keys, F.col("rank").cast("int"), "word", "frequency")


def word_deltas(history: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Signed word counts per (batch_id, language, word) from state changes: the new row's
    words are added under its language, a replaced row's words removed under its old one.
    Columns: batch_id, language, word, d (non-zero)."""
    added = words_of(history.select("batch_id", "language", "description"),
                     ["batch_id", "language"]).withColumn("d", F.lit(1))
    removed = words_of(
        history.where(F.col("change") == "replace")
        .select("batch_id", F.col("old_language").alias("language"),
                F.col("old_description").alias("description")),
        ["batch_id", "language"]).withColumn("d", F.lit(-1))
    return (added.unionByName(removed)
            .where(F.col("language").isin(list(languages)))
            .groupBy("batch_id", "language", "word").agg(F.sum("d").alias("d"))
            .where(F.col("d") != 0))


class MostFrequent:
    """The ``k`` most frequent words while counts rise and fall.

    All words counted more than ``floor`` times are held as leaders, so while there are ``k`` of them no
    other word can be among the first ``k``. Only when too few are left are all counts looked through.
    """

    def __init__(self, k: int, read: Callable[[str], int], read_all: Callable[[], Iterable[tuple[str, int]]],
                 floor: int = 0, leaders: Sequence[str] = ()):
        self.k, self.read, self.read_all, self.floor = k, read, read_all, floor
        self.counts: dict[str, int] = {}  # those touched so far, newer than what is stored
        self.leaders = {word: self.count(word) for word in leaders}

    def count(self, word: str) -> int:
        if word not in self.counts:
            self.counts[word] = self.read(word)
        return self.counts[word]

    def add(self, word: str, change: int) -> None:
        self.counts[word] = n = self.count(word) + change
        if n > self.floor:
            self.leaders[word] = n
        else:
            self.leaders.pop(word, None)

    def _hold(self, counts: dict[str, int]) -> None:
        """Hold about ten times as many leaders as asked for, with all that are as frequent as the last."""
        first = nlargest(10 * self.k + 1, counts.values())
        self.floor = first[-1] if len(first) > 10 * self.k else 0
        if first and first[min(self.k, len(first)) - 1] <= self.floor:
            self.floor -= 1
        self.leaders = {word: n for word, n in counts.items() if n > self.floor}

    def top(self) -> list[tuple[str, int]]:
        if len(self.leaders) < self.k and self.floor:
            self._hold({**dict(self.read_all()), **self.counts})
        elif len(self.leaders) > 20 * self.k:
            self._hold(self.leaders)
        return nsmallest(self.k, self.leaders.items(), key=lambda item: (-item[1], item[0]))


def ranked_words_by_batch(deltas: DataFrame, last_batch: int, k: int = TOP_WORDS) -> DataFrame:
    """Top ``k`` words per language as of every batch up to ``last_batch``.

    The words of a language are dealt over ``PARTS`` parts by their hash. Each part is swept through once, in the
    order of batches, keeping its most frequent words while counts change. The parts' words are then ranked
    together. What a task holds grows with its words, not with the length of the run.
    Columns: batch_id, language, rank, word, frequency.
    """
    def sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, ranking, batch = None, None, 0

        def results(upto: int) -> Iterator[pd.DataFrame]:
            top = ranking.top() if ranking and batch < upto else []
            for first in range(batch, upto if top else batch, 1000):
                batches = range(first, min(first + 1000, upto))
                yield pd.DataFrame([(b, part[0], word, n) for b in batches for word, n in top],
                                   columns=["batch_id", "language", "word", "frequency"])

        for frame in frames:
            for row in frame.itertuples(index=False):
                if (row.language, row.part) != part:
                    yield from results(last_batch + 1)
                    part, ranking, batch = (row.language, row.part), MostFrequent(k, lambda word: 0, lambda: ()), 0
                if row.batch_id > batch:
                    yield from results(row.batch_id)
                    batch = row.batch_id
                ranking.add(row.word, row.d)
        yield from results(last_batch + 1)

    dealt = deltas.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(PARTS)).cast("int"))
    tops = (dealt.repartition("language", "part").sortWithinPartitions("language", "part", "batch_id")
            .mapInPandas(sweep, "batch_id bigint, language string, word string, frequency bigint"))
    return rank_words(tops, ["batch_id", "language"], k).select("batch_id", "language", "rank", "word", "frequency")


def distinctive_words(rows: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words per language that most set its repositories apart from those of the other languages.

    A repository counts once for each distinct word. The score is the log-likelihood ratio of the word's share
    among the language's repositories and among the others'; only words that are more common in the language than
    expected qualify.  Columns: language, rank, word, repos, other_repos, score.
    """
    distinct = F.explode(F.array_distinct(split_words("description"))).alias("word")
    counts = (rows.select("language", distinct).where(F.col("word") != "")
              .groupBy("language", "word").agg(F.count("*").alias("a")))
    own = counts.groupBy("language").agg(F.sum("a").alias("own_total"))
    totals = own.select("language", "own_total", F.sum("own_total").over(Window.partitionBy()).alias("total"))
    scored = (counts.withColumn("both", F.sum("a").over(Window.partitionBy("word"))).join(totals, "language")
              .withColumn("b", F.col("both") - F.col("a")))
    expected = F.col("own_total") * F.col("both") / F.col("total")
    other = (F.col("total") - F.col("own_total")) * F.col("both") / F.col("total")
    term = lambda n, e: F.when(n > 0, n * F.log(n / e)).otherwise(0.0)
    scored = scored.where(F.col("a") > expected).withColumn(
        "score", 2 * (term(F.col("a"), expected) + term(F.col("b"), other)))
    return top_k(scored, ["language"], [F.desc("score"), F.asc("word")], k).select(
        "language", F.col("rank").cast("int"), "word", F.col("a").alias("repos"), F.col("b").alias("other_repos"), "score")
