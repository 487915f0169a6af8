"""What the analytics job publishes after every batch, kept up to date from the steps of repositories.

Totals and word counts of each language live in Spark's state store. The words of a language are dealt over
several parts by their hash, so that a language with most of the repositories isn't one task's work. A part knows its own
most frequent words; the parts of a language are merged when a micro-batch is written.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from repoflow.config import TOP_WORDS
from repoflow.functions.payloads import batch_counts_payload, join_object, snapshot_part
from repoflow.operators.words import PARTS, MostFrequent

#: Sums that a task holds before it hands them on.
HELD_SUMS = 500_000

DELTA = ("batch_id bigint, language string, part int, repos bigint, stars bigint, active bigint, "
         "words array<string>, changes array<bigint>")

TOTALS = StructType([StructField(n, LongType()) for n in ("repos", "stars", "active", "floor", "last_batch")]
                    + [StructField("leaders", ArrayType(StringType()))])
WORD = StructType([StructField("word", StringType())])
COUNT = StructType([StructField("n", LongType())])
PART_RESULT = StructType([StructField("batch_id", LongType()), StructField("language", StringType()),
                          *[StructField(n, LongType()) for n in ("repos", "stars", "active", "running_active")],
                          StructField("words", ArrayType(StringType())), StructField("frequencies", ArrayType(LongType()))])
_part_result = Row(*PART_RESULT.names)


class LanguageTotals(StatefulProcessor):
    """Running totals and word counts of one part of a language, with a result for every batch."""

    def __init__(self, k: int):
        self.k = k

    def init(self, handle) -> None:
        self.totals = handle.getValueState("totals", TOTALS)
        self.word_counts = handle.getMapState("words", WORD, COUNT)

    def _read(self, word: str) -> int:
        found = self.word_counts.getValue((word,))
        return found[0] if found else 0

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        batches = defaultdict(lambda: ([0, 0, 0], defaultdict(int)))  # summed, as many tasks send the same words
        for batch, _, _, *totals, words, changes in rows:
            sums, counts = batches[batch]
            for i, change in enumerate(totals):
                sums[i] += change
            for word, change in zip(words, changes):
                counts[word] += change
        repos, stars, running, floor, last, leaders = self.totals.get() or (0, 0, 0, 0, None, [])
        ranking = MostFrequent(self.k, self._read, lambda: ((w[0], n[0]) for w, n in self.word_counts.iterator()),
                               floor, leaders)
        for batch in sorted(batches):
            (more_repos, more_stars, active), counts = batches.pop(batch)
            repos, stars, running = repos + more_repos, stars + more_stars, running + active
            for word, change in counts.items():
                if change:
                    ranking.add(word, change)
            if last is None or batch > last:
                top = ranking.top()
                yield _part_result(batch, key[0], repos, stars, active, running, [w for w, _ in top], [n for _, n in top])
                last = batch
        for word, n in ranking.counts.items():
            if n:
                self.word_counts.updateValue((word,), (n,))
            elif self.word_counts.containsKey((word,)):
                self.word_counts.removeKey((word,))
        self.totals.update((repos, stars, running, ranking.floor, last, list(ranking.leaders)))

    def close(self) -> None:
        pass


def _deltas(languages: Sequence[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Steps as changes of totals and word counts, summed within each task as far as ``HELD_SUMS`` allows."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, words = defaultdict(lambda: [0, 0, 0]), defaultdict(Counter)

        def summed() -> pd.DataFrame:
            """One row for each batch, language and part."""
            parts = {key: (*sums, [], []) for key, sums in totals.items()}
            for (batch, language), counts in words.items():
                for word, n in counts.items():
                    if word and n:
                        key = batch, language, zlib.crc32(word.encode()) % PARTS
                        *_, own, changes = parts.setdefault(key, (0, 0, 0, [], []))
                        own.append(word)
                        changes.append(n)
            totals.clear()
            words.clear()
            return pd.DataFrame([(*key, *values) for key, values in parts.items()], columns=[
                "batch_id", "language", "part", "repos", "stars", "active", "words", "changes"])

        for frame in frames:
            for key in product(frame["batch_id"].unique().tolist(), languages, range(PARTS)):
                totals[key]  # every part has a result for every batch
            active = frame[frame["active_language"].notna()]
            for key, n in active.groupby(["batch_id", "active_language"]).size().items():
                totals[*key, 0][2] += n
            changed = frame[frame["changed"].astype(bool)]
            for sign, columns in ((1, ["language", "stars", "description"]), (-1, ["old_language", "old_stars", "old_description"])):
                texts = defaultdict(list)
                for batch, language, stars, text in zip(changed["batch_id"], *(changed[c] for c in columns)):
                    if language is None:
                        continue
                    total = totals[batch, language, 0]
                    total[0] += sign
                    total[1] += sign * int(stars)
                    texts[batch, language].append(text)
                for key, own in texts.items():
                    found = " ".join(own).split(" ")
                    if sign > 0:
                        words[key].update(found)
                    else:
                        words[key].subtract(found)
            if len(totals) + sum(map(len, words.values())) > HELD_SUMS:
                yield summed()
        yield summed()
    return count


def batch_results(steps: DataFrame, languages: Sequence[str], k: int = TOP_WORDS) -> DataFrame:
    """For every batch in ``steps`` the results of each part of each language, as of the end of the batch."""
    return (steps.mapInPandas(_deltas(list(languages)), DELTA).groupBy("language", "part")
            .transformWithState(LanguageTotals(k), PART_RESULT, "Append", "None"))


def merged_results(parts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """One row for each batch and language: repo_count, avg_stars, the ``k`` most frequent words with their
    frequencies, active_repos and their running total."""
    ranked = F.slice(F.array_sort(F.transform(F.flatten(F.collect_list(F.arrays_zip("words", "frequencies"))), lambda w: F.struct(
        (-w["frequencies"]).alias("less"), w["words"].alias("word")))), 1, k)
    found = parts.groupBy("batch_id", "language").agg(
        F.sum("repos").alias("repo_count"), F.sum("stars").alias("stars"), F.sum("active").alias("active_repos"),
        F.sum("running_active").alias("running_active"), ranked.alias("ranked"))
    return found.select(
        "batch_id", "language", "repo_count",
        F.when(F.col("repo_count") > 0, F.col("stars") / F.col("repo_count")).alias("avg_stars"),
        F.col("ranked.word").alias("words"), F.transform("ranked", lambda w: -w["less"]).alias("frequencies"),
        "active_repos", "running_active")


def documents(results: DataFrame, languages: Sequence[str], ready_gate: bool = False) -> DataFrame:
    """Results as the documents that the dashboard receives: batch_id, kind, document.

    With ``ready_gate``, snapshots wait for the first batch in which every language has a word.
    """
    part = snapshot_part(F.lower("language"), F.col("repo_count"), F.col("avg_stars"), F.col("words"), F.col("frequencies"))
    snapshots = (results.where(F.col("language").isin(list(languages))).groupBy("batch_id")
                 .agg(F.array_sort(F.collect_list(part)).alias("parts"), F.min(F.size("words")).alias("least")))
    if ready_gate:
        snapshots = snapshots.where("least > 0")
    counts = batch_counts_payload(results.withColumn("repo_count", F.col("active_repos")))
    return (snapshots.select("batch_id", F.lit("snapshot").alias("kind"), join_object(F.col("parts")).alias("document"))
            .union(counts.select("batch_id", F.lit("batch_counts"), "payload")))


@dataclass
class Publisher:
    """``foreachBatch`` handler: writes a micro-batch's results under ``root`` and hands on its documents.

    The folder is named by the micro-batch, so one that runs again after a failure replaces its own output.
    ``publish(batch_id, kind, document)`` may then see a document again, with the same batch and kind.
    """
    root: str
    languages: Sequence[str]
    publish: Callable[[int, str, str], None] | None = None
    ready_gate: bool = False
    echo: bool = False
    k: int = TOP_WORDS

    def __call__(self, parts: DataFrame, epoch: int) -> None:
        path = f"{self.root}/results/epoch={epoch}"
        merged_results(parts, self.k).write.mode("overwrite").parquet(path)
        results = parts.sparkSession.read.parquet(path)
        if self.echo:
            results.orderBy("batch_id", "language").show(truncate=False)
        if self.publish:
            for row in documents(results, self.languages, self.ready_gate).orderBy("batch_id", "kind").toLocalIterator():
                self.publish(row["batch_id"], row["kind"], row["document"])

    def results(self, spark: SparkSession) -> DataFrame:
        """All results so far, by batch and language."""
        return spark.read.parquet(f"{self.root}/results").drop("epoch")
