"""The snapshot document the dashboard receives, and its text renderings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflow.functions.payloads import join_object, snapshot_part


def ranked_lists(ranked_words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse ranked words into two parallel arrays per group, in rank order.
    At most k rows per group reach each collect.  Columns: keys, words, frequencies."""
    grouped = ranked_words.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("rank", "word", "frequency"))).alias("r"))
    return grouped.select(*keys, F.col("r.word").alias("words"),
                          F.col("r.frequency").alias("frequencies"))


def snapshot_documents(summary: DataFrame, ranked_words: DataFrame,
                       keys: Sequence[str] = ()) -> DataFrame:
    """One snapshot document per group of ``keys`` (one in all when empty).

    ``summary`` has keys, language, repo_count, avg_stars for every configured language;
    ``ranked_words`` has keys, language, rank, word, frequency.  Each language contributes
    ``i_<n>``, ``iii_<n>`` and ``iv_<n>`` with ``<n>`` its lower-case name.
    Columns: keys, document.
    """
    lists = ranked_lists(ranked_words, [*keys, "language"])
    rows = summary.join(lists, [*keys, "language"], "left")
    name = F.lower(F.col("language"))
    part = snapshot_part(name, F.col("repo_count"), F.col("avg_stars"),
                         F.coalesce(F.col("words"), F.array().cast("array<string>")),
                         F.coalesce(F.col("frequencies"), F.array().cast("array<bigint>")))
    docs = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return docs.select(*keys, join_object(F.col("parts")).alias("document"))
