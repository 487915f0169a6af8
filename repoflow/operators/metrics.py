"""Per-language results over repository state: counts, mean stars and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflow.sources.tables import LanguageConfig


def language_summary(state: DataFrame, config: LanguageConfig) -> DataFrame:
    """Per configured language: number of state rows and their mean stars (0 and null when the
    language has none).  The state is filtered by language only after it was built, so a
    repository seen in two feeds counts once, under its state row's language.
    Columns: language, repo_count, avg_stars."""
    spark = state.sparkSession
    per_language = (state.where(F.col("language").isin(config.names))
                    .groupBy("language")
                    .agg(F.count("*").alias("repo_count"), F.avg("stars").alias("avg_stars")))
    return (config.as_frame(spark).select("language", "ordinal")
            .join(per_language, "language", "left")
            .select("language",
                    F.coalesce("repo_count", F.lit(0)).cast("bigint").alias("repo_count"),
                    F.col("avg_stars").cast("double").alias("avg_stars")))


def batch_range(spark: SparkSession, observations: DataFrame, config: LanguageConfig) -> DataFrame:
    """Every (batch_id, language) pair for batches 0..max(batch_id) and configured languages.

    The range is generated by ``sequence`` from a scalar subquery, so nothing is collected and
    no cross join is planned.  Columns: batch_id, language, ordinal.
    """
    last = observations.agg(F.max("batch_id"))
    return (config.as_frame(spark)
            .select("language", "ordinal",
                    F.explode(F.sequence(F.lit(0).cast("bigint"), last.scalar())).alias("batch_id"))
            .select("batch_id", "language", "ordinal"))


def signed_state_deltas(history: DataFrame) -> DataFrame:
    """Turn state changes into signed contributions: +1 row and +stars for the new language,
    -1 and -stars for the replaced one.  Columns: batch_id, language, d_count, d_stars."""
    new = history.select("batch_id", "language", F.lit(1).alias("d_count"),
                         F.col("stars").alias("d_stars"))
    old = (history.where(F.col("change") == "replace")
           .select("batch_id", F.col("old_language").alias("language"),
                   F.lit(-1).alias("d_count"), (-F.col("old_stars")).alias("d_stars")))
    return new.unionByName(old)


def state_deltas_by_batch(history: DataFrame) -> DataFrame:
    """Signed count and star changes per (batch_id, language) of a change history.
    Columns: batch_id, language, d_count, d_stars."""
    return (signed_state_deltas(history)
            .groupBy("batch_id", "language")
            .agg(F.sum("d_count").alias("d_count"), F.sum("d_stars").alias("d_stars")))


def accumulate_summary(deltas: DataFrame, grid: DataFrame) -> DataFrame:
    """Running repository count and mean stars per language over the (batch_id, language) grid
    from per-batch signed deltas.  Columns: batch_id, language, repo_count, avg_stars."""
    running = Window.partitionBy("language").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    acc = (grid.join(deltas, ["batch_id", "language"], "left")
           .withColumn("repo_count", F.coalesce(F.sum("d_count").over(running), F.lit(0)))
           .withColumn("star_sum", F.sum("d_stars").over(running)))
    return acc.select(
        "batch_id", "language", F.col("repo_count").cast("bigint").alias("repo_count"),
        F.when(F.col("repo_count") > 0, F.col("star_sum") / F.col("repo_count"))
        .cast("double").alias("avg_stars"))


def summary_by_batch(history: DataFrame, grid: DataFrame) -> DataFrame:
    """Repository count and mean stars of the state as of each batch, per configured language.

    Built from the change history instead of re-folding the state for every batch: the changes
    of a batch are summed per language, joined onto the (batch, language) grid and accumulated
    with a running window.  Columns: batch_id, language, repo_count, avg_stars.
    """
    return accumulate_summary(state_deltas_by_batch(history), grid)


def new_repos_per_batch(history: DataFrame) -> DataFrame:
    """Repositories entering state per batch and language, with a running total per language.
    Columns: batch_id, language, new_repos, cum_repos."""
    running = Window.partitionBy("language").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (history.where(F.col("change") == "insert")
            .groupBy("batch_id", "language").agg(F.count("*").alias("new_repos"))
            .withColumn("cum_repos", F.sum("new_repos").over(running)))
