"""Jobs over repository state: the state itself, its history and the per-language summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.config import RECENT_REPOS
from repoflow.functions.text import clean_text
from repoflow.operators import metrics, state
from repoflow.operators.observations import batch_heads, valid_observations
from repoflow.operators.ranking import top_k
from repoflow.operators.sequence import with_previous
from repoflow.plans.common import Inputs
from repoflow.session import new_output_dir
from repoflow.sinks.tables import write_table_version


def repo_state(spark: SparkSession, folder: str) -> DataFrame:
    """One state row per repository under the default rule (smallest first-of-batch row)."""
    return state.repo_state(Inputs(spark, folder).observations)


def repo_state_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """One state row per repository: its smallest tuple over all rows, whatever the batching."""
    return state.earliest_state(Inputs(spark, folder).observations)


def repo_state_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """One state row per repository: the first row that arrived."""
    return state.first_seen_state(Inputs(spark, folder).observations)


def language_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured language, repositories in state and their mean stars."""
    inputs = Inputs(spark, folder)
    return metrics.language_summary(state.fold_batch_heads(inputs.key_heads), inputs.config)


def repo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured language, repositories in state (each once, under its state language)."""
    return language_summary(spark, folder).select("language", "repo_count")


def average_stars(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured language, mean stars over repositories in state."""
    return language_summary(spark, folder).select("language", "avg_stars")


def state_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the repositories whose state row was inserted or replaced."""
    history = state.state_history(Inputs(spark, folder).heads)
    return history.select("batch_id", "full_name", "change", "language", "pushed_at", "stars",
                          "old_language", "old_pushed_at", "old_stars")


def new_repos_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch and language, repositories entering state, with a running total."""
    return metrics.new_repos_per_batch(state.state_history(Inputs(spark, folder).key_heads))


def summary_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The language summary as it stood after each batch, including batches without rows."""
    inputs = Inputs(spark, folder)
    grid = metrics.batch_range(spark, inputs.observations, inputs.config)
    return metrics.summary_by_batch(state.state_history(inputs.key_heads), grid)


def multi_language_repos(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories returned by more than one feed, with the language their state uses."""
    obs = Inputs(spark, folder).observations
    return state.multi_language_repos(obs, state.repo_state(obs, with_description=False))


def state_policy_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories whose state row depends on the merge rule."""
    return state.state_policy_diff(state.state_profiles(Inputs(spark, folder).observations))


def state_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Repositories whose kept state row no longer matches their latest observation."""
    return state.state_staleness(state.state_profiles(Inputs(spark, folder).observations))


def merge_state_checkpoint(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resume from a saved state and upsert this run's observations into it.

    The merged state is written as a new version of the state table under ``out`` (a fresh
    folder under the shared folder when not given) and read back.
    """
    inputs = Inputs(spark, folder)
    merged = state.merge_checkpoint(inputs.table("state_checkpoint"),
                                    batch_heads(inputs.observations))
    root = out or new_output_dir(spark, "repo_state")
    return write_table_version(merged, root)


def recently_updated(spark: SparkSession, folder: str, n: int = RECENT_REPOS) -> DataFrame:
    """Per configured language, the n repositories with the latest push, each repository
    represented by its latest valid row, as the search feed orders them."""
    inputs = Inputs(spark, folder)
    latest = (valid_observations(inputs.observations)
              .groupBy("full_name")
              .agg(F.max_by(F.struct("language", "pushed_at", "stars"), "seq").alias("r"))
              .select("full_name", "r.language", "r.pushed_at", "r.stars")
              .where(F.col("language").isin(inputs.config.names)))
    ranked = top_k(latest, ["language"], [F.desc("pushed_at"), F.asc("full_name")], n)
    return ranked.select("language", F.col("rank").cast("int"), "full_name", "pushed_at", "stars")


def star_gainers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per configured language, the n repositories that gained the most stars between their first and latest row: what
    is trending.  A repository counts under its latest row's language.
    Columns: language, rank, full_name, gained, stars."""
    inputs = Inputs(spark, folder)
    repos = valid_observations(inputs.observations).groupBy("full_name").agg(
        F.min_by("stars", "seq").alias("first"), F.max_by(F.struct("language", "stars"), "seq").alias("r"))
    gains = repos.select("r.language", "full_name", (F.col("r.stars") - F.col("first")).alias("gained"), "r.stars")
    gains = gains.where((F.col("gained") > 0) & F.col("language").isin(inputs.config.names))
    ranked = top_k(gains, ["language"], [F.desc("gained"), F.asc("full_name")], n)
    return ranked.select("language", F.col("rank").cast("int"), "full_name", "gained", "stars")


def approx_repo_counts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct repositories per feed label over all valid rows (HyperLogLog++,
    relative standard deviation ``rsd``); a repository seen in two feeds counts in both."""
    valid = valid_observations(Inputs(spark, folder).observations)
    return valid.groupBy("language").agg(
        F.approx_count_distinct("full_name", rsd).cast("double").alias("approx_repos"))


def star_distribution(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per configured language, the spread of star counts over repositories in state: count,
    minimum, median, 90th and 99th percentile and maximum.  The mean alone is dominated by a
    few very popular repositories; the percentiles show the typical repository.  Percentiles
    use Spark's mergeable quantile sketch (rank error at most 1/``accuracy``)."""
    inputs = Inputs(spark, folder)
    st = (state.repo_state(inputs.observations, with_description=False)
          .where(F.col("language").isin(inputs.config.names)))
    per_language = st.groupBy("language").agg(
        F.count("*").alias("repo_count"), F.min("stars").alias("min_stars"),
        F.percentile_approx("stars", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("stars").alias("max_stars"))
    return (inputs.config.as_frame(spark).select("language")
            .join(per_language, "language", "left")
            .select("language", F.coalesce("repo_count", F.lit(0)).alias("repo_count"),
                    "min_stars", F.col("q")[0].alias("p50_stars"), F.col("q")[1].alias("p90_stars"),
                    F.col("q")[2].alias("p99_stars"), "max_stars"))


def description_changes(spark: SparkSession, folder: str, chunk_rows: int = 1_000_000) -> DataFrame:
    """Repositories whose cleaned description differs from their previous observation, per batch: how often the
    text kept in state goes stale.  Columns: batch_id, full_name, changes, description (the last changed one).

    A repository's rows are compared in chunks of at most ``chunk_rows`` numbers of ``seq``. Redelivered copies
    follow their own text, so they are no change.
    """
    rows = valid_observations(Inputs(spark, folder).observations).select(
        "batch_id", "full_name", "seq", clean_text("description").alias("description"))
    compared = with_previous(rows, ["full_name"], ["seq"], F.floor(F.col("seq") / chunk_rows), "description")
    return (compared.where(F.col("description") != F.col("previous")).groupBy("batch_id", "full_name")
            .agg(F.count("*").alias("changes"), F.max_by("description", "seq").alias("description")))
