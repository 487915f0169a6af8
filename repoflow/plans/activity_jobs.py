"""Jobs over recent-push activity: per-batch active repositories, trends and running totals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repoflow.config import TREND_POINTS
from repoflow.functions.payloads import batch_counts_payload
from repoflow.functions.times import epoch_seconds
from repoflow.operators import activity, metrics
from repoflow.operators.observations import distinct_observations, valid_observations
from repoflow.operators.sequence import exact_medians
from repoflow.plans.common import RUN_START, Inputs


def _kept(inputs: Inputs, start, anchor: str = "batch_end") -> DataFrame:
    return activity.dedup_recent(activity.recent_rows(inputs.observations, start, anchor))


def recent_pushes(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Observations pushed within 60 s before the end of their batch (one row per seq)."""
    recent = activity.recent_rows(Inputs(spark, folder).observations, start)
    return distinct_observations(
        recent.select("seq", "batch_id", "language", "full_name", "pushed_at"))


def batch_dedup(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per batch, one recent row per repository: the earliest push, the latest arrival on ties."""
    return _kept(Inputs(spark, folder), start)


def active_repos(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per batch and language, repositories pushed to within 60 s before the batch ended."""
    return activity.active_counts(_kept(Inputs(spark, folder), start))


def active_repos_since_start(spark: SparkSession, folder: str,
                             start: str | datetime = RUN_START) -> DataFrame:
    """Active repositories per batch with the cutoff frozen 60 s before the run started."""
    return activity.active_counts(_kept(Inputs(spark, folder), start, anchor="run_start"))


def activity_pivot(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per-batch active counts with one column per configured language (its short code)."""
    inputs = Inputs(spark, folder)
    counts = activity.active_counts(_kept(inputs, start))
    return activity.activity_pivot(counts, inputs.config.names, inputs.config.short_codes, start)


def _filled_counts(inputs: Inputs, start) -> DataFrame:
    counts = activity.active_counts(_kept(inputs, start))
    grid = metrics.batch_range(inputs.spark, inputs.observations, inputs.config)
    return activity.counts_on_grid(counts, grid)


def activity_trend(spark: SparkSession, folder: str, start: str | datetime = RUN_START,
                   points: int = TREND_POINTS) -> DataFrame:
    """The five-point activity trend as of every batch, zero-filled, labelled HH:mm:ss."""
    inputs = Inputs(spark, folder)
    return activity.trend_as_of_batch(_filled_counts(inputs, start), start, points)


def activity_trend_drop_gaps(spark: SparkSession, folder: str, start: str | datetime = RUN_START,
                             points: int = TREND_POINTS) -> DataFrame:
    """The final trend when the first report and incomplete batches are dropped."""
    inputs = Inputs(spark, folder)
    counts = activity.active_counts(_kept(inputs, start))
    return activity.trend_drop_gaps(counts, inputs.config.names, inputs.config.short_codes,
                                    start, points)


def running_counts(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Running totals of active counts per configured language over batches."""
    return activity.running_counts(_filled_counts(Inputs(spark, folder), start))


def hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct repositories pushed to within each hour of arrival, per language."""
    return activity.hourly_activity(Inputs(spark, folder).observations)


def batch_payload(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per batch with activity, the batch-count message: a JSON list of JSON strings."""
    counts = activity.active_counts(_kept(Inputs(spark, folder), start))
    return batch_counts_payload(counts)


def push_coverage(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per hour and language of the pushes since the run began: how many there were, how many were seen in time
    for the activity count, and the median delay until they were first seen.
    Columns: hour_start, language, pushes, in_time, median_delay_s."""
    began = F.timestamp_seconds(F.lit(epoch_seconds(start)))
    rows = valid_observations(Inputs(spark, folder).observations).where(F.col("pushed_at") >= began)
    in_time = F.col("pushed_at") >= activity.recency_cutoff("batch_end", start)
    pushes = rows.groupBy("full_name", "pushed_at").agg(
        F.min_by(F.struct("language", "arrived_at"), "seq").alias("first"), F.max(in_time.cast("int")).alias("in_time"))
    pushes = pushes.select(F.date_trunc("hour", "pushed_at").alias("hour_start"), "first.language", "in_time",
                           (F.unix_micros("first.arrived_at") - F.unix_micros("pushed_at")).alias("delay"))
    keys = ["hour_start", "language"]
    counts = pushes.groupBy(*keys).agg(F.count("*").alias("pushes"), F.sum("in_time").alias("in_time"))
    medians = exact_medians(pushes, keys, "delay", width=1_000_000)
    return counts.join(medians, keys).select(*keys, "pushes", "in_time", (F.col("median") / 1e6).alias("median_delay_s"))


def push_retention(spark: SparkSession, folder: str, start: str | datetime = RUN_START) -> DataFrame:
    """Per hour of first push and language, repositories pushed to again in later hours: lasting projects or one-off
    pushes."""
    return activity.push_retention(Inputs(spark, folder).observations, start)
