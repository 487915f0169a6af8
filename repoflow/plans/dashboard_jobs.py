"""Jobs over the result documents the dashboard received."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflow.operators import dashboard
from repoflow.plans.common import Inputs
from repoflow.session import new_output_dir
from repoflow.sinks.tables import write_table_version


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("dashboard_posts")


def latest_results(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The latest parsing result per run and endpoint, written as a new version of the
    latest-results table under ``out``."""
    latest = dashboard.latest_per_key(_posts(spark, folder), ["run_id", "endpoint"])
    return write_table_version(latest, out or new_output_dir(spark, "latest_results"))


def dedup_dashboard_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Retried deliveries collapsed to one post per run, endpoint and batch."""
    return dashboard.dedup_posts(_posts(spark, folder))


def snapshot_post_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Received snapshot documents decoded to one row per post and language."""
    return dashboard.snapshot_metrics(_posts(spark, folder))


def batch_counts_map(spark: SparkSession, folder: str) -> DataFrame:
    """Received batch-count messages decoded to a language -> count map per post."""
    return dashboard.batch_count_maps(_posts(spark, folder))


def dashboard_trend_from_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's final five-point trend rebuilt from received batch-count posts."""
    return dashboard.trend_from_posts(_posts(spark, folder))


def trend_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the batches whose activity point is missing from the trend."""
    return dashboard.trend_gaps(_posts(spark, folder))


def run_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every run's final results and total activity per language, so that runs can be compared, written as a new
    version of the archive under ``out``."""
    return write_table_version(dashboard.run_archive(_posts(spark, folder)), out or new_output_dir(spark, "run_archive"))
