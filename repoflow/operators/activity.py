"""Recent-push activity: which repositories were pushed to shortly before each batch ended.

The anchor of the recency test is a parameter.  ``batch_end`` (the default) keeps pushes within
``RECENT_SECONDS`` before the end of the row's own batch, as the dashboard describes it.
``run_start`` freezes the cutoff at ``RECENT_SECONDS`` before the job started, which is what a
job that reads the clock once at start-up computes.  There is no upper bound in either case.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repoflow.config import BATCH_SECONDS, RECENT_SECONDS, TREND_POINTS
from repoflow.functions.text import clean_text
from repoflow.functions.times import batch_end, clock_label, epoch_seconds
from repoflow.operators.observations import valid_observations


def recency_cutoff(anchor: str, start: str | datetime, batch_seconds: int = BATCH_SECONDS,
                   recent_seconds: int = RECENT_SECONDS) -> F.Column:
    if anchor == "batch_end":
        end = batch_end("batch_id", start, batch_seconds)
        return end - F.make_dt_interval(secs=F.lit(recent_seconds))
    if anchor == "run_start":
        return F.timestamp_seconds(F.lit(epoch_seconds(start) - recent_seconds))
    raise ValueError(f"unknown anchor {anchor!r}")


def recent_rows(observations: DataFrame, start: str | datetime, anchor: str = "batch_end",
                batch_seconds: int = BATCH_SECONDS,
                recent_seconds: int = RECENT_SECONDS) -> DataFrame:
    """Valid rows whose push is at or after the cutoff (copies still present).

    The batch-end cutoff depends on ``batch_id`` and cannot reach the Parquet reader, so the
    bound it implies for every batch from 0 on (``start - recent_seconds``) is added as a
    literal filter as well; it changes no result and lets the scan skip row groups of stale
    pushes.
    """
    cutoff = recency_cutoff(anchor, start, batch_seconds, recent_seconds)
    rows = valid_observations(observations)
    if anchor == "batch_end":
        earliest = F.timestamp_seconds(F.lit(epoch_seconds(start) - recent_seconds))
        rows = rows.where((F.col("batch_id") < 0) | (F.col("pushed_at") >= earliest))
    return rows.where(F.col("pushed_at") >= cutoff)


def dedup_recent(recent: DataFrame, with_description: bool = False) -> DataFrame:
    """Per (batch_id, full_name) keep the earliest push; the latest arrival wins ties.

    The key is the repository alone, so a repository recent under two feeds in one batch counts
    once, under the kept row's language.  Columns: batch_id, full_name, language, pushed_at,
    seq (and the cleaned description when asked).
    """
    fields = [F.col("pushed_at"), (-F.col("seq")).alias("neg_seq"), F.col("language"),
              F.col("seq")]
    if with_description:
        fields.append(F.col("description"))
    kept = recent.groupBy("batch_id", "full_name").agg(F.min(F.struct(*fields)).alias("k"))
    cols = ["batch_id", "full_name", "k.language", "k.pushed_at", "k.seq"]
    out = kept.select(*cols)
    if with_description:
        out = kept.select(*cols, clean_text("k.description").alias("description"))
    return out


def active_counts(kept: DataFrame) -> DataFrame:
    """Per (batch_id, language) the number of kept repositories; no rows for zero.
    Columns: batch_id, language, repo_count."""
    return kept.groupBy("batch_id", "language").agg(F.count("*").alias("repo_count"))


def activity_pivot(counts: DataFrame, languages: list[str], short_codes: list[str],
                   start: str | datetime, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """One row per batch with a positive count in a configured language and one column per
    configured language (named by its short code), 0 when absent.
    Columns: batch_id, batch_time, <short codes...>."""
    code_of = F.create_map(*[x for lang, code in zip(languages, short_codes)
                             for x in (F.lit(lang), F.lit(code))])
    configured = (counts.where(F.col("language").isin(languages))
                  .withColumn("code", code_of[F.col("language")]))
    wide = configured.groupBy("batch_id").pivot("code", short_codes).agg(F.sum("repo_count"))
    return wide.select(
        "batch_id", batch_end("batch_id", start, batch_seconds).alias("batch_time"),
        *[F.coalesce(F.col(code), F.lit(0)).cast("bigint").alias(code) for code in short_codes])


def counts_on_grid(counts: DataFrame, grid: DataFrame) -> DataFrame:
    """Active counts on every (batch_id, configured language), 0 where a batch has none."""
    return (grid.join(counts, ["batch_id", "language"], "left")
            .select("batch_id", "language", "ordinal",
                    F.coalesce("repo_count", F.lit(0)).cast("bigint").alias("repo_count")))


def running_counts(filled: DataFrame) -> DataFrame:
    """Running total of active counts per language over batches 0..b.
    Columns: batch_id, language, running_active."""
    running = Window.partitionBy("language").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.select("batch_id", "language",
                         F.sum("repo_count").over(running).cast("bigint").alias("running_active"))


def trend_as_of_batch(filled: DataFrame, start: str | datetime, points: int = TREND_POINTS,
                      batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """For each batch and language, the last ``points`` counts (oldest first, zero-filled) and
    the matching batch end labels.  Columns: batch_id, language, points, labels."""
    frame = Window.partitionBy("language").orderBy("batch_id").rowsBetween(-(points - 1), 0)
    labelled = filled.withColumn("label", clock_label(batch_end("batch_id", start, batch_seconds)))
    return labelled.select(
        "batch_id", "language",
        F.collect_list("repo_count").over(frame).alias("points"),
        F.collect_list("label").over(frame).alias("labels"))


def trend_drop_gaps(counts: DataFrame, languages: list[str], short_codes: list[str],
                    start: str | datetime, points: int = TREND_POINTS,
                    batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """The trend as a dashboard keeps it when it ignores the first report and any batch lacking
    one of the configured languages: the last ``points`` accepted batches, position 1 oldest.
    Columns: position, batch_id, label, <short codes...>."""
    code_of = F.create_map(*[x for lang, code in zip(languages, short_codes)
                             for x in (F.lit(lang), F.lit(code))])
    code = code_of[F.col("language")]
    per_batch = counts.groupBy("batch_id").agg(
        F.map_from_entries(F.collect_list(F.when(
            code.isNotNull(), F.struct(code, F.col("repo_count"))))).alias("by_code"))
    # Counts are positive by construction, so a batch is reported when it has any row.
    first = per_batch.agg(F.min("batch_id"))
    accepted = per_batch.where(F.col("batch_id") > first.scalar())
    for short_code in short_codes:
        accepted = accepted.where(F.col("by_code")[short_code].isNotNull())
    kept = accepted.orderBy(F.desc("batch_id")).limit(points)
    oldest_first = Window.orderBy("batch_id")
    return kept.select(
        F.row_number().over(oldest_first).cast("int").alias("position"), "batch_id",
        clock_label(batch_end("batch_id", start, batch_seconds)).alias("label"),
        *[F.col("by_code")[c].cast("bigint").alias(c) for c in short_codes])


def hourly_activity(observations: DataFrame) -> DataFrame:
    """Distinct repositories pushed to within each hour of arrival, per language, over
    hour-long tumbling windows of ``arrived_at``; a push counts when it is at or after the
    start of the hour.  Columns: hour_start, language, repo_count."""
    valid = valid_observations(observations)
    windowed = valid.select("language", "full_name", "pushed_at",
                            F.window("arrived_at", "1 hour").start.alias("hour_start"))
    return (windowed.where(F.col("pushed_at") >= F.col("hour_start"))
            .groupBy("hour_start", "language")
            .agg(F.count_distinct("full_name").alias("repo_count")))


def push_retention(observations: DataFrame, start: str | datetime) -> DataFrame:
    """How many of the repositories first pushed to in an hour are pushed to again in each later hour.

    Pushes before ``start`` don't count.  A repository belongs to the hour and the feed of its earliest push.  Rows are
    folded to one per repository and hour before repositories are looked at as a whole.
    Columns: first_hour, language, hours_later, repos, group_repos (all repositories of that hour and language).
    """
    began = F.timestamp_seconds(F.lit(epoch_seconds(start)))
    rows = valid_observations(observations).where(F.col("pushed_at") >= began)
    hours = rows.groupBy("full_name", F.date_trunc("hour", "pushed_at").alias("hour")).agg(
        F.min(F.struct("pushed_at", "seq", "language")).alias("first"))
    hours = hours.withColumn("first", F.min("first").over(Window.partitionBy("full_name")))
    first_hour = F.date_trunc("hour", "first.pushed_at")
    later = ((F.unix_seconds("hour") - F.unix_seconds(first_hour)) / 3600).cast("int")
    counts = hours.groupBy(first_hour.alias("first_hour"), "first.language", later.alias("hours_later")).agg(
        F.count("*").alias("repos"))
    # Every repository is pushed to in its first hour, so that hour's count is the size of the group.
    group = F.max(F.when(F.col("hours_later") == 0, F.col("repos"))).over(Window.partitionBy("first_hour", "language"))
    return counts.withColumn("group_repos", group)
