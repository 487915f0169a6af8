"""Ingest jobs: landed search responses and wire lines to observations, plus rejects, line
export and relay, and ingest health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflow.config import FEED_ORDER
from repoflow.operators import state
from repoflow.operators.observations import (distinct_observations, lines_to_observations,
                                             valid_observations)
from repoflow.plans.common import RUN_START, Inputs
from repoflow.session import new_output_dir
from repoflow.sinks.tables import write_table, write_table_version
from repoflow.sinks.text import write_text_and_table
from repoflow.sources import lines as wire
from repoflow.sources import pages as search


def feed_rank(language: str = "language") -> F.Column:
    """Position of a feed label in a poll: CSHARP, JAVA, PYTHON first, any other after."""
    order = F.create_map(*[x for i, name in enumerate(FEED_ORDER) for x in (F.lit(name), F.lit(i))])
    return F.coalesce(order[F.col(language)], F.lit(len(FEED_ORDER)))


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("search_pages")


def flatten_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One raw row per returned item of every response, without validation."""
    return search.flatten_pages(_pages(spark, folder))


def _ingest_pages(spark: SparkSession, folder: str, truncate_page: bool, out: str | None):
    pages = _pages(spark, folder)
    items = search.page_items(pages)
    accepted = search.accepted_items(items, truncate_page).drop("poll_id")
    rejects = search.rejected_items(pages, items, truncate_page)
    root = out or new_output_dir(spark, "page_ingest")
    write_table(rejects, f"{root}/rejects")
    return write_table(accepted, f"{root}/observations")


def ingest_search_pages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed, cleaned observations from every landed response; bad items are quarantined one by
    one under ``out/rejects`` and accepted rows written to ``out/observations``."""
    return _ingest_pages(spark, folder, False, out)


def ingest_search_pages_truncated(spark: SparkSession, folder: str,
                                  out: str | None = None) -> DataFrame:
    """As ``ingest_search_pages``, but a page's first bad item drops itself and every later item
    of that page; the first bad item of each page is quarantined."""
    return _ingest_pages(spark, folder, True, out)


def rejected_page_items(spark: SparkSession, folder: str) -> DataFrame:
    """Responses without items and items that cannot become observations, with the reason."""
    return search.rejected_items(_pages(spark, folder))


def union_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll's accepted items as one feed: CSHARP, JAVA, PYTHON pages, then page and pos.

    Numbering is a window per poll; a poll holds a few pages of at most a page size of items,
    so no window partition grows with the data.
    """
    accepted = search.accepted_items(search.page_items(_pages(spark, folder)))
    order = Window.partitionBy("poll_id").orderBy(feed_rank(), "language", "page_id", "pos")
    return accepted.select(
        "poll_id", F.row_number().over(order).cast("int").alias("row_in_poll"),
        "page_id", "pos", "language", "full_name")


def relay_pages_as_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Render each poll's responses as the wire lines a poller sends (a page's first bad item
    ends that page), numbered per poll.  The lines are stored under ``out/table`` and written
    as text under ``out/text``, one file for each poll, which is what the poller sends at once."""
    accepted = search.accepted_items(search.page_items(_pages(spark, folder)), truncate_page=True)
    order = Window.partitionBy("poll_id").orderBy(feed_rank(), "language", "page_id", "pos")
    relayed = accepted.select(
        "poll_id", F.row_number().over(order).cast("int").alias("line_in_poll"),
        "page_id", "pos",
        wire.encode_line(F.col("language"), F.col("full_name"), F.col("pushed_at"),
                         F.col("stars"), F.col("description")).alias("line"))
    return write_text_and_table(relayed, out or new_output_dir(spark, "relay_lines"),
                                order_by=["poll_id", "line_in_poll"], file_for="poll_id")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).table("feed_lines")


def decode_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every wire line split into positional fields and typed values, bad lines included."""
    return wire.decode_lines(_lines(spark, folder)).select(
        "line_no", "n_fields", "f1", "f2", "f3", "f4", "f5", "pushed_at", "stars")


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Wire lines that cannot become observations, with the first failing check."""
    return wire.rejected_lines(wire.checked_lines(_lines(spark, folder)))


def ingest_feed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Accepted wire lines as observations under ``out/observations``; rejected lines are
    quarantined under ``out/rejects``."""
    checked = wire.checked_lines(_lines(spark, folder))
    root = out or new_output_dir(spark, "line_ingest")
    write_table(wire.rejected_lines(checked), f"{root}/rejects")
    return write_table(wire.accepted_lines(checked), f"{root}/observations")


def summary_from_feed_lines(spark: SparkSession, folder: str, start: str = RUN_START,
                            view: str = "repository_state") -> DataFrame:
    """The whole analysis from raw wire lines: decode, cut into 60 s batches, merge repository
    state, expose it to SQL as ``view``, and count and average it per configured language."""
    accepted = wire.accepted_lines(wire.checked_lines(_lines(spark, folder)))
    state.register_state_view(state.repo_state(lines_to_observations(accepted, start)), view)
    found = spark.sql(f"SELECT language, count(*) AS n, avg(stargazers_count) AS avg_stars "
                      f"FROM {view} GROUP BY language")
    enabled = Inputs(spark, folder).table("search_languages").where("enabled").select("language").distinct()
    return enabled.join(found, "language", "left").select(
        "language", F.coalesce("n", F.lit(0)).alias("repo_count"), "avg_stars")


def export_feed_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Valid observations (one per seq) as wire lines: stored under ``out/table`` and written
    as text files under ``out/text``."""
    obs = distinct_observations(valid_observations(Inputs(spark, folder).observations))
    exported = obs.select("seq", wire.encode_line(F.col("language"), F.col("full_name"),
                                                  F.col("pushed_at"), F.col("stars"),
                                                  F.col("description")).alias("line"))
    return write_text_and_table(exported, out or new_output_dir(spark, "feed_lines"))


def dedup_observations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The observation table without redelivered copies, written partitioned by batch_id as a
    new table version (readers switch to it only once it is complete).

    Copies share (batch_id, seq), so one range shuffle on those columns both removes them and
    lays rows out in batch order: each task writes a contiguous run of batches, giving files of
    even size and few files per batch, however skewed the batches are.
    """
    obs = Inputs(spark, folder).observations
    compact = (obs.repartitionByRange("batch_id", "seq")
               .dropDuplicates(["batch_id", "seq"])
               .select("seq", "batch_id", "arrived_at", "language", "full_name", "pushed_at",
                       "stars", "description"))
    root = out or new_output_dir(spark, "observations")
    written = write_table_version(compact, root, partition_by=["batch_id"])
    return written.select("seq", F.col("batch_id").cast("bigint"), "arrived_at", "language",
                          "full_name", "pushed_at", "stars", "description")


def repo_catalog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Catalogue of all repositories in landed responses under their permanent id, with the fields that observations
    drop, written as a new version of the catalogue under ``out``."""
    return write_table_version(search.repository_catalog(_pages(spark, folder)), out or new_output_dir(spark, "repo_catalog"))
