"""Observation rows: validity, redelivered copies and the per-batch head of each repository.

An observation is one repository as returned by one poll of one language feed.  The stream
delivers at least once, so a row may arrive again with the same ``seq``; such copies are equal in
every column, which lets every aggregate below ignore them without a separate dedup shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repoflow.functions.text import clean_text
from repoflow.functions.times import epoch_seconds

KEY_COLUMNS = ("full_name", "language", "pushed_at", "stars")


def is_valid() -> F.Column:
    """A row can enter state when its key, feed, push time and star count are all present."""
    return (F.col("full_name").isNotNull() & F.col("language").isNotNull()
            & F.col("pushed_at").isNotNull() & F.col("stars").isNotNull())


def valid_observations(observations: DataFrame) -> DataFrame:
    """Rows with full_name, language, pushed_at and stars present (copies not removed)."""
    return observations.where(is_valid())


def distinct_observations(observations: DataFrame) -> DataFrame:
    """One row per ``seq``.  Copies are identical, so any representative will do; the shuffle
    is on ``seq``, which is unique per delivery and therefore never skewed."""
    return observations.dropDuplicates(["seq"])


def batch_heads(observations: DataFrame, with_description: bool = True) -> DataFrame:
    """Per (batch_id, full_name), the valid row with the smallest ``seq``: the only observation of
    a repository in a batch that the state merge looks at.

    Aggregating (rather than ranking in a window) keeps a hot repository safe: each map task
    folds its rows to one partial head per key before the shuffle.  The description is cleaned
    after the aggregation, so only heads pay for the regular expression.  Without
    ``with_description`` the text column is never read: results that only use a state row's
    language and stars do not depend on it (it only breaks ties between rows whose push time,
    language and stars already agree).
    Columns: batch_id, full_name, seq, language, pushed_at, stars[, description (cleaned)].
    """
    fields = ["seq", "language", "pushed_at", "stars"] + (["description"] if with_description else [])
    heads = (valid_observations(observations)
             .groupBy("batch_id", "full_name")
             .agg(F.min_by(F.struct(*fields), "seq").alias("h")))
    cols = ["batch_id", "full_name", "h.seq", "h.language", "h.pushed_at", "h.stars"]
    if with_description:
        return heads.select(*cols, clean_text("h.description").alias("description"))
    return heads.select(*cols)


def assign_batches(rows: DataFrame, start, batch_seconds: int = 60,
                   time_col: str = "arrived_at") -> DataFrame:
    """Add ``batch_id``: the tumbling ``batch_seconds`` window of ``time_col`` counted from the
    run start, ``floor((time - start) / batch_seconds)``."""
    offset = F.unix_micros(time_col) - F.lit(epoch_seconds(start) * 1_000_000)
    return rows.withColumn("batch_id", F.floor(offset / F.lit(batch_seconds * 1_000_000))
                           .cast("bigint"))


def lines_to_observations(accepted: DataFrame, start, batch_seconds: int = 60) -> DataFrame:
    """Accepted wire lines as observation rows: the line number is the arrival order ``seq``
    and the batch comes from the arrival time, so ingested lines feed the analytics jobs."""
    with_batch = assign_batches(accepted, start, batch_seconds)
    return with_batch.select(F.col("line_no").alias("seq"), "batch_id", "arrived_at", "language",
                             "full_name", "pushed_at", "stars", "description")
