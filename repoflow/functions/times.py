"""Time parsing and formatting.  Sessions run in UTC (see ``repoflow.session.use_utc``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from repoflow.config import BATCH_SECONDS

# Strict shapes of the two time formats the feeds use.
ISO_UTC_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
WIRE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to a timestamp; anything else (or an invalid date) to null."""
    c = _col(c)
    return F.when(c.rlike(ISO_UTC_SHAPE),
                  F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def parse_wire_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC; anything else (or an invalid date) to null."""
    c = _col(c)
    return F.when(c.rlike(WIRE_TIME_SHAPE),
                  F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def format_wire_time(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def clock_label(c: Column | str) -> Column:
    """``HH:mm:ss`` label of a timestamp, as the dashboard shows it."""
    return F.date_format(_col(c), "HH:mm:ss")


def epoch_seconds(start: str | datetime) -> int:
    if isinstance(start, datetime):
        ts = start if start.tzinfo else start.replace(tzinfo=timezone.utc)
    else:
        ts = datetime.strptime(start.replace("T", " ").rstrip("Z"), "%Y-%m-%d %H:%M:%S").replace(
            tzinfo=timezone.utc)
    return int(ts.timestamp())


def batch_end(batch_id: Column | str, start: str | datetime,
              batch_seconds: int = BATCH_SECONDS) -> Column:
    """End of a batch: ``start + (batch_id + 1) * batch_seconds``."""
    return F.timestamp_seconds(F.lit(epoch_seconds(start))
                               + (_col(batch_id) + 1) * F.lit(batch_seconds))
