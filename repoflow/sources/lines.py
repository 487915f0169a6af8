"""Wire lines: the text format the poller sends to the analytics stream.

A line is five fields joined by TAB followed by ``:`` - language, full_name, push time as
``yyyy-MM-dd HH:mm:ss`` (UTC), stars, description - with no escaping and no line end.  Nothing is
trimmed when reading, so a trailing carriage return stays in the description.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repoflow.config import WIRE_SEPARATOR
from repoflow.functions.text import clean_text
from repoflow.functions.times import format_wire_time, parse_wire_time

FIELD_COUNT = 5
INTEGER_SHAPE = r"\A-?[0-9]+\z"


def split_line(value: Column | str) -> Column:
    """Fields of a line; an empty last field is kept and an empty line gives one empty field."""
    c = F.col(value) if isinstance(value, str) else value
    return F.split(c, WIRE_SEPARATOR, -1)


def parse_integer(text: Column) -> Column:
    """A decimal integer (optional minus sign) that fits 64 bits, else null."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Split every line into its fields and typed values, good or bad.
    Columns: line_no, n_fields, f1..f5, pushed_at, stars (plus arrived_at and value)."""
    parts = lines.withColumn("parts", split_line("value"))
    fields = [F.get(F.col("parts"), i).alias(f"f{i + 1}") for i in range(FIELD_COUNT)]
    decoded = parts.select("line_no", "arrived_at", "value",
                           F.size("parts").cast("int").alias("n_fields"), *fields)
    return decoded.withColumn("pushed_at", parse_wire_time("f3")).withColumn(
        "stars", parse_integer(F.col("f4")))


def rejection_reason() -> Column:
    """First failing check of a decoded line: fields, key, pushed_at, stars (null if none)."""
    return (F.when(F.col("n_fields") != FIELD_COUNT, F.lit("fields"))
            .when((F.col("f1") == "") | (F.col("f2") == ""), F.lit("key"))
            .when(F.col("pushed_at").isNull(), F.lit("pushed_at"))
            .when(F.col("stars").isNull(), F.lit("stars")))


def checked_lines(lines: DataFrame) -> DataFrame:
    """Decoded lines with their ``reason`` (null when the line is accepted)."""
    return decode_lines(lines).withColumn("reason", rejection_reason())


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Accepted lines as observations.  Columns: line_no, arrived_at, language, full_name,
    pushed_at, stars, description."""
    return checked.where(F.col("reason").isNull()).select(
        "line_no", "arrived_at", F.col("f1").alias("language"), F.col("f2").alias("full_name"),
        "pushed_at", "stars", F.col("f5").alias("description"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Lines that cannot become observations.  Columns: line_no, value, reason."""
    return checked.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def encode_line(language: Column, full_name: Column, pushed_at: Column, stars: Column,
                description: Column) -> Column:
    """Join five fields into a wire line; the description is cleaned to letters and spaces.
    All inputs must be non-null (``concat_ws`` would silently drop a null field)."""
    return F.concat_ws(WIRE_SEPARATOR, language, full_name, format_wire_time(pushed_at),
                       stars.cast("string"), clean_text(description))
