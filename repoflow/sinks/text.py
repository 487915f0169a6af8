"""Plain-text outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_text_and_table(lines: DataFrame, root: str, column: str = "line",
                         order_by: list[str] | None = None, single_file: bool = False,
                         file_for: str | None = None) -> DataFrame:
    """Compute ``lines`` once: store them as a Parquet table under ``root/table`` (keeping their
    key columns), write the text files under ``root/text`` from that table, and return the
    table as read back.  With ``file_for`` each value of that column gets one file, in a folder named by it."""
    spark = lines.sparkSession
    lines.write.mode("overwrite").parquet(f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    out = stored.coalesce(1) if single_file else stored
    if file_for:
        out = out.repartition(file_for)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    if file_for:
        out.select(column, file_for).write.mode("overwrite").partitionBy(file_for).text(f"{root}/text")
    else:
        out.select(column).write.mode("overwrite").text(f"{root}/text")
    return stored
