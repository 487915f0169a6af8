"""Bounded top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep ranks 1..k per group by ``row_number``.

    Spark plans this as a partial ``WindowGroupLimit`` before the shuffle and a final one after
    it, so at most ``k`` rows per group and map task cross the network, however large or skewed
    the group.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))
