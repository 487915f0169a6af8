"""Shared inputs of the jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from repoflow.operators.observations import batch_heads
from repoflow.sources.tables import LanguageConfig, read_language_config, read_table

# Start of the analytics run that the landed tables describe (UTC); batch b ends at
# RUN_START + (b + 1) * 60 s.  Jobs take ``start=`` to analyse another run.
RUN_START = "2026-03-02 06:00:00"


@dataclass
class Inputs:
    """Lazily read tables of one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @cached_property
    def config(self) -> LanguageConfig:
        return read_language_config(self.spark, self.folder)

    @cached_property
    def heads(self) -> DataFrame:
        return batch_heads(self.observations)

    @cached_property
    def key_heads(self) -> DataFrame:
        """Batch heads without the description, for results over languages and stars only."""
        return batch_heads(self.observations, with_description=False)
