"""From raw documents to packed training sequences.

Each stage takes what the one before kept, is written to the cluster's shared folder as Parquet and read
again, so that a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repoflow.llm import language_id, packing, repeated_bytes, simhash, toxicity
from repoflow.llm.columns import stored

STAGES = [
    ("language", language_id.known_language),
    ("toxicity", toxicity.not_toxic),
    ("near duplicates", simhash.one_of_each_group),
    ("repeated passages", repeated_bytes.without_repeats),
    ("packing", packing.training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` through all stages: packed token sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
