"""JSON documents exchanged with the dashboard, built with Spark's JSON functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}


def pair_json(language: Column, count: Column) -> Column:
    """``{"_1": language, "_2": count}`` - the tuple shape the batch counts travel in."""
    return F.to_json(F.struct(language.alias("_1"), count.alias("_2")), JSON_OPTIONS)


def batch_counts_payload(counts: DataFrame) -> DataFrame:
    """Per batch, a JSON array holding one JSON string per language with a positive count.
    Columns: batch_id, payload."""
    return (counts.where(F.col("repo_count") > 0)
            .groupBy("batch_id")
            .agg(F.array_sort(F.collect_list(pair_json(F.col("language"), F.col("repo_count"))))
                 .alias("items"))
            .select("batch_id", F.to_json("items").alias("payload")))


def json_value(c: Column) -> Column:
    """A scalar as JSON text (``null`` for null), e.g. a double exactly as Spark prints it."""
    return F.regexp_extract(F.to_json(F.array(c), JSON_OPTIONS), r"^\[(.*)\]$", 1)


def snapshot_part(name: Column, repo_count: Column, avg_stars: Column, words: Column,
                  frequencies: Column) -> Column:
    """The three snapshot entries of one language, as a JSON fragment (no braces):
    ``"i_<n>":{"total_<n>_repos":[c]},"iii_<n>":{"avg_<n>_stargazer":[a]},
    "iv_<n>":{"<n>_words":[..],"frequency":[..]}``."""
    return F.concat(
        F.lit('"i_'), name, F.lit('":{"total_'), name, F.lit('_repos":['),
        repo_count.cast("string"), F.lit(']},"iii_'), name, F.lit('":{"avg_'), name,
        F.lit('_stargazer":['), json_value(avg_stars), F.lit(']},"iv_'), name, F.lit('":{"'),
        name, F.lit('_words":'), F.to_json(words), F.lit(',"frequency":'),
        F.to_json(frequencies), F.lit("}"))


def join_object(parts: Column) -> Column:
    """Wrap an array of JSON fragments into one JSON object."""
    return F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}"))
