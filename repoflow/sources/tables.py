"""Reading the tables of a folder and the language configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repoflow.config import MAX_CONFIGURED_LANGUAGES, REPORT_ORDER
from repoflow.session import use_utc

OBSERVATION_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("language", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("pushed_at", T.TimestampType()),
    T.StructField("stars", T.LongType()),
    T.StructField("description", T.StringType()),
])

SEARCH_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("language", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

DASHBOARD_POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

STATE_CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("full_name", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("pushed_at", T.TimestampType()),
    T.StructField("stars", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("updated_batch", T.LongType()),
])

SEARCH_LANGUAGE_SCHEMA = T.StructType([
    T.StructField("language", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("short_code", T.StringType()),
    T.StructField("search_qualifier", T.StringType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
])

SCHEMAS = {
    "observations": OBSERVATION_SCHEMA,
    "search_pages": SEARCH_PAGE_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "dashboard_posts": DASHBOARD_POST_SCHEMA,
    "state_checkpoint": STATE_CHECKPOINT_SCHEMA,
    "search_languages": SEARCH_LANGUAGE_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` of ``folder`` with its declared schema (no inference)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


@dataclass(frozen=True)
class Language:
    language: str
    display_name: str
    short_code: str


@dataclass(frozen=True)
class LanguageConfig:
    """The configured (enabled) search feeds: the dashboard's order (Python, Java, C#) first,
    then any others by name."""

    languages: tuple[Language, ...]

    @property
    def names(self) -> list[str]:
        return [lang.language for lang in self.languages]

    @property
    def short_codes(self) -> list[str]:
        return [lang.short_code for lang in self.languages]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """A small frame (language, display_name, short_code, ordinal) for joins."""
        rows = [(lang.language, lang.display_name, lang.short_code, i)
                for i, lang in enumerate(self.languages)]
        schema = "language string, display_name string, short_code string, ordinal int"
        return F.broadcast(spark.createDataFrame(rows, schema))


def language_config(languages: DataFrame) -> LanguageConfig:
    """Collect the enabled languages.  The table is a small dimension; its size is checked
    against ``MAX_CONFIGURED_LANGUAGES`` before anything reaches the driver."""
    enabled = (languages.where(F.col("enabled"))
               .select("language", "display_name", "short_code")
               .dropDuplicates(["language"]))
    rows = enabled.limit(MAX_CONFIGURED_LANGUAGES + 1).collect()
    if len(rows) > MAX_CONFIGURED_LANGUAGES:
        raise ValueError(f"more than {MAX_CONFIGURED_LANGUAGES} enabled languages")
    rank = {name: i for i, name in enumerate(REPORT_ORDER)}
    ordered = sorted(rows, key=lambda r: (rank.get(r["language"], len(rank)), r["language"]))
    return LanguageConfig(tuple(Language(r["language"], r["display_name"], r["short_code"])
                                for r in ordered))


def read_language_config(spark: SparkSession, folder: str) -> LanguageConfig:
    return language_config(read_table(spark, folder, "search_languages"))
