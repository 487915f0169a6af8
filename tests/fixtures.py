"""Small hand-written tables with the edge cases of the merge, activity and ingest rules.

All rows are made up for the tests.  The run starts at 2022-04-11 19:10:00 UTC, so batches 0, 1
and 2 end at 19:11:00, 19:12:00 and 19:13:00.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from repoflow.sources.tables import (FEED_LINE_SCHEMA, OBSERVATION_SCHEMA, SEARCH_LANGUAGE_SCHEMA,
                                     SEARCH_PAGE_SCHEMA)

START = "2022-04-11 19:10:00"
START_TS = datetime(2022, 4, 11, 19, 10, tzinfo=timezone.utc)


def ts(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


# seq, batch_id, language, full_name, pushed_at, stars, description
OBSERVATION_ROWS = [
    (1, 0, "PYTHON", "a/one", "2022-04-11 19:10:05", 10, "A tool for data"),
    (2, 0, "PYTHON", "a/one", "2022-04-11 19:09:30", 99, "stale copy"),
    (3, 0, "JAVA", "b/two", "2022-04-11 19:09:00", 7, "a tool for Java"),
    (4, 0, "CSHARP", "c/three", "2022-04-11 19:08:59", 0, "C game"),
    (5, 0, "PYTHON", "d/four", "2022-04-11 19:10:00", 3, ""),
    (6, 1, "JAVA", "b/two", "2022-04-11 19:09:00", 5, "a tool  for for Java"),
    (7, 1, "PYTHON", "a/one", "2022-04-11 19:11:10", 12, "newer text"),
    (8, 1, "CSHARP", "e/five", "2022-04-11 19:11:20", 4, "A game"),
    (9, 1, "JAVA", "f/six", "2022-04-11 19:11:30", 1, "for fun"),
    (10, 1, "PYTHON", "f/six", "2022-04-11 19:11:30", 1, "for fun"),
    (11, 2, "PYTHON", "g/seven", "2022-04-11 19:12:40", 2, "data for data"),
]


def observation_tuples(rows=OBSERVATION_ROWS):
    out = []
    for seq, batch, lang, name, pushed, stars, desc in rows:
        arrived = START_TS + timedelta(seconds=batch * 60 + 40 + seq)
        out.append((seq, batch, arrived, lang, name, ts(pushed) if pushed else None, stars, desc))
    return out


def observations(spark: SparkSession, rows=OBSERVATION_ROWS) -> DataFrame:
    return spark.createDataFrame(observation_tuples(rows), OBSERVATION_SCHEMA)


LANGUAGE_ROWS = [
    ("PYTHON", "Python", "py", "language:Python", 50, True),
    ("JAVA", "Java", "ja", "language:Java", 50, True),
    ("CSHARP", "CSharp", "ch", "language:CSharp", 50, True),
    ("GO", "Go", "go", "language:Go", 50, False),
]


def languages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LANGUAGE_ROWS, SEARCH_LANGUAGE_SCHEMA)


# Search responses: page_id, poll_id, language, body.
PAGE_BODIES = [
    (1, 1, "CSHARP",
     '{"items":[{"full_name":"a/one","pushed_at":"2022-04-11T19:10:05Z","stargazers_count":10,'
     '"description":"Real-time C# café 3D\\nengine"},{"full_name":"d/four",'
     '"pushed_at":"2022-04-11T19:10:00Z","stargazers_count":3,"description":null}]}'),
    (2, 1, "JAVA",
     '{"items":[{"full_name":"b/two","pushed_at":"2022-04-11T19:09:00Z","stargazers_count":7,'
     '"description":"before"},{"full_name":"x/bad","pushed_at":null,"stargazers_count":1,'
     '"description":"bad"},{"full_name":"f/six","pushed_at":"2022-04-11T19:11:30Z",'
     '"stargazers_count":1,"description":"after"}]}'),
    (3, 1, "PYTHON", '{"message":"rate limit exceeded"}'),
    (4, 2, "PYTHON", '{"items":[]}'),
    (5, 2, "JAVA",
     '{"items":[{"full_name":"q/quoted","pushed_at":"2022-04-11T19:09:00Z",'
     '"stargazers_count":"7"},{"full_name":"","pushed_at":"2022-04-11T19:09:00Z",'
     '"stargazers_count":1},{"full_name":"t/time","pushed_at":"2022-04-11 19:09:00",'
     '"stargazers_count":1},{"full_name":"n/nodesc","pushed_at":"2022-04-11T19:09:00Z",'
     '"stargazers_count":2}]}'),
    (6, 2, "CSHARP", '{"items":[{"full_name":"cut/off"'),
]


def pages(spark: SparkSession) -> DataFrame:
    rows = []
    for page_id, poll_id, lang, body in PAGE_BODIES:
        at = START_TS + timedelta(seconds=page_id)
        rows.append((page_id, poll_id, lang, at, at, 200, body))
    return spark.createDataFrame(rows, SEARCH_PAGE_SCHEMA)


TAB = "\t:"
LINE_VALUES = [
    (1, "PYTHON" + TAB + "a/one" + TAB + "2022-04-11 19:10:05" + TAB + "10" + TAB + "A tool for data"),
    (2, "PYTHON" + TAB + "d/four" + TAB + "2022-04-11 19:10:00" + TAB + "3" + TAB),
    (3, "JAVA" + TAB + "x/stars" + TAB + "2022-04-11 19:10:00" + TAB + "None" + TAB + "text"),
    (4, "JAVA" + TAB + "x/time" + TAB + "yesterday" + TAB + "1" + TAB + "text"),
    (5, "JAVA" + TAB + "x/short"),
    (6, ""),
    (7, TAB + "x/nolang" + TAB + "2022-04-11 19:10:00" + TAB + "1" + TAB + "t"),
    (8, "JAVA" + TAB + "c/cr" + TAB + "2022-04-11 19:10:00" + TAB + "-4" + TAB + "ends\r"),
    (9, "JAVA" + TAB + "x/six" + TAB + "2022-04-11 19:10:00" + TAB + "1" + TAB + "a" + TAB + "b"),
    (10, "JAVA" + TAB + "x/big" + TAB + "2022-04-11 19:10:00" + TAB + "99999999999999999999" + TAB),
]


def feed_lines(spark: SparkSession) -> DataFrame:
    rows = [(n, START_TS + timedelta(seconds=n), v) for n, v in LINE_VALUES]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def write_folder(spark: SparkSession, folder: str) -> str:
    """Write the fixture tables as a folder of Parquet tables, as the jobs read them."""
    observations(spark).write.mode("overwrite").parquet(f"{folder}/observations.parquet")
    languages(spark).write.mode("overwrite").parquet(f"{folder}/search_languages.parquet")
    pages(spark).write.mode("overwrite").parquet(f"{folder}/search_pages.parquet")
    feed_lines(spark).write.mode("overwrite").parquet(f"{folder}/feed_lines.parquet")
    return folder
