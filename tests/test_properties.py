"""Laws of the jobs: round trips, idempotence, invariance to partitioning and bounded errors."""

import random
import statistics
import string
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repoflow.functions.text import clean_text
from repoflow.operators import state
from repoflow.sources import lines as wire
from tests import fixtures

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.text(alphabet=string.ascii_letters + " #-é\n\t🙂:", max_size=30)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["PYTHON", "JAVA"]), st.text(string.ascii_lowercase, min_size=1, max_size=8),
                          st.integers(0, 10 ** 6), st.integers(-5, 10 ** 9), text), min_size=1, max_size=20))
def test_encode_then_decode_round_trips(spark, items):
    base = datetime(2026, 3, 2, 6, 0, tzinfo=timezone.utc)
    rows = [(i, lang, name + "/r", base + timedelta(seconds=sec), stars, desc)
            for i, (lang, name, sec, stars, desc) in enumerate(items)]
    df = spark.createDataFrame(rows, "seq long, language string, full_name string, "
                                     "pushed_at timestamp, stars long, description string")
    encoded = df.select("seq", F.col("pushed_at").alias("arrived_at"),
                        wire.encode_line(F.col("language"), F.col("full_name"), F.col("pushed_at"),
                                         F.col("stars"), F.col("description")).alias("value"))
    lines = encoded.select(F.col("seq").alias("line_no"), "arrived_at", "value")
    back = wire.accepted_lines(wire.checked_lines(lines))
    expected = df.select(F.col("seq").alias("line_no"), "language", "full_name", "pushed_at",
                         "stars", clean_text("description").alias("description"))
    assert back.select(*expected.columns).exceptAll(expected).count() == 0
    assert back.count() == df.count()


@SETTINGS
@given(st.lists(text, min_size=1, max_size=20))
def test_cleaning_is_idempotent_and_shrinking(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d string")
    once = df.select("d", clean_text("d").alias("c")).withColumn("cc", clean_text("c"))
    for r in once.collect():
        assert r["c"] == r["cc"]
        assert len(r["c"]) <= len(r["d"])
        assert set(r["c"]) <= set(string.ascii_letters + " ")


def test_state_ignores_partitioning_and_copies(spark):
    obs = fixtures.observations(spark)
    base = sorted(state.repo_state(obs).collect())
    shuffled = obs.unionByName(obs.where("seq % 3 = 0")).repartition(7, "seq")
    assert sorted(state.repo_state(shuffled).collect()) == base
    earliest = sorted(state.earliest_state(obs.repartition(3)).collect())
    rebatched = obs.withColumn("batch_id", F.lit(0))
    assert sorted(state.earliest_state(rebatched).collect()) == earliest


def test_language_counts_sum_to_distinct_repositories(spark, data_dir):
    from repoflow.sources.tables import read_table
    obs = read_table(spark, str(data_dir / "sf0.001"), "observations")
    st_rows = state.repo_state(obs)
    valid = obs.where("full_name IS NOT NULL AND language IS NOT NULL AND pushed_at IS NOT NULL "
                      "AND stars IS NOT NULL")
    assert st_rows.count() == valid.select("full_name").distinct().count()


def test_lines_partition_into_accepted_and_rejected(spark, data_dir):
    from repoflow.sources.tables import read_table
    lines = read_table(spark, str(data_dir / "odd"), "feed_lines")
    checked = wire.checked_lines(lines)
    ok = wire.accepted_lines(checked).select("line_no")
    bad = wire.rejected_lines(checked).select("line_no")
    assert ok.join(bad, "line_no").count() == 0
    assert ok.count() + bad.count() == lines.count()


def test_cleaning_keeps_exactly_ascii_letters_and_space(spark):
    # Made-up text covering letters outside ASCII, digits, symbols and control characters.
    sample = "Ab cd\tÉé ß Ωω Жж 数据 🙂 x1_2-y z\r\nQ~[`]{|}@"
    got = spark.createDataFrame([(sample,)], "d string").select(clean_text("d")).first()[0]
    assert got == "".join(ch for ch in sample if ch == " " or ("a" <= ch.lower() <= "z" and ch.isascii()))
    assert got.startswith("Ab cd ") and got.endswith("Q")
