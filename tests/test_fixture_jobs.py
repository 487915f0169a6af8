"""Jobs on hand-written tables whose results are worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from repoflow.plans import activity_jobs, ingest_jobs, state_jobs, word_jobs
from tests import fixtures


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return fixtures.write_folder(spark, str(tmp_path_factory.mktemp("fixture-tables")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fold_batch_heads_keeps_smallest_batch_head(spark, folder):
    st = state_jobs.repo_state(spark, folder)
    got = {r["full_name"]: (r["language"], r["stars"], r["batch_id"]) for r in st.collect()}
    # seq 1 (not the older seq 2) is a/one's head in batch 0; seq 6 replaces seq 3 (fewer
    # stars, same push); f/six is kept under JAVA, the smaller language of the same push.
    assert got == {
        "a/one": ("PYTHON", 10, 0), "b/two": ("JAVA", 5, 1), "c/three": ("CSHARP", 0, 0),
        "d/four": ("PYTHON", 3, 0), "e/five": ("CSHARP", 4, 1), "f/six": ("JAVA", 1, 1),
        "g/seven": ("PYTHON", 2, 2)}


def test_summary_under_three_rules(spark, folder):
    summary = rows(state_jobs.language_summary(spark, folder), "language", "repo_count", "avg_stars")
    assert summary == [("CSHARP", 2, 2.0), ("JAVA", 2, 3.0), ("PYTHON", 3, 5.0)]
    earliest = {r["full_name"]: r["seq"] for r in state_jobs.repo_state_earliest(spark, folder).collect()}
    assert sorted(earliest.values()) == [2, 4, 5, 6, 8, 9, 11]
    first = {r["full_name"]: r["seq"] for r in state_jobs.repo_state_first_seen(spark, folder).collect()}
    assert sorted(first.values()) == [1, 3, 4, 5, 8, 9, 11]


def test_top_words(spark, folder):
    top = rows(word_jobs.top_words_by_language(spark, folder), "language", "rank", "word", "frequency")
    assert [t[2:] for t in top if t[0] == "PYTHON"] == [("data", 3), ("for", 2), ("A", 1), ("tool", 1)]
    assert [t[2:] for t in top if t[0] == "JAVA"] == [
        ("for", 3), ("Java", 1), ("a", 1), ("fun", 1), ("tool", 1)]
    assert [t[2:] for t in top if t[0] == "CSHARP"] == [("game", 2), ("A", 1), ("C", 1)]
    overall = rows(word_jobs.top_words_overall(spark, folder), "rank", "word", "frequency")
    assert [o[1:] for o in overall] == [("for", 5), ("data", 3), ("A", 2), ("game", 2), ("tool", 2),
                                        ("C", 1), ("Java", 1), ("a", 1), ("fun", 1)]


def test_activity_under_both_anchors(spark, folder):
    start = fixtures.START
    by_end = rows(activity_jobs.active_repos(spark, folder, start), "batch_id", "language", "repo_count")
    assert by_end == [(0, "PYTHON", 2), (1, "CSHARP", 1), (1, "PYTHON", 2), (2, "PYTHON", 1)]
    frozen = rows(activity_jobs.active_repos_since_start(spark, folder, start),
                  "batch_id", "language", "repo_count")
    assert frozen == [(0, "JAVA", 1), (0, "PYTHON", 2), (1, "CSHARP", 1), (1, "JAVA", 1),
                      (1, "PYTHON", 2), (2, "PYTHON", 1)]


def test_trend_and_running_counts(spark, folder):
    start = fixtures.START
    trend = {(r["batch_id"], r["language"]): (r["points"], r["labels"])
             for r in activity_jobs.activity_trend(spark, folder, start).collect()}
    assert trend[(2, "PYTHON")] == ([2, 2, 1], ["19:11:00", "19:12:00", "19:13:00"])
    assert trend[(2, "JAVA")] == ([0, 0, 0], ["19:11:00", "19:12:00", "19:13:00"])
    kept = activity_jobs.activity_trend_drop_gaps(spark, folder, start).collect()
    assert kept == []  # no batch reports all three languages after the first one
    running = rows(activity_jobs.running_counts(spark, folder, start), "batch_id", "language",
                   "running_active")
    assert [r for r in running if r[1] == "PYTHON"] == [(0, "PYTHON", 2), (1, "PYTHON", 4),
                                                         (2, "PYTHON", 5)]


def test_snapshot_and_batch_payload(spark, folder):
    doc = json.loads(word_jobs.snapshot_payload(spark, folder).first()["document"])
    assert doc["i_python"] == {"total_python_repos": [3]}
    assert doc["iii_python"] == {"avg_python_stargazer": [5.0]}
    assert doc["iv_python"] == {"python_words": ["data", "for", "A", "tool"], "frequency": [3, 2, 1, 1]}
    assert set(doc) == {f"{p}_{n}" for p in ("i", "iii", "iv") for n in ("python", "java", "csharp")}
    payload = {r["batch_id"]: r["payload"] for r in
               activity_jobs.batch_payload(spark, folder, fixtures.START).collect()}
    assert [json.loads(s) for s in json.loads(payload[2])] == [{"_1": "PYTHON", "_2": 1}]


def test_run_report(spark, folder, tmp_path):
    lines = word_jobs.run_report(spark, folder, fixtures.START, out=str(tmp_path / "report"))
    text = [r["line"] for r in lines.orderBy("line_no").collect()]
    assert text == [
        "1649704200:1649704380", "Python:3:5.0", "Java:2:3.0", "CSharp:2:2.0",
        "Python:(data,3),(for,2),(A,1),(tool,1)",
        "Java:(for,3),(Java,1),(a,1),(fun,1),(tool,1)",
        "CSharp:(game,2),(A,1),(C,1)"]
    written = [p.read_text() for p in (tmp_path / "report" / "text").glob("part-*")]
    assert "".join(written).splitlines() == text


def test_page_ingest_rules(spark, folder, tmp_path):
    accepted = ingest_jobs.ingest_search_pages(spark, folder, out=str(tmp_path / "pages"))
    got = rows(accepted, "page_id", "pos", "full_name", "description")
    assert got == [(1, 0, "a/one", "Realtime C caf Dengine"), (1, 1, "d/four", ""),
                   (2, 0, "b/two", "before"), (2, 2, "f/six", "after"), (5, 3, "n/nodesc", "")]
    truncated = ingest_jobs.ingest_search_pages_truncated(spark, folder, out=str(tmp_path / "t"))
    assert rows(truncated, "page_id", "pos") == [(1, 0), (1, 1), (2, 0)]
    rejects = rows(ingest_jobs.rejected_page_items(spark, folder), "page_id", "pos", "reason")
    assert rejects == [(2, 1, "pushed_at"), (3, -1, "no_items"), (5, 0, "stars"),
                       (5, 1, "full_name"), (5, 2, "pushed_at"), (6, -1, "no_items")]
    quarantined = spark.read.parquet(str(tmp_path / "pages" / "rejects"))
    assert quarantined.count() == len(rejects)


def test_line_decoding_rules(spark, folder):
    rejected = rows(ingest_jobs.rejected_lines(spark, folder), "line_no", "reason")
    assert rejected == [(3, "stars"), (4, "pushed_at"), (5, "fields"), (6, "fields"), (7, "key"),
                        (9, "fields"), (10, "stars")]
    decoded = {r["line_no"]: r for r in ingest_jobs.decode_lines(spark, folder).collect()}
    assert decoded[6]["n_fields"] == 1 and decoded[6]["f1"] == ""
    assert decoded[2]["f5"] == "" and decoded[8]["f5"] == "ends\r" and decoded[8]["stars"] == -4
    assert decoded[5]["f3"] is None


def test_relay_lines_follow_feed_order(spark, folder, tmp_path):
    relayed = ingest_jobs.relay_pages_as_lines(spark, folder, out=str(tmp_path / "relay"))
    got = [(r["line_in_poll"], r["page_id"]) for r in relayed.where("poll_id = 1").collect()]
    assert sorted(got) == [(1, 1), (2, 1), (3, 2)]
    line = relayed.where("page_id = 1 AND pos = 0").first()["line"]
    assert line == "CSHARP\t:a/one\t:2022-04-11 19:10:05\t:10\t:Realtime C caf Dengine"
    polls = {r["poll_id"] for r in relayed.select("poll_id").distinct().collect()}
    for poll in polls:  # one file for each poll, in the order of its lines
        file, = (tmp_path / "relay" / "text" / f"poll_id={poll}").glob("*.txt")
        want = [r["line"] for r in relayed.where(f"poll_id = {poll}").orderBy("line_in_poll").collect()]
        assert file.read_text().splitlines() == want


def test_policy_switch_and_sql_view(spark):
    from repoflow.operators import state
    obs = fixtures.observations(spark)
    for policy, stars in [("batch_head_min", 10), ("earliest", 99), ("first_seen", 10)]:
        st = state.state_for_policy(obs, policy)
        assert st.where("full_name = 'a/one'").first()["stars"] == stars
    with pytest.raises(ValueError):
        state.state_for_policy(obs, "latest")
    state.register_state_view(state.repo_state(obs), "results")
    counts = spark.sql("SELECT language, count(DISTINCT full_name) AS n FROM results "
                       "GROUP BY language ORDER BY language").collect()
    assert [(r["language"], r["n"]) for r in counts] == [("CSHARP", 2), ("JAVA", 2), ("PYTHON", 3)]


def test_ingested_lines_feed_the_state_jobs(spark):
    from repoflow.operators import state
    from repoflow.operators.observations import lines_to_observations
    from repoflow.sources import lines as wire
    obs = fixtures.observations(spark)
    # Render the fixture observations as wire lines arriving when the observations arrived.
    lines = obs.select(F.col("seq").alias("line_no"), "arrived_at",
                       wire.encode_line(F.col("language"), F.col("full_name"), F.col("pushed_at"),
                                        F.col("stars"), F.col("description")).alias("value"))
    back = lines_to_observations(wire.accepted_lines(wire.checked_lines(lines)), fixtures.START)
    assert sorted((r["seq"], r["batch_id"]) for r in back.collect()) == sorted(
        (r["seq"], r["batch_id"]) for r in obs.collect())
    assert sorted(state.repo_state(back).collect()) == sorted(state.repo_state(obs).collect())


def test_star_field_is_a_whole_decimal_integer(spark):
    # made-up wire lines: a line cut after the stars with a carriage return, and stars with a line end
    values = ["PYTHON\t:a/b\t:2026-03-02 06:00:00\t:12\r", "PYTHON\t:a/b\t:2026-03-02 06:00:00\t:12\n\t:text",
              "PYTHON\t:a/b\t:2026-03-02 06:00:00\t:-12\t:text"]
    lines = spark.createDataFrame(list(enumerate(values)), "line_no long, value string").selectExpr(
        "line_no", "timestamp'2026-03-02 06:00:00' as arrived_at", "value")
    from repoflow.sources.lines import decode_lines

    assert [r["stars"] for r in decode_lines(lines).orderBy("line_no").collect()] == [None, None, -12]
