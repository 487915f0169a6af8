"""Jobs without plain SQL: estimates against exact counts, documents against the jobs whose
values they carry."""

import json

import pytest
from pyspark.sql import functions as F

from repoflow.plans import activity_jobs, state_jobs, word_jobs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_approx_repo_counts_within_five_percent(spark, data_dir, scale):
    folder = str(data_dir / scale)
    obs = spark.read.parquet(f"{folder}/observations.parquet").where(
        "full_name IS NOT NULL AND language IS NOT NULL AND pushed_at IS NOT NULL "
        "AND stars IS NOT NULL")
    exact = {r["language"]: r["n"] for r in
             obs.groupBy("language").agg(F.count_distinct("full_name").alias("n")).collect()}
    approx = {r["language"]: r["approx_repos"] for r in
              state_jobs.approx_repo_counts(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for lang, n in exact.items():
        assert abs(approx[lang] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_top_words_within_stated_error(spark, data_dir, scale):
    folder = str(data_dir / scale)
    freq = word_jobs.word_frequencies(spark, folder)
    configured = [r["language"] for r in spark.read.parquet(f"{folder}/search_languages.parquet")
                  .where("enabled").collect()]
    exact = {}
    for r in freq.where(F.col("language").isin(configured)).collect():
        exact.setdefault(r["language"], {})[r["word"]] = r["frequency"]
    est = {}
    for r in word_jobs.approx_top_words(spark, folder).collect():
        est.setdefault(r["language"], {})[r["word"]] = r["approx_frequency"]
    for lang, words in exact.items():
        total = sum(words.values())
        got = est.get(lang, {})
        assert len(got) <= 10
        for w, f in got.items():
            assert abs(f - words[w]) <= 0.005 * total
        tenth = sorted(words.values(), reverse=True)[min(9, len(words) - 1)]
        for w, f in words.items():
            if f > tenth + 0.01 * total:
                assert w in got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_snapshot_document_carries_summary_and_top_words(spark, data_dir, scale):
    folder = str(data_dir / scale)
    doc = json.loads(word_jobs.snapshot_payload(spark, folder).first()["document"])
    summary = {r["language"]: r for r in state_jobs.language_summary(spark, folder).collect()}
    top = {}
    for r in word_jobs.top_words_by_language(spark, folder).orderBy("rank").collect():
        top.setdefault(r["language"], []).append((r["word"], r["frequency"]))
    assert len(doc) == 3 * len(summary)
    for lang, row in summary.items():
        n = lang.lower()
        assert doc[f"i_{n}"] == {f"total_{n}_repos": [row["repo_count"]]}
        avg = doc[f"iii_{n}"][f"avg_{n}_stargazer"][0]
        assert (avg is None and row["avg_stars"] is None) or abs(avg - row["avg_stars"]) <= 1e-9 * abs(avg)
        words = doc[f"iv_{n}"]
        assert list(zip(words[f"{n}_words"], words["frequency"])) == top.get(lang, [])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_batch_payload_matches_active_counts(spark, data_dir, scale):
    folder = str(data_dir / scale)
    counts = {}
    for r in activity_jobs.active_repos(spark, folder).collect():
        counts.setdefault(r["batch_id"], {})[r["language"]] = r["repo_count"]
    payloads = {r["batch_id"]: r["payload"] for r in activity_jobs.batch_payload(spark, folder).collect()}
    assert payloads.keys() == counts.keys()
    for b, text in payloads.items():
        items = [json.loads(s) for s in json.loads(text)]
        assert {i["_1"]: i["_2"] for i in items} == counts[b]
        assert len(items) == len(counts[b])


def rank_ok(values, q, got, n):
    """``got`` is a value of the data whose rank is within one position of q * n."""
    ordered = sorted(values)
    below = sum(1 for v in ordered if v < got)
    at_most = sum(1 for v in ordered if v <= got)
    target = q * n
    return got in ordered and below - 1 <= target <= at_most + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_star_distribution_percentiles(spark, data_dir, scale):
    folder = str(data_dir / scale)
    st = state_jobs.repo_state(spark, folder)
    stars = {}
    for r in st.collect():
        stars.setdefault(r["language"], []).append(r["stars"])
    rows = state_jobs.star_distribution(spark, folder).collect()
    assert {r["language"] for r in rows} == {"PYTHON", "JAVA", "CSHARP"}
    for r in rows:
        values = stars.get(r["language"], [])
        assert r["repo_count"] == len(values)
        if not values:
            continue
        assert r["min_stars"] == min(values) and r["max_stars"] == max(values)
        for q, col in [(0.5, "p50_stars"), (0.9, "p90_stars"), (0.99, "p99_stars")]:
            assert rank_ok(values, q, r[col], len(values))
