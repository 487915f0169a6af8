"""Physical plans: built-in operators only, pruned scans, pushed filters, bounded top-k."""

import pytest

from repoflow.plans import activity_jobs, ingest_jobs, state_jobs, word_jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("job", [
    state_jobs.language_summary, state_jobs.repo_state, state_jobs.state_change_log,
    state_jobs.summary_by_batch, word_jobs.top_words_by_language, word_jobs.distinctive_words,
    state_jobs.description_changes, activity_jobs.push_coverage,
    activity_jobs.active_repos, activity_jobs.activity_trend, ingest_jobs.flatten_pages,
    ingest_jobs.decode_lines, ingest_jobs.union_feeds])
def test_no_python_in_plan(spark, data_dir, job):
    plan = plan_of(job(spark, str(data_dir / "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_state_scan_prunes_columns_and_pushes_validity(spark, data_dir):
    plan = plan_of(state_jobs.language_summary(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "arrived_at" not in scan.split("ReadSchema")[1]
    for column in ("full_name", "language", "pushed_at", "stars"):
        assert f"IsNotNull({column})" in scan


def test_activity_scan_skips_text(spark, data_dir):
    plan = plan_of(activity_jobs.active_repos(spark, str(data_dir / "sf0.001")))
    scan = [line for line in plan.splitlines() if "observations.parquet" in line][0]
    assert "description" not in scan.split("ReadSchema")[1]


def test_top_words_are_limited_before_the_shuffle(spark, data_dir):
    plan = plan_of(word_jobs.top_words_by_language(spark, str(data_dir / "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_words_of_all_batches_are_swept_through_once(spark, data_dir):
    """Keeping a ranked set while counts change takes Python; it gets summed changes and passes on few words."""
    plan = plan_of(word_jobs.top_words_by_batch(spark, str(data_dir / "sf0.001")))
    assert plan.count("MapInPandas") == 1 and "WindowGroupLimit" in plan and "partial_sum" in plan


def test_state_folds_before_shuffling(spark, data_dir):
    plan = plan_of(state_jobs.repo_state(spark, str(data_dir / "sf0.001")))
    assert "partial_min_by" in plan and "partial_min" in plan


@pytest.mark.parametrize("job", [state_jobs.language_summary, state_jobs.summary_by_batch,
                                 state_jobs.new_repos_per_batch, state_jobs.star_distribution])
def test_summaries_never_read_descriptions(spark, data_dir, job):
    plan = plan_of(job(spark, str(data_dir / "sf0.001")))
    scans = [line for line in plan.splitlines() if "observations.parquet" in line]
    assert scans and all("description" not in s.split("ReadSchema")[1] for s in scans)


def test_recency_bound_reaches_the_scan(spark, data_dir):
    df = activity_jobs.active_repos(spark, str(data_dir / "sf0.001"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(pushed_at" in line for line in pushed)
