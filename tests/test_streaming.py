"""Streaming jobs equal their batch counterparts after stops, restarts and replayed files."""

import json
import random
from collections import Counter
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from repoflow.operators import metrics, state, words
from repoflow.streaming import  published, repositories
from repoflow.streaming.published import MostFrequent, documents
from repoflow.streaming.repositories import STEP, state_history


def land(df, folder, name):
    """An increment of several files, as Spark writes it."""
    df.repartition(4).write.parquet(f"{folder}/{name}")


def folders(tmp_path):
    return tuple(str(tmp_path / p) for p in ("landing", "checkpoint", "out"))


def results_as_of(obs, config, batch):
    """Repositories, mean stars and words of each language, by the batch functions."""
    kept = state.repo_state(obs.where(F.col("batch_id") <= batch))
    top = {}
    for r in words.rank_words(words.word_frequencies(kept)).orderBy("rank").collect():
        top.setdefault(r["language"], []).append((r["word"], r["frequency"]))
    return {r["language"]: (r["repo_count"], r["avg_stars"], top.get(r["language"], []))
            for r in metrics.language_summary(kept, config).collect()}


def test_snapshots_wait_until_every_language_has_words(spark):
    rows = [(0, "A", 1, 2.0, ["x"], [1], 1), (0, "B", 0, None, [], [], 0), (1, "A", 1, 2.0, ["x"], [1], 0), (1, "B", 1, 1.0, ["y"], [1], 0)]
    results = spark.createDataFrame(rows, "batch_id long, language string, repo_count long, avg_stars double, "
                                          "words array<string>, frequencies array<long>, active_repos long")
    found = documents(results, ["A", "B"], ready_gate=True).collect()
    assert sorted((r["batch_id"], r["kind"]) for r in found) == [(0, "batch_counts"), (1, "snapshot")]


def test_state_takes_one_row_for_each_group_and_loses_no_decisive_row(monkeypatch):
    # Made-up observations of two repositories: in every batch the first valid row and the earliest push count.
    rows = pa.table({"full_name": ["a/a", "b/b"] * 60, "batch_id": [i // 40 for i in range(120)], "seq": list(range(120))[::-1],
                     "valid": [i % 40 < 38 for i in range(120)], "recent": [True] * 120, "language": ["JAVA"] * 120,
                     "pushed": [i % 7 for i in range(120)], "stars": [1] * 120, "description": [""] * 120,
                     "group": pa.array([3, 5] * 60, pa.int32())})
    (packed,) = repositories.by_group(iter(rows.to_batches(max_chunksize=10)))
    assert packed["group"].to_pylist() == [3, 5]
    for group, name, seqs in zip([3, 5], ["a/a", "b/b"], packed["seq"].to_pylist()):
        assert len(seqs) <= 9
        for batch in range(3):
            own = [r for r in rows.to_pylist() if (r["group"], r["batch_id"], r["valid"]) == (group, batch, True)]
            assert {min(r["seq"] for r in own), max((-r["pushed"], r["seq"]) for r in own)[1]} <= set(seqs)
    monkeypatch.setattr(repositories, "HELD_BYTES", 1)
    assert len(list(repositories.by_group(iter(rows.to_batches(max_chunksize=10))))) == 12


def test_a_task_holds_a_bounded_number_of_word_sums(monkeypatch):
    monkeypatch.setattr(published, "HELD_SUMS", 50)
    frames = [pd.DataFrame([(f"r{i}", 0, True, "PYTHON", 1, 2, f"w{i} {i}{j} all", None, None, None, None) for j in range(20)],
                           columns=STEP.names, dtype=object) for i in range(10)]
    parts = list(published._deltas(["PYTHON"])(iter(frames)))
    assert len(parts) > 3 and max(p["words"].map(len).sum() for p in parts) < 100
    counts = Counter()
    for part in parts:
        for words_, changes in zip(part["words"], part["changes"]):
            counts.update(dict(zip(words_, changes)))
    assert counts["all"] == 200 and counts["w3"] == 20 and sum(p["stars"].sum() for p in parts) == 400


def test_most_frequent_words_match_a_full_count():
    rng = random.Random(2)
    stored, floor, leaders, looked = Counter(), 0, [], 0

    def read_all():
        nonlocal looked
        looked += 1
        return list(stored.items())

    want = Counter()
    for _ in range(60):
        ranking = MostFrequent(3, lambda w: stored[w], read_all, floor, leaders)
        for _ in range(20):
            for _ in range(15):
                word = f"w{int(rng.paretovariate(0.7)) % 500}"
                change = rng.choice([1, 1, 2, -1]) if want[word] else 1
                change = max(change, -want[word])
                want[word] += change
                ranking.add(word, change)
            top = sorted(((w, n) for w, n in want.items() if n), key=lambda i: (-i[1], i[0]))[:3]
            assert ranking.top() == top
        if rng.random() < 0.2:  # the leaders fall, so others must take their place
            for word in [w for w, _ in want.most_common(40)]:
                ranking.add(word, -want[word])
                del want[word]
            assert ranking.top() == sorted(((w, n) for w, n in want.items() if n), key=lambda i: (-i[1], i[0]))[:3]
        stored.update({w: n - stored[w] for w, n in ranking.counts.items()})
        floor, leaders = ranking.floor, list(ranking.leaders)
        assert len(leaders) < 200
    assert 0 < looked < 60
