"""What each stage of the pipeline keeps, cuts and removes, on small made-up documents."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from repoflow.llm import packing, repeated_bytes, simhash, toxicity

# Columns named like the stages' working columns and results; all must come out as they went in.
SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, score double, predicted int, "
          "content string, spans string, doc string, fingerprint string, likeness int, lang_pred string")
SPARE = (0.5, 7, "content", "spans", "doc", "print", 3, "pred")

rng = random.Random(8)
SOUNDS = {"en": ["the", "ing", "wh", "and", "ou", "st"], "de": ["sch", "ung", "ei", "und", "cht", "ver"]}


def words(n, lang="en"):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(n))


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), *SPARE) for i, t in texts], SCHEMA)


def kept(found, docs):
    assert found.columns == docs.columns
    rows = found.collect()
    assert {tuple(r[5:]) for r in rows} <= {SPARE}
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go(spark, tmp_path):
    # "zargol" is a made-up insult
    texts = [(i, words(30) + " zargol" * (i % 4 == 0) + " " + words(10)) for i in range(300)] + [(300, None), (301, "")]
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = table(spark, texts)
    got = kept(toxicity.not_toxic(spark, docs, str(tmp_path)), docs)
    assert got == {i: t for i, t in texts if i % 4 or i == 300}


def test_one_document_of_each_group_stays(spark):
    long = words(400)
    texts = [(1, long), (2, long), (3, words(50)), (4, long + " end"), (5, None), (6, ""), (3, None), (None, "x"), (None, "x")]
    docs = table(spark, texts[:6])
    got = kept(simhash.one_of_each_group(spark, docs, ""), docs)
    assert {1, 3, 5} <= set(got) <= {1, 3, 4, 5} and got[1] == long
    docs = table(spark, texts[6:])
    assert simhash.one_of_each_group(spark, docs, "").count() == 3


def test_repeated_passages_go(spark):
    shared = words(120)
    own = [words(60) for _ in range(4)]
    texts = [(0, own[0] + shared + "é" + own[1]), (1, "ü" + shared + "Z" + own[2]), (2, own[3]), (3, None), (4, "")]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in repeated_bytes.without_repeats(spark, docs, "").collect()}
    assert {i: r.text for i, r in rows.items()} == {0: own[0] + "é" + own[1], 1: "üZ" + own[2], 2: own[3], 3: "", 4: ""}
    assert all(r.n_chars == len(r.text) and tuple(r[5:]) == SPARE for r in rows.values())


def test_repeated_passages_of_fifty_words_go(spark):
    shared = " ".join(f"w{i:04d}" for i in range(52))  # 311 bytes
    texts = [(0, words(60) + "1"), (1, "2"), (2, words(60) + "3")]
    docs = table(spark, [(i, t + shared + t[::-1]) for i, t in texts])
    assert kept(repeated_bytes.without_repeats(spark, docs, ""), docs) == {i: t + t[::-1] for i, t in texts}


@pytest.mark.parametrize("size", [1, 2, 3, 9])
def test_equal_neighbours_are_found_across_batches(size):
    keys, values = [1, 2, 2, 3, 4, 4, 4, 5, 5], [0, 1, 1, 2, 3, 3, 4, 5, 5]
    rows = pa.table({"key": keys, "value": values})
    found = pa.Table.from_batches(repeated_bytes.beside_equals(iter(rows.to_batches(size)), "key", "value"))
    assert found["key"].to_pylist() == [2, 2, 4, 4, 4, 5, 5]
    assert found["differ"].to_pylist() == [False, False, False, True, True, False, False]


def test_sequences_hold_every_token(spark):
    docs = table(spark, [(0, words(3000)), (1, None), (2, "one"), (2, "one")])
    pieces = packing.training_sequences(spark, docs, "").collect()
    assert Counter(r.doc_id for r in pieces if r.start == 0) == {0: 1, 1: 1, 2: 2}
    assert all(len(r.ids) == r.length for r in pieces)
    for r in pieces:
        if r.start + r.length == r.doc_tokens:
            assert r.ids[-1] == packing.END
    filled = Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.LENGTH


def test_whole_pipeline(spark, tmp_path):
    texts = [(i, words(60, "en" if i % 2 else "de")) for i in range(40)]
    texts += [(40, texts[0][1]), (41, None), (42, "123 456")]
    docs = table(spark, [t for t in texts if t[0] % 2], "en").union(table(spark, [t for t in texts if t[0] % 2 == 0], "de"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in found.select("doc_id").collect()} == set(range(40))


def test_repeats_of_400_bytes_match_a_plain_count(spark, data_dir):
    folder, length = str(data_dir / "odd"), 400
    texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    seen = Counter(hash(data[p:p + length]) for _, data in texts for p in range(len(data) - length + 1))
    want = Counter()
    for doc, data in texts:
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - length + 1):
            if seen[hash(data[p:p + length])] > 1:
                gone[p:p + length] = True
        left = np.frombuffer(data, np.uint8)[~gone[:-1]].tobytes()
        runs = int((gone[:-1] & ~np.append(False, gone)[:len(data)]).sum())
        want[doc, len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, repeated_bytes.repeated_passages(spark, folder).collect())) == want
    assert sum(n for (_, _, removed, _, _), n in want.items() if removed) > 50
