"""Shared lines, the dataset manifest and the search for items, against plain versions on small rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pytest
from pyspark.sql import functions as F

from repoflow.llm import item_search, merkle, repeated_lines

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


# ---- shared lines ----------------------------------------------------------------------------------------

def plain_lines(texts, least):
    """Text, lines and dropped lines of each document, by a plain count."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    split = {doc: (text or "").split("\n") for doc, text in texts}
    having = Counter(k for lines in split.values() for k in {key(line) for line in lines})
    out = {}
    for doc, lines in split.items():
        kept = [line for line in lines if not key(line) or having[key(line)] < least]
        out[doc] = "\n".join(kept), len(lines), len(lines) - len(kept)
    return out


def test_shared_lines_are_dropped_everywhere(spark):
    rng = random.Random(3)
    pool = ["Menu", " menu\r", "MENÜ", "menü", "", "  ", "x" * 3000, "\x1ca", " wide", "one", "Two words"]
    texts = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(60)]
    texts += [(60, None), (61, ""), (62, "\n"), (63, "\n".join(["one", "own 1"] * 4000))]
    docs = spark.createDataFrame([(t, i, "a", 5) for i, t in texts], "Text string, doc_id int, place string, n_lines int")
    for rows in (docs, docs.union(docs)):  # a document that is there twice counts once
        got = repeated_lines.drop_shared_lines(rows, least_documents=20)
        assert got.columns == ["Text", "doc_id", "place", "n_lines", "n_dropped"]
        want = plain_lines(texts, 20)
        assert {(r.doc_id, (r.Text, r.n_lines, r.n_dropped)) for r in got.collect()} == set(want.items())
    assert repeated_lines.drop_shared_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_shared_lines_match_the_sql(spark, data_dir, scale):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir / scale}/documents.parquet'")
    want = con.execute(Path(repeated_lines.__file__).with_suffix(".sql").read_text()).fetchall()
    got = repeated_lines.documents_without_shared_lines(spark, str(data_dir / scale)).distinct().collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


# ---- manifest --------------------------------------------------------------------------------------------

def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves):
    """The root over ``leaves``, and for each its siblings: those on its left and right at every level."""
    nodes, under = list(leaves), [[i] for i in range(len(leaves))]
    paths = [[] for _ in leaves]
    while len(nodes) > 1:
        above, below = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i:i + 2]
            for j in range(len(run)):
                for leaf in under[i + j]:
                    paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
            above.append(digest(*run))
            below.append(sum(under[i:i + 2], []))
        nodes, under = above, below
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 1}, {"b": 600, None: 257, "": 2, "-": 1, "é": 256}])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(lang, i, digest(str(lang), str(i)), 1.0) for lang, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    found = merkle.manifest(spark.createDataFrame(rows, "lang string, id int, leaf string, Root double"), "lang", ["id"], "leaf")
    assert found.columns == ["lang", "id", "leaf", "subroot", "root", "proof"]
    got = found.select("lang", "id", "subroot", "root", merkle.siblings_digest(F.col("proof")),
                       merkle.folded(F.col("leaf"), F.col("proof")), merkle.folded(F.lit("0"), F.col("proof")))
    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([digest(str(g), str(i)) for i in range(sizes[g])]) for g in order]
    root, tops = plain_tree([top for top, _ in trees])
    want = {}
    for lang, (subroot, paths), over in zip(order, trees, tops):
        for i, path in enumerate(paths):
            want[lang, i] = subroot, root, digest(*[left + right for left, right in path + over])
    rows = got.collect()
    assert {(r[0], r[1]): tuple(r[2:5]) for r in rows} == want and len(rows) == len(want)
    assert all(r[5] == root for r in rows)
    assert all(r[6] != root for r in rows)


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([("a", 1, "x")] * 5, "lang string, id int, leaf string")
    found = merkle.manifest(rows, "lang", ["id"], "leaf").collect()
    assert len(found) == 5 and {r.root for r in found} == {plain_tree(["x"] * 5)[0]}
    assert merkle.manifest(rows.limit(0), "lang", ["id"], "leaf").count() == 0


def test_record_digest_tells_columns_apart(spark):
    rows = spark.createDataFrame([(None, "é"), ("", "é"), ("-", "")], "a string, b string")
    got = [r[0] for r in rows.select(merkle.record_digest(F.col("a"), F.col("b"))).collect()]
    assert got == [digest("-", "2:é"), digest("0:", "2:é"), digest("1:-", "0:")]


# ---- search ----------------------------------------------------------------------------------------------

def plain_search(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(doc, Counter(pattern.findall((text or "").translate(LOWER)))) for doc, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    having = Counter(term for _, c in counted for term in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(pattern.findall((text or "").translate(LOWER)))
    out = []
    for item, terms in asked.items():
        scored = []
        for doc, c in counted:
            length = 10 + 90 * c.total() * n_docs // max(n_terms, 1)
            scored.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in terms if c[t]), doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1) if score < 0]
    return sorted(out)


@pytest.mark.parametrize("index_bytes", [1 << 24, 40])
def test_search_matches_plain_scores(spark, index_bytes):
    rng = random.Random(9)
    words = ["Aa", "aa", "b2", "é", "É", "x\x7fy", "漢字", "long" * 40] + [f"w{i}" for i in range(40)]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, k=n))
    docs = [(i, text(rng.choice([1, 3, 30]))) for i in range(300)] + [(300, None), (301, ""), (302, " .\n"), (303, text(20000))]
    docs += [(400 + i, "aa b2") for i in range(15)]  # ties
    items = [(i, text(4)) for i in range(12)] + [(5, "b2"), (20, None), (21, "none such"), (22, text(2000))]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id bigint, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id int, text string")
    got = item_search.best_documents(frame, asked, k=7, index_bytes=index_bytes)
    assert sorted(map(tuple, got.collect())) == plain_search(docs, items, 7)


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert item_search.best_documents(docs.limit(0), items).count() == 0
    assert item_search.best_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in item_search.best_documents(docs, items).collect()] == [1]
