"""Page text extraction and vector operators against hand-worked pages and brute force."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from repoflow.llm import main_text, top_products, vector_links

rng = np.random.default_rng(5)


def test_article_without_its_surroundings(spark):
    page = ('<html><head><title>t</title><script>var a="<p>no</p>";</script></head><body><nav><a>menu</a></nav>'
            '<div class="cookie-notice">notice</div><article><h1>Head &amp; line</h1><p>One<br>two  <b>three</b><p>Four'
            '<aside>side</aside><div class="ad">buy</div></article><section id="comments"><p>reader</p></section>'
            '<footer>foot</footer></body></html>')
    rows = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "x", ""), (4, "y", "<p>cut <b")],
                                 "page_id bigint, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(rows).collect()}
    want = "Head & line\nOne two three\nFour"
    assert found[1] == (want, len(want))
    assert found[2] == found[3] == ("", 0)
    assert found[4][0].startswith("cut")


def test_lines_shared_with_the_nearest_page_go(spark):
    page = "<div>Site name</div><div>{} has text of its own, {}</div><div>All rights</div>"
    rows = [(i, f"http://h.x/news/{i}", page.format(w, w * 5)) for i, w in enumerate(["first", "second", "third"])]
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string").coalesce(1))
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        f"{w} has text of its own, {w * 5}" for w in ["first", "second", "third"]]


def test_lines_beside_an_article_are_compared_with_the_nearest_page(spark):
    page = ("<div>Site name</div><div>Opening of the {0} page</div><article><p>Shared sentence.</p><p>{0} has text of "
            "its own, {1}</p></article><div>All rights</div>")
    rows = [(i, f"http://h.x/news/{i}", page.format(w, w * 9)) for i, w in enumerate(["first", "second", "third"])]
    rows.append((3, "http://alone.x/", page.format("lone", "lone")))
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert [r.text for r in found.orderBy("page_id").collect()] == [
        f"Opening of the {w} page\nShared sentence.\n{w} has text of its own, {w * 9}" for w in ["first", "second", "third"]
    ] + ["Shared sentence.\nlone has text of its own, lone"]


def test_neighbours_do_not_depend_on_tasks_or_blocks(spark, monkeypatch):
    page = "<div>Site name</div><p>{0} has text of its own, {1}</p><div>All rights {2}</div>"
    rows = [(i, f"http://h{i // 20}.x/news/{i:03d}", page.format(f"w{i}", f"w{i}" * 5, i // 20)) for i in range(60)]
    want = {i: f"w{i} has text of its own, " + f"w{i}" * 5 for i in range(60)}
    for parts, block in ((1, 256), (7, 4), (16, 1)):
        monkeypatch.setattr(main_text, "BLOCK_PAGES", block)
        df = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(parts)
        assert {r.page_id: r.text for r in main_text.extract(df).collect()} == want
    assert main_text.extract(df.limit(0)).count() == 0


def test_markup_as_browsers_read_it():
    def text(source):
        return "\n".join(main_text.text_lines(source)[0])

    assert text("<p title=it's>Hello</p>") == "Hello"
    assert text('<article><p class="share-price">12 a share</p><section class="related-work">Others</section></article>') == \
        "12 a share\nOthers"
    assert text('<div class="cookie-notice">no</div><div class="x ad">no</div><p id=comments>no</p><p data-class="ad">yes</p>') == "yes"
    assert text("1 < 2 <b>and</b> 3 <4 </ x>&lt;5<br/>6") == "1 < 2 and 3 <4 <5 6"
    assert text("<span class=ad>no <span>no</span> no</span>yes<!-- <p>no --> too<!-- no") == "yes too"
    assert text("<p>one<div a=\"<p>x\" b='>' c>two</div></b>three") == "one\ntwo\nthree"


def test_long_pages_with_broken_markup_take_linear_time():
    started = time.perf_counter()
    for piece in ("<a ", "<a b=\"", "<", "<div>", "</b>", "<!-- ", "<b><i></b>", "<script>", "<a b = ", "&amp"):
        main_text.text_lines(piece * (2_000_000 // len(piece)))
    main_text.text_lines("<div>" * 200_000 + "</p>" * 200_000 + "</div>" * 200_000)
    assert time.perf_counter() - started < 60


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(500):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 9))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        chosen = [x for x, shared in zip(a, main_text.common_lines(a, b)) if shared]
        rest = iter(b)
        assert len(chosen) == table[-1][-1] and all(x in rest for x in chosen)


ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0] * 7 + [None]]


def vectors(spark):
    points = rng.normal(size=(12, 8))
    rows = [(points[i % 12] + rng.normal(size=8) * (0.02 if i % 3 else 0.3)).astype(np.float32).tolist() for i in range(300)]
    rows += [rows[0]] * 20 + ODD
    labels = [i % 12 % 2 for i in range(300)] + [0] * 20 + [0] * len(ODD)
    return rows, labels, spark.createDataFrame(
        list(zip(range(len(rows)), rows, labels)), "vec_id bigint, embedding array<float>, label int")


def test_vector_links_match_all_pairs(spark):
    rows, labels, df = vectors(spark)
    n = len(rows) - len(ODD)
    v = np.array(rows[:n])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = (v @ v.T >= 0.93) & (np.array(labels[:n])[:, None] == np.array(labels[:n]))
    least = np.arange(n)
    for _ in range(n):
        least = np.array([least[linked[i]].min() for i in range(n)])
    got = {r.vec_id: r for r in vector_links.near_duplicates(df).collect()}
    found = sum(got[i].n_links for i in range(n))
    assert found == linked.sum() - n
    assert all(got[i].component_id == least[i] for i in range(n))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(n, len(rows)))


def test_top_products_match_all_products(spark):
    rows, _, df = vectors(spark)
    found = top_products.top_products(df.withColumn("x", top_products.quantised("embedding")), F.col("vec_id") % 50 == 0)
    got = sorted(tuple(r) for r in found.collect())
    usable = [i for i, v in enumerate(rows) if v is not None and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([np.floor(1024 * np.array((rows[i] or [0.0] * 8), np.float64)) for i in usable]).astype(int)
    want = []
    for i in range(0, len(rows), 50):
        products = sorted((-int(x[k] @ x[usable.index(i)]), j) for k, j in enumerate(usable) if j != i)[:10]
        want += [(i, rank, j, -s) for rank, (s, j) in enumerate(products, 1)]
    assert got == want


def test_tables_without_usable_vectors(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    unusable = [(i, v, 0) for i, v in enumerate(ODD)]
    for rows in ([], unusable, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]):
        df = spark.createDataFrame(rows, schema)
        got = vector_links.near_duplicates(df).collect()
        assert sorted(map(tuple, got)) == [(i, 0, i, True) for i, _, _ in rows]
    for rows in ([], [(i, v, 0) for i, v in enumerate(ODD) if v is None or None in v]):
        df = spark.createDataFrame(rows, schema).withColumn("x", top_products.quantised("embedding"))
        assert top_products.top_products(df, F.lit(True)).count() == 0
