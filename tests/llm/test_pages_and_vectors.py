"""Page texts and embedding operators against exact expectations."""

from __future__ import annotations

import time

import numpy as np

from velodock.llm import nearest as index
from velodock.llm.html_text import main_text, style_importance, text_blocks
from velodock.llm.near_vectors import BLOCK, near_vector_groups, recall_of_links
from velodock.llm.nearest import nearest

VECTORS = "vec_id long, embedding array<float>, id string, vector int"


def test_blocks_of_a_page():
    page = """<html><body><header>Site</header><nav>Menu</nav><script>x = "<p>no</p>"</script><main><h1>A &amp; B</h1>
    <p>one&nbsp;two<br>three <i>fo</i>ur<p>next<div class="cookie-notice">Accept</div><ul><li>a<li>b</ul></main>
    <section id="comments"><p>First!</p></section><footer>End</footer>"""
    assert [text for _, text in text_blocks(page)] == ["A & B", "one two three four", "next", "a", "b"]
    assert text_blocks(None) == text_blocks("") == []


def test_an_article_survives_what_wraps_it():
    article = "<article><h1>Title</h1><p>Text</p><form>Vote <button>Go</button></form></article>"
    wrapped = [
        f"<body><form id='page'>Search {article}</form>",
        f"<div class='wrap has-sidebar no-comments'>{article}</div>",
        f"<div class='menu-layout'>Menu<main>{article}</main></div>",
        f"{article}<section class='comments'><article><p>First!</p></article></section><aside><article>More</article></aside>",
    ]
    for page in wrapped:
        assert [text for _, text in text_blocks(page)] == ["Title", "Text"], page


def test_pages_that_close_nothing_take_seconds():
    started = time.monotonic()
    assert text_blocks("<b>" * 100_000 + "end")[0][1] == "end"
    assert len(text_blocks("<div>x" * 100_000)) == len(text_blocks("<main>" + "<p>x<i>" * 100_000)) == 100_000
    assert time.monotonic() - started < 30


def test_repeating_branches_of_a_site_are_cut(spark):
    page = lambda i: f"<body><div class='top'>Welcome to us</div><div class='body'><p>Story {i} begins</p><p>and {i * 7} ends</p></div></body>"
    rows = [(i, f"http://one.example/{i}", page(i), "x", "y") for i in range(60)]
    rows += [(100, None, None, "x", "y"), (101, "http://two.example", "", "x", "y"), (102, "odd", "<p>Alone", "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, host string")
    found = {r["row"]["page_id"]: r["text"] for r in main_text(pages).collect()}
    assert len(found) == len(rows) and found[5] == "Story 5 begins\nand 35 ends"
    assert found[100] == found[101] == "" and found[102] == "Alone"
    styles = {r["path"]: r["importance"] for r in style_importance(pages).collect()}
    assert styles["body/div.top"] < 0.1 < 0.9 < styles["body/div.body/p"]
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_a_page_do_not_make_its_article_a_menu(spark):
    page = lambda i: f"<body><div class='body'><p>Story {i} begins</p><p>goes on {i}</p><p>and {i} ends</p></div></body>"
    rows = [(i, f"http://one.example/{i}", page(max(i, 200))) for i in range(221)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["row"]["page_id"]: r["text"] for r in found} == {i: "Story {0} begins\ngoes on {0}\nand {0} ends".format(max(i, 200)) for i in range(221)}


def vector_rows():
    pick = np.random.default_rng(5)
    centres = pick.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.12 * pick.standard_normal(16)).tolist() if i % 3 else pick.standard_normal(16).tolist()) for i in range(300)]
    rows += [(400, rows[1][1]), (401, [2 * x for x in rows[1][1]])]
    odd = [(500, None), (501, [0.0] * 16), (502, [None] + [1.0] * 15), (503, [float("nan")] * 16), (504, [float("inf")] + [1.0] * 15), (505, [])]
    return [(i, v, "x", 0) for i, v in rows + odd], [i for i, _ in rows], np.array([v for _, v in rows], np.float32).astype(float)


def test_nearest_vectors_match_brute_force(spark):
    rows, ids, x = vector_rows()
    table = spark.createDataFrame(rows, VECTORS)
    found = {}
    for r in nearest(table, table.where("vec_id % 20 = 0"), k=7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], round(r["score"], 9)))
    for i, own in enumerate(ids):
        if own % 20 == 0:
            scores = (x * x[i]).sum(axis=1)
            order = [j for j in np.lexsort((ids, -scores)) if j != i][:7]
            assert found.pop(own) == [(ids[j], round(scores[j], 9)) for j in order]
    assert not found
    few = table.where("vec_id < 3")
    assert nearest(few, few, k=7).count() == 6 and nearest(table.limit(0), table.limit(0)).count() == 0


def test_an_index_of_many_lists_finds_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(index, "LIST_VECTORS", 64)
    monkeypatch.setattr(index, "PART_VECTORS", 50)
    pick = np.random.default_rng(6)
    x = pick.standard_normal((40, 16))[pick.integers(40, size=4000)] + 0.3 * pick.standard_normal((4000, 16))
    # Lengths differ by a factor of two, so the longest vectors are near to many queries.
    x = (x * pick.uniform(0.7, 1.4, (4000, 1))).astype(np.float32).astype(float)
    table = spark.createDataFrame([(i, v.tolist(), "x", 0) for i, v in enumerate(x)], VECTORS)
    found = {(r["query_id"], r["id"]) for r in nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()}
    scores = x[::20] @ x.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -np.inf
    true = {(20 * i, int(j)) for i, row in enumerate(scores) for j in np.argsort(-row)[:10]}
    assert len(found) == 2000 and len(found & true) >= 0.95 * len(true)


def test_linked_vectors_match_brute_force(spark):
    rows, ids, x = vector_rows()
    table = spark.createDataFrame(rows, VECTORS)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label[None, :], 10**9).min(axis=1)
    want = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)} | {r[0]: (0, r[0]) for r in rows if r[0] >= 500}
    groups = near_vector_groups(table)
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in groups.collect()}
    assert found == want and recall_of_links(table, groups) == 1.0
    assert near_vector_groups(table.limit(0)).count() == 0


def test_many_equal_vectors_are_one_group(spark):
    pick = np.random.default_rng(8)
    same = pick.standard_normal(64).tolist()
    rows = [(i, pick.standard_normal(64).tolist() if i % 2 else same, "x", 0) for i in range(1400)]
    groups = near_vector_groups(spark.createDataFrame(rows, VECTORS)).where("id % 2 = 0")
    assert {(r["n_links"], r["component_id"]) for r in groups.select("n_links", "component_id").distinct().collect()} == {(699, 0)}


def test_links_between_crowds_join_them(spark):
    pick = np.random.default_rng(9)
    one, two = np.linalg.qr(pick.standard_normal((64, 2)))[0].T
    centres = one, 0.97 * one + np.sqrt(1 - 0.97**2) * two
    rows = [(i, (centres[i % 2] + 1e-4 * pick.standard_normal(64)).tolist(), "x", 0) for i in range(40)]
    found = near_vector_groups(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == 40 and {(r["n_links"], r["component_id"]) for r in found} == {(39, 0)}


def test_a_group_of_several_blocks_is_counted_whole(spark):
    pick = np.random.default_rng(12)
    centre = pick.standard_normal(64)
    rows = [(i, (centre + 1e-3 * pick.standard_normal(64)).tolist(), "x", 0) for i in range(BLOCK + 200)]
    found = near_vector_groups(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == BLOCK + 200 and {(r["n_links"], r["component_id"]) for r in found} == {(BLOCK + 199, 0)}


def test_single_pairs_are_found_from_few_partitions(spark):
    pick = np.random.default_rng(10)
    x, y = pick.standard_normal((2, 2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y = 0.955 * x + np.sqrt(1 - 0.955**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(np.concatenate((x, y)))]
    found = near_vector_groups(spark.createDataFrame(rows, VECTORS), trees=1, rounds=1)
    assert found.where("n_links = 1 and component_id = id % 2000").count() == 4000


def test_a_vector_of_odd_length_leaves_the_others(spark):
    rows = [(i, [1.0, i / 1000, 0.0], "x", 0) for i in range(6)] + [(20, [1.0] * 4, "x", 0)]
    table = spark.createDataFrame(rows, VECTORS)
    assert {r["id"]: r["n_links"] for r in near_vector_groups(table).collect()} == dict.fromkeys(range(6), 5) | {20: 0}
    for asked in (table, table.where("vec_id = 20 or vec_id = 1"), table.where("vec_id = 1")):
        assert {r["id"] for r in nearest(table, asked, k=9).where("query_id = 1").collect()} == {0, 2, 3, 4, 5}
