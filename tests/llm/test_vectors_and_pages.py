"""Vector search and page extraction against brute force, on small made-up rows."""

import numpy as np
import pytest

from shopstream.llm import flat_graph, nearest
from shopstream.llm.graph import components
from shopstream.llm.main_text import extract_main_text


def vectors(spark):
    """Random directions, groups of near copies, exact copies and rows without a direction."""
    draw = np.random.default_rng(4)
    rows = draw.normal(size=(600, 16))
    rows[100:160] = rows[0] + draw.normal(size=(60, 16)) * 0.05
    rows[200:203] = rows[1]
    made = [(k, v.tolist(), "label") for k, v in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16, [1.0]]
    made += [(1000 + k, v, None) for k, v in enumerate(odd)]
    return rows, spark.createDataFrame(made, "vec_id long, embedding array<double>, cluster string")


@pytest.mark.parametrize("rows_in_block", [4096, 64])
def test_links_equal_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(flat_graph, "BLOCK_ROWS", rows_in_block)
    rows, frame = vectors(spark)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    found = {r.vec_id: r for r in flat_graph.vector_links(frame, cluster_rows=200).collect()}
    assert len(found) == 607
    counts = np.array([found[k].n_links for k in range(600)])
    assert (counts <= near.sum(axis=1) - 1).all() and counts.sum() >= 0.95 * (near.sum() - 600)
    assert {found[k].component_id for k in range(100, 160)} == {0}
    assert {found[k].component_id for k in range(200, 203)} == {1}
    assert all(found[k].n_links == 0 and found[k].kept for k in range(1000, 1007))


def test_links_of_pairs_beside_a_large_group(spark):
    draw = np.random.default_rng(7)
    copies = draw.normal(size=32) + draw.normal(size=(600, 32)) * 0.01
    first = draw.normal(size=(600, 32))
    rows = np.vstack([copies, first, first + draw.normal(size=(600, 32)) * 0.42])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    paired = np.flatnonzero((units[600:1200] * units[1200:]).sum(axis=1) >= 0.9) + 600
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in flat_graph.vector_links(frame, cluster_rows=50).collect()}
    assert len(paired) > 300
    assert np.mean([found[k].n_links > 0 for k in paired]) >= 0.93


def test_links_between_two_large_groups(spark):
    draw = np.random.default_rng(9)
    middle, aside = np.linalg.qr(draw.normal(size=(16, 2)))[0].T
    groups = [middle + side * aside + draw.normal(size=(150, 16)) * 0.002 for side in (-0.2, 0.2)]
    rows = np.vstack([*groups, draw.normal(size=(300, 16))])
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in flat_graph.vector_links(frame).collect()}
    assert {(found[k].n_links, found[k].component_id) for k in range(300)} == {(299, 0)}


def test_nearest_equal_brute_force(spark):
    rows, frame = vectors(spark)
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    found = nearest.nearest(frame, frame.where("vec_id % 20 = 0"), part_rows=100).collect()
    got, hits = {}, 0
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(units[r.query_id] @ units[r.vec_id])
    for query, ids in got.items():
        scores = units @ units[query]
        scores[query] = -2
        hits += len(set(ids) & set(np.argsort(-scores)[:5].tolist()))
    assert set(got) == set(range(0, 600, 20)) and all(len(ids) == 5 for ids in got.values())
    assert hits >= 0.9 * 5 * len(got)


def test_no_vectors(spark):
    _, frame = vectors(spark)
    assert flat_graph.vector_links(frame.where("false")).count() == 0
    assert flat_graph.vector_links(frame.where("vec_id >= 1000 and vec_id < 1006")).count() == 6
    assert nearest.nearest(frame.where("false"), frame).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(k, k + 1) for k in range(10, 60)] + [(100, 101), (5, 5)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 61)}, 100: 100, 101: 100}


def page(k):
    """A made-up page without semantic elements; only its names and its host's other pages tell."""
    return (
        f'<html><head><title>T{k}</title><style>p{{}}</style></head><body><div id="top">My Site</div><div class="wrap"><div class="left-menu"><a>Home</a></div>'
        f'<div class="x1"><h2>Title {k}</h2><div>Some words &amp; more of page {k} to read here.</div><p>Body {k} goes<br>on&nbsp;and on {k * 7}.<p>End {k}'
        f'<form>mail</form><div class="reader-comments"><p>I liked {k}</p></div></div><div class="col2">Popular: the same everywhere</div></div><div>Copyright</div>'
    )


def test_main_text(spark):
    rows = [(k, "http://Site.example/a", page(k), "x") for k in range(8)]
    rows += [(90, None, None, "x"), (91, "no url", "", "x"), (92, "http://one/", "<article><header><h1>A</h1></header>b &lt;<script>x</script></article>", ""), (93, "http://one/", "<div>" * 5000 + "deep", "")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    for k in range(8):
        assert found[k].text == f"Title {k}\nSome words & more of page {k} to read here.\nBody {k} goes on and on {k * 7}.\nEnd {k}"
        assert found[k].n_chars == len(found[k].text)
    assert [found[k].text for k in (90, 91, 92, 93)] == ["", "", "A\nb <", "deep"]


def texts_of(spark, pages):
    """Main text of made-up pages of one host."""
    rows = [(k, "http://site.example/a", html) for k, html in enumerate(pages)]
    return [r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_labelled_blocks_keep_their_varying_text(spark):
    def made(k):
        label = "Correction of page 7" if k == 7 else "Summary"
        return f"<article><h1>Title {k}</h1><section>{label}<p>In short, {k} is {k * k}.</p></section><p>A long body about {k}, told at length.</p></article>"

    found = texts_of(spark, [made(k) for k in range(20)])
    for k, text in enumerate(found):
        label = "Correction of page 7\n" if k == 7 else ""
        assert text == f"Title {k}\n{label}In short, {k} is {k * k}.\nA long body about {k}, told at length."


def test_every_layout_of_a_host_is_judged(spark):
    def made(k):
        side, body = (("left", "text") if k % 2 else ("strip", "story"))
        return f'<div class="{body}"><h1>Title {k}</h1><p>A body about {k}, told at length.</p><div class="{side}">Popular: the same</div></div>'

    found = texts_of(spark, [None, ""] + [made(k) for k in range(2, 22)])
    assert found == ["", ""] + [f"Title {k}\nA body about {k}, told at length." for k in range(2, 22)]
