"""Links, answers between authors and text versions: made-up cases, and influence against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from tests.conftest import data_dir
from threadlens.operators.influence import influence
from threadlens.plans import history, links, tables


def dense_influence(edges):
    """The stationary shares, solved as a system of linear equations."""
    nodes = sorted({n for e in edges for n in e})
    at, size = {n: i for i, n in enumerate(nodes)}, len(nodes)
    move = np.zeros((size, size))
    for source, target in edges:
        move[at[target], at[source]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / size)
    return dict(zip(nodes, np.linalg.solve(np.eye(size) - 0.85 * move, np.full(size, 0.15 / size))))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_author_influence(spark, scale):
    folder = data_dir(scale)
    owners = [(r.id, r.author) for r in tables.posts(spark, folder).collect()]
    edges = set()
    for c in tables.comments(spark, folder).collect():
        edges |= {(c.author, author) for post, author in owners if post == c.submission_id}
    edges = {(a, b) for a, b in edges if a != b and None not in (a, b) and "[deleted]" not in (a, b)}
    want, got = dense_influence(edges), links.author_influence(spark, folder).collect()
    assert {r.author for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r.influence == pytest.approx(want[r.author], rel=1e-3)
        assert r.answers == sum(a == r.author for a, _ in edges) and r.answered_by == sum(b == r.author for _, b in edges)


@pytest.mark.parametrize("edges", [
    [("a", "c"), ("b", "c")],
    [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("x", "c")],
])
def test_influence_of_small_graphs(spark, edges):
    got = {r.node: r.influence for r in influence(spark.createDataFrame(edges, "source string, target string")).collect()}
    assert got == pytest.approx(dense_influence(edges), rel=1e-3)
    assert sum(got.values()) == pytest.approx(1)


def test_influence_without_edges(spark):
    assert influence(spark.createDataFrame([], "source string, target string")).collect() == []


def test_sites_of_links(spark):
    # Texts made up for the test.
    cases = {
        "[x](HTTPS://www.Site.test/a) www.site.test.": ["site.test", "site.test"],
        "http:// www. https://www... plain.test": [],
        "seehttp://a.test:80/http://b.test\x1chttp://c-d.test?q": ["a.test", "c-d.test"],
        "www.www.e.test httpwww.f.test": ["www.e.test", "f.test"],
        "": [],
        None: [],
    }
    got = spark.createDataFrame([(t,) for t in cases], "t string").select("t", links.linked_sites("t").alias("s")).collect()
    assert {r.t: r.s for r in got} == cases


def test_a_text_that_comes_back_is_a_new_version(spark):
    # Fetches made up for the test: (run, text), one of them twice.
    seen = [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (5, "a")]
    table = spark.createDataFrame(seen, "run_id long, text string").selectExpr(
        "'post' AS kind", "'x' AS id", "run_id", "0 AS listing_pos", "timestamp_seconds(run_id) AS fetched_at", "text"
    )
    got = history.text_versions(table).selectExpr("version", "text", "unix_seconds(valid_from)", "unix_seconds(valid_to)").collect()
    assert sorted(map(tuple, got)) == [(1, "a", 1, 4), (2, "b", 4, 5), (3, "a", 5, None)]
