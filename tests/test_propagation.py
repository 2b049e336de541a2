"""Values that authors take over from their neighbours, on made-up graphs."""

from __future__ import annotations

import pytest

from unistats.operators import graph as g


def papers(spark, groups):
    """Records with one paper per group of authors."""
    rows = [(i, authors[0], [(f"p{i}", authors)]) for i, authors in enumerate(groups)]
    return spark.createDataFrame(
        rows, "line_id long, researcher string, papers array<struct<paper_id:string,authors:array<string>>>"
    )


def test_communities_of_two_groups(spark):
    records = papers(spark, [["a", "b", "c", "d"], ["w", "x", "y", "z"], ["a", "b", "c", "d"]])
    found = {r.researcher: r.community for r in g.collaboration_communities(records).collect()}
    assert len({found[v] for v in "abcd"}) == len({found[v] for v in "wxyz"}) == 1 and found["a"] != found["w"]
    assert sorted(found) == list("abcdwxyz")


def test_pagerank_settles_in_few_rounds(spark):
    records = papers(spark, [["hub", f"v{i}"] for i in range(20)])
    found = {r.researcher: r["rank"] for r in g.researcher_pagerank(records, max_iterations=40).collect()}
    hub = (0.15 / 21 + 0.85 * 20 * 0.15 / 21) / (1 - 0.85**2)
    assert found["hub"] == pytest.approx(hub, rel=1e-4)
    assert found["v7"] == pytest.approx((1 - hub) / 20, rel=1e-4)


def test_core_numbers(spark):
    records = papers(spark, [["a", "b", "c", "d", "e"], *([f"t{i}", f"t{i + 1}"] for i in range(12)), ["t12", "a"]])
    found = {r.researcher: r.core for r in g.k_core_numbers(records).collect()}
    assert found == dict.fromkeys("abcde", 4) | {f"t{i}": 1 for i in range(13)}


def test_distance(spark):
    records = papers(spark, [*([f"t{i}", f"t{i + 1}"] for i in range(12)), ["u", "v"], ["alone"]])
    found = {r.researcher: r.hops for r in g.collaboration_distance(records, "t2").collect()}
    assert found == {f"t{i}": abs(i - 2) for i in range(13)}
    assert [tuple(r) for r in g.collaboration_distance(records, "alone").collect()] == [("alone", 0)]
