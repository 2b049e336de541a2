"""Component labels against a plain union-find on small graphs."""

from __future__ import annotations

import random

import pytest

from unistats.operators.components import component_labels


def reachable_minimum(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def labels(spark, links, kind="long", **more):
    frame = spark.createDataFrame(links, f"src {kind}, dst {kind}")
    return dict(map(tuple, component_labels(frame, **more).collect()))


def test_random_graphs_with_loops_nulls_and_repeats(spark):
    rng = random.Random(5)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(70)]
    links += links[:5] + [(3, 3), (None, 4), (200, None)]
    assert labels(spark, links) == reachable_minimum(links)


def test_a_falling_path_settles_in_few_rounds(spark):
    names = ["a"] + [f"p{i:03}" for i in range(299, 0, -1)]
    path = list(zip(names, names[1:], strict=False))
    assert set(labels(spark, path, "string", max_rounds=30).values()) == {"a"}


def test_no_links_and_too_few_rounds(spark):
    assert labels(spark, []) == {}
    with pytest.raises(RuntimeError):
        labels(spark, [(i, i + 1) for i in range(40)], max_rounds=1)
