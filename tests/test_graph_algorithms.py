"""Iterative graph algorithms checked against brute-force versions in plain Python.

The links and vertices are derived independently with DuckDB SQL from the same
table, then components, distances, PageRank and core numbers are recomputed
with textbook single-machine algorithms.
"""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pytest

from tests.oracle import duckdb_rows
from unistats.operators.publication_records import PUBLICATION_LINES_PARSED_SQL
from unistats.plans import publications as P

LINKS_SQL = """
WITH entries AS ({entries}),
members AS (SELECT DISTINCT line_id, position, unnest(authors) AS author FROM entries WHERE authors IS NOT NULL)
SELECT DISTINCT a.author, b.author FROM members a
JOIN members b ON a.line_id = b.line_id AND a.position = b.position AND a.author < b.author
"""

VERTICES_SQL = """
WITH parsed AS ({parsed})
SELECT DISTINCT researcher FROM parsed WHERE reason IS NULL
UNION
SELECT DISTINCT unnest(p.authors) FROM (SELECT unnest(papers) AS p FROM parsed WHERE reason IS NULL)
"""


@pytest.fixture(scope="module")
def graph(data_root):
    from unistats.operators.publication_records import PAPER_MEMBERSHIPS_SQL

    tables = f"{data_root}/odd"
    _, links = duckdb_rows(LINKS_SQL.format(entries=PAPER_MEMBERSHIPS_SQL), tables)
    _, vertices = duckdb_rows(VERTICES_SQL.format(parsed=PUBLICATION_LINES_PARSED_SQL), tables)
    adj = defaultdict(set)
    for a, b in links:
        adj[a].add(b)
        adj[b].add(a)
    return tables, {v for (v,) in vertices if v is not None}, adj


def test_components(spark, graph):
    tables, vertices, adj = graph
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for a, ns in adj.items():
        for b in ns:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.researcher: (r.component, r.component_size) for r in P.collaboration_components(spark, tables).collect()}
    assert got == expected


def test_distance(spark, graph):
    tables, _, adj = graph
    source = "8"
    dist = {source: 0} if source in adj else {}
    queue = deque(dist)
    while queue:
        v = queue.popleft()
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                queue.append(u)
    got = {r.researcher: r.hops for r in P.collaboration_distance(spark, tables, source).collect()}
    assert got == dist and len(got) > 1


def test_pagerank_within_tolerance(spark, graph):
    tables, _, adj = graph
    nodes = sorted(adj)
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    rank = np.full(n, 1.0 / n)
    deg = np.array([len(adj[v]) for v in nodes], dtype=float)
    for _ in range(1000):
        share = rank / deg
        new = np.full(n, 0.15 / n)
        for v in nodes:
            new[index[v]] += 0.85 * sum(share[index[u]] for u in adj[v])
        if np.max(np.abs(new - rank)) < 1e-15:
            rank = new
            break
        rank = new
    got = {r.researcher: r.rank for r in P.researcher_pagerank(spark, tables).collect()}
    assert set(got) == set(nodes)
    worst = max(abs(got[v] - rank[index[v]]) / rank[index[v]] for v in nodes)
    assert worst <= 1e-3
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_core_numbers(spark, graph):
    tables, _, adj = graph
    degree = {v: len(ns) for v, ns in adj.items()}
    core = {}
    remaining = dict(degree)
    k = 0
    while remaining:
        v = min(remaining, key=lambda x: (remaining[x], x))
        k = max(k, remaining[v])
        core[v] = k
        del remaining[v]
        for u in adj[v]:
            if u in remaining:
                remaining[u] -= 1
    got = {r.researcher: r.core for r in P.k_core_numbers(spark, tables).collect()}
    assert got == core


def test_communities_cover_linked_authors(spark, graph):
    tables, _, adj = graph
    rows = P.collaboration_communities(spark, tables).collect()
    got = {r.researcher: (r.community, r.community_size) for r in rows}
    assert set(got) == set(adj)
    sizes = defaultdict(int)
    for community, _ in got.values():
        sizes[community] += 1
    assert all(size == sizes[c] for c, size in got.values())
    assert all(c in adj for c, _ in got.values())


def test_communities_settle_on_pairs_and_chains(spark):
    from unistats.operators import graph as g

    links = [(f"a{i}", f"b{i}") for i in range(9)] + [(f"c{i:02}", f"c{i + 1:02}") for i in range(60)]
    rows = [(i, a, [(f"p{i}", [a, b])]) for i, (a, b) in enumerate(links)]
    records = spark.createDataFrame(rows, "line_id long, researcher string, papers array<struct<paper_id:string,authors:array<string>>>")
    found = {r.researcher: r.community for r in g.collaboration_communities(records).collect()}
    near = defaultdict(list)
    for a, b in links:
        near[a].append(found[b])
        near[b].append(found[a])
    assert set(found) == set(near)
    assert all(labels.count(found[v]) == max(map(labels.count, labels)) for v, labels in near.items())
    with pytest.raises(RuntimeError, match="settle"):
        g.collaboration_communities(records, max_rounds=1)


@pytest.fixture(scope="module")
def all_sharing_pairs(spark, data_root):
    from unistats.operators import graph as g

    records = P.records(spark, f"{data_root}/sf0.01")
    return records, [tuple(r) for r in g.jaccard_similar_researchers(records, 0.0).collect()]


@pytest.mark.parametrize("threshold", [0.2, 1 / 3, 0.5, 0.75, 1.0])
def test_prefix_filtered_jaccard_equals_full_enumeration(all_sharing_pairs, threshold):
    from unistats.operators import graph as g

    records, everything = all_sharing_pairs
    got = sorted(map(tuple, g.jaccard_similar_researchers(records, threshold).collect()))
    want = sorted(r for r in everything if r[3] >= threshold)
    assert got == want and (threshold == 1.0 or got)
