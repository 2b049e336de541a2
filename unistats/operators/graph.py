"""The co-authorship graph and the algorithms that run on it.

Two authors are linked when one entry with authors lists both (exact text).
Entries are first reduced to their distinct sorted author sets, because the
same paper appears on every co-author's line; links are then generated inside
each set (no join), deduplicated with a map-side partial aggregate, and kept
once per undirected pair (``src < dst``). ``adjacency`` holds both directions.

Paper-level facts (``paper_authors``) take the union of a paper's author lists
over all entries instead, as the pair counts and paper sizes require.

Iterative algorithms (components, distance, PageRank, k-core, communities)
loop on the driver over small scalars only (whether anything changed), keep all
vertex state in DataFrames and cut lineage with ``checkpoint()``, which writes
to the session's shared checkpoint folder and so survives lost executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unistats.operators.components import component_labels
from unistats.operators.neighbours import Pairs, best_per_vertex, numbered_vertices, reduce_pairs, with_names
from unistats.operators.propagation import Links, numbered_links, propagate
from unistats.operators.publication_records import PAPER_MEMBERSHIPS_SQL as _ENTRIES_SQL
from unistats.operators.publication_records import PUBLICATION_LINES_PARSED_SQL as _PARSED_SQL
from unistats.operators.publication_records import unnest_papers
from unistats.operators.relational import paired_members, top_k_per_group, top_one_k
from unistats.operators.triangles import triangles_per_vertex
from unistats.session import ensure_checkpoint_dir


#: Authors of one entry that are linked in one step.
_LINK_BLOCK = 500


def entry_author_sets(records: DataFrame) -> DataFrame:
    """Distinct sorted author sets of entries with at least one author."""
    entries = unnest_papers(records).where(F.size("authors") > 0)
    return entries.select(F.array_sort(F.array_distinct("authors")).alias("authors")).distinct()


def coauthor_links(records: DataFrame) -> DataFrame:
    """Undirected links as distinct (src, dst) with src < dst in code-point order."""
    sets = entry_author_sets(records).where(F.size("authors") >= 2)
    # Blocks of a long author list meet pair by pair, so its links are made by many tasks.
    last = F.ceil(F.size("authors") / _LINK_BLOCK).cast("int") - 1
    met = sets.select("authors", last.alias("_last"), F.explode(F.sequence(F.lit(0), last)).alias("_a")).select(
        "authors", "_a", F.explode(F.sequence("_a", "_last")).alias("_b")
    )
    blocks = met.select(
        (F.col("_a") == F.col("_b")).alias("_same"),
        *(F.slice("authors", F.col(at) * _LINK_BLOCK + 1, _LINK_BLOCK).alias(name) for at, name in (("_a", "_left"), ("_b", "_right"))),
    ).repartition("_left", "_right")
    firsts = blocks.select("_same", "_right", F.posexplode("_left").alias("_i", "src"))
    others = F.when(F.col("_same"), F.slice("_right", F.col("_i") + 2, _LINK_BLOCK)).otherwise(F.col("_right"))
    return firsts.select("src", F.explode(others).alias("dst")).distinct()


def adjacency(links: DataFrame) -> DataFrame:
    """Both directions of every link: (src, dst)."""
    return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))


def degrees(adj: DataFrame) -> DataFrame:
    """(vertex, degree) for every vertex with at least one link."""
    return adj.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))


def listed_authors(records: DataFrame) -> DataFrame:
    """Every distinct author text that appears in some author list."""
    return (
        unnest_papers(records)
        .select(F.explode("authors").alias("researcher"))
        .distinct()
    )


def paper_authors(records: DataFrame) -> DataFrame:
    """Distinct (paper_id, author): the union of a paper's author lists over all lines."""
    return (
        unnest_papers(records)
        .select("paper_id", F.explode("authors").alias("author"))
        .distinct()
    )


def researcher_degrees(records: DataFrame) -> DataFrame:
    """Per author text in any author list: distinct linked authors and distinct papers."""
    deg = degrees(adjacency(coauthor_links(records))).withColumnRenamed("vertex", "researcher")
    papers = paper_authors(records).groupBy(F.col("author").alias("researcher")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )
    return (
        listed_authors(records)
        .join(deg, on="researcher", how="left")
        .join(papers, on="researcher", how="left")
        .select(
            "researcher",
            F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
            F.coalesce("n_papers", F.lit(0)).cast("bigint").alias("n_papers"),
        )
    )


def paper_size_histogram(records: DataFrame) -> DataFrame:
    """How many papers have each number of (distinct, unioned) authors; 0 included."""
    papers = unnest_papers(records).select("paper_id").distinct()
    sizes = paper_authors(records).groupBy("paper_id").agg(F.count(F.lit(1)).alias("_k"))
    per_paper = papers.join(sizes, on="paper_id", how="left").select(
        F.coalesce("_k", F.lit(0)).cast("int").alias("n_authors")
    )
    return per_paper.groupBy("n_authors").agg(F.count(F.lit(1)).alias("n_papers"))


def coauthor_pair_counts(records: DataFrame) -> DataFrame:
    """Distinct papers shared by every pair of co-authors (paper-level author union)."""
    pairs = paired_members(paper_authors(records), "paper_id", "author").where(F.col("a") < F.col("b"))
    return pairs.groupBy(F.col("a").alias("author_a"), F.col("b").alias("author_b")).agg(
        F.count(F.lit(1)).alias("n_papers")
    )


def _saved_adjacency(records: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(records.sparkSession)
    return adjacency(coauthor_links(records).checkpoint())


def two_hop_reach(records: DataFrame) -> DataFrame:
    """Per linked author: distinct direct neighbours and distinct authors exactly two links away."""
    adj = _saved_adjacency(records)
    vertices = numbered_vertices(adj)

    def far(pairs: Pairs) -> dict[str, np.ndarray]:
        number, n = np.unique(pairs.a[~pairs.linked], return_counts=True)
        return {"number": number, "n": n}

    far_counts = reduce_pairs(adj, vertices, far, "number long, n long").groupBy("number").agg(F.sum("n").alias("n_two_hop"))
    return vertices.join(far_counts, "number", "left").select(
        F.col("vertex").alias("researcher"),
        F.col("degree").alias("n_direct"),
        F.coalesce("n_two_hop", F.lit(0)).cast("bigint").alias("n_two_hop"),
    )


def recommend_collaborators_all(records: DataFrame, k: int = 5) -> DataFrame:
    """For every author, the ``k`` non-linked authors sharing most neighbours.

    Ties go to the smaller candidate; pairs need at least one shared
    neighbour. Each block of candidates offers its best ``k`` per author.
    """
    adj = _saved_adjacency(records)
    vertices = numbered_vertices(adj)

    def best(pairs: Pairs) -> dict[str, np.ndarray]:
        a, b, common = (column[~pairs.linked] for column in (pairs.a, pairs.b, pairs.common))
        kept = best_per_vertex(a, common, k)
        return {"a": a[kept], "b": b[kept], "n_common": common[kept]}

    offers = reduce_pairs(adj, vertices, best, "a long, b long, n_common long")
    ranked = top_k_per_group(offers, ["a"], [F.col("n_common").desc(), F.col("b").asc()], k)
    return with_names(ranked, vertices, "researcher", "candidate").select(
        "researcher", F.col("rank").cast("int").alias("rank"), "candidate", "n_common"
    )


def jaccard_similar_researchers(records: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Author pairs with a shared neighbour whose neighbour sets have Jaccard similarity at least ``threshold``."""
    adj = _saved_adjacency(records)
    vertices = numbered_vertices(adj)

    def similar(pairs: Pairs) -> dict[str, np.ndarray]:
        jaccard = pairs.common / (pairs.degree_a + pairs.degree_b - pairs.common)
        kept = (pairs.a < pairs.b) & (jaccard >= threshold)
        return {"a": pairs.a[kept], "b": pairs.b[kept], "n_common": pairs.common[kept], "jaccard": jaccard[kept]}

    found = reduce_pairs(adj, vertices, similar, "a long, b long, n_common long, jaccard double")
    return with_names(found, vertices, "researcher_a", "researcher_b").select(
        "researcher_a", "researcher_b", "n_common", "jaccard"
    )


def adamic_adar_recommendations(records: DataFrame, target: str = "8", k: int = 10) -> DataFrame:
    """Top ``k`` non-neighbours of ``target`` by Adamic-Adar score.

    score(c) = sum over shared neighbours z of 1 / ln(degree(z)). Only paths
    leaving the target are expanded, so the cost is the target's two-hop
    neighbourhood.
    """
    adj = adjacency(coauthor_links(records))
    deg = degrees(adj)
    mids = adj.where(F.col("src") == F.lit(target)).select(F.col("dst").alias("mid"))
    paths = mids.join(adj.select(F.col("src").alias("mid"), F.col("dst").alias("candidate")), on="mid")
    paths = paths.where(F.col("candidate") != F.lit(target)).join(
        mids.select(F.col("mid").alias("candidate")), on="candidate", how="left_anti"
    )
    weighted = paths.join(deg.where(F.col("degree") >= 2).select(F.col("vertex").alias("mid"), "degree"), on="mid")
    scores = weighted.groupBy("candidate").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(1.0 / F.log(F.col("degree"))).alias("score"),
    )
    ranked = top_one_k(scores, [F.col("score").desc(), F.col("candidate").asc()], k)
    return ranked.select("rank", "candidate", "n_common", "score")


def triangle_counts(records: DataFrame) -> DataFrame:
    """Triangles and clustering coefficient per linked author.

    Authors are numbered by (degree, text), and each triangle is found once,
    from its lowest author, who has at most about the square root of twice the
    link count of higher neighbours, so hubs do not blow up.
    """
    ensure_checkpoint_dir(records.sparkSession)
    links = coauthor_links(records).checkpoint()
    ranked = degrees(adjacency(links)).orderBy("degree", "vertex")
    vertices = ranked.select("vertex", "degree", F.monotonically_increasing_id().alias("number")).checkpoint()
    found = triangles_per_vertex(numbered_links(links, vertices).where("a < b"))
    out = vertices.join(found, "number", "left").select(
        F.col("vertex").alias("researcher"),
        "degree",
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
    )
    pairs = F.col("degree") * (F.col("degree") - 1) / 2
    return out.withColumn(
        "clustering", F.when(F.col("degree") >= 2, (F.col("triangles") / pairs).cast("double"))
    )


def graph_vertices(records: DataFrame) -> DataFrame:
    """Every author text in an author list and every owner of a good line."""
    owners = records.select(F.col("researcher"))
    return listed_authors(records).unionByName(owners).distinct()


def connected_components(vertices: DataFrame, adj: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component; alone, with itself."""
    labels = component_labels(adj.where(F.col("src") < F.col("dst")))
    return vertices.select(F.col("researcher").alias("vertex")).join(labels, "vertex", "left").select(
        "vertex", F.coalesce("label", "vertex").alias("label")
    )


def collaboration_components(records: DataFrame) -> DataFrame:
    """Per vertex: its component (smallest member text) and the component's size."""
    adj = adjacency(coauthor_links(records))
    labels = connected_components(graph_vertices(records), adj)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, on="label").select(
        F.col("vertex").alias("researcher"), F.col("label").alias("component"), "component_size"
    )


def collaboration_distance(records: DataFrame, source: str = "8") -> DataFrame:
    """Shortest number of links from ``source`` to every reachable author.

    In each round authors move to one link beyond their nearest neighbour. No
    rows when the source is in no author list.
    """
    links, vertices = _numbered_graph(coauthor_links(records))
    first = vertices.select("number", F.when(F.col("vertex") == source, 0).otherwise(_UNREACHED).cast("bigint").alias("hops"))
    found = propagate(links, first, _nearer).where(F.col("hops") < _UNREACHED).join(vertices, "number")
    start = listed_authors(records).where(F.col("researcher") == source).select("researcher", F.lit(0).alias("hops"))
    return start.unionByName(
        found.where(F.col("vertex") != source).select(F.col("vertex").alias("researcher"), F.col("hops").cast("int").alias("hops"))
    )


#: More links than any path has.
_UNREACHED = 1 << 40


def _nearer(_: int, state: np.ndarray, links: Links) -> tuple[np.ndarray, bool]:
    hops = np.minimum(state, np.minimum.reduceat(links.near, links.starts) + 1)
    hops[hops > _UNREACHED] = _UNREACHED
    return hops, bool((hops != state).any())


def _numbered_graph(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both directions of the links in numbers, and the numbered vertices."""
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    vertices = numbered_vertices(adjacency(links.select("src", "dst")))
    return numbered_links(links, vertices), vertices


def researcher_pagerank(
    records: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, max_iterations: int = 300
) -> DataFrame:
    """PageRank of every linked author on the undirected co-author graph.

    rank(v) = (1 - d) / N + d * sum over neighbours u of rank(u) / degree(u).
    Every vertex has a link, so there are no dangling vertices and ranks keep
    summing to 1. Links have no direction, so Chebyshev's method applies: each
    step goes further than a power iteration by what the step before it changed,
    and needs under a third of the rounds. The rounds end once the largest
    change of a rank, relative to (1 - d) / N, is below ``tolerance`` (the
    remaining error is then far below 0.1% of any rank).
    """
    links, vertices = _numbered_graph(coauthor_links(records))
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("vertex").alias("researcher"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n

    def step(turn: int, state: np.ndarray, links: Links) -> tuple[np.ndarray, bool]:
        share, before = state
        reach = 1.0
        for at in range(turn):
            reach = 1 / (1 - damping**2 * reach / (4 if at else 2))
        new = (base + damping * np.add.reduceat(links.near, links.starts)) / links.degree
        new = before + reach * (new - before)
        return np.stack((new, share)), bool((np.abs(new - share) * links.degree).max() > tolerance * base)

    # Authors hold the share of their rank that each neighbour gets.
    share = F.lit(1.0 / n) / F.col("degree")
    found = propagate(links, vertices.select("number", share.alias("share"), share.alias("before")), step, max_iterations)
    return found.join(vertices, "number").select(
        F.col("vertex").alias("researcher"), (F.col("share") * F.col("degree")).alias("rank")
    )


def k_core_numbers(records: DataFrame) -> DataFrame:
    """Core number of every linked author.

    Iterates the neighbourhood h-index starting from the degrees: a vertex's
    new value is the largest h such that at least h neighbours have a value of
    at least h. The values only fall and converge to the core numbers.
    """
    links, vertices = _numbered_graph(coauthor_links(records))
    found = propagate(links, vertices.select("number", F.col("degree").alias("core")), _h_index)
    return found.join(vertices, "number").select(F.col("vertex").alias("researcher"), F.col("core").cast("int").alias("core"))


def _h_index(_: int, state: np.ndarray, links: Links) -> tuple[np.ndarray, bool]:
    core = state[0].copy()
    falls = np.add.reduceat((links.near >= links.per_link(core)).astype(np.int64), links.starts) < core
    if falls.any():
        size = links.degree[falls]
        owner, near = np.repeat(np.arange(len(size)), size), links.near[links.per_link(falls)]
        near = near[np.lexsort((-near, owner))]
        place = np.arange(1, len(near) + 1) - np.repeat(np.cumsum(size) - size, size)
        core[falls] = np.bincount(owner[near >= place], minlength=len(size))
    return core[None], bool(falls.any())


def collaboration_communities(records: DataFrame, max_rounds: int = 300) -> DataFrame:
    """Communities by label propagation on the weighted co-author graph.

    Every linked author starts in its own community and repeatedly adopts the
    label carried by the largest total link weight (shared papers) among its
    neighbours, ties to the smaller label, keeping its label when that is among
    the best. A hash picks anew in each round the half of the authors that may
    move, so that neighbours don't swap their labels forever. Ends when no author
    would move, and raises ``RuntimeError`` if that takes over ``max_rounds`` rounds.
    """
    links, vertices = _numbered_graph(
        coauthor_pair_counts(records).select(
            F.col("author_a").alias("src"), F.col("author_b").alias("dst"), F.col("n_papers").alias("weight")
        )
    )
    # One bit per round says who stays; a number holds those of 60 rounds.
    stays = [
        F.expr(f"aggregate(sequence(0, 59), 0L, (bits, i) -> bits | shiftleft(abs(xxhash64(vertex, {at} + i) % 2), i))").alias(f"stays_{at}")
        for at in range(0, max_rounds, 60)
    ]
    found = propagate(links, vertices.select("number", F.col("number").alias("label"), *stays), _popular_label, max_rounds)
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    named = sizes.join(vertices.select(F.col("number").alias("label"), F.col("vertex").alias("community")), "label")
    return found.select("number", "label").join(vertices, "number").join(named, "label").select(
        F.col("vertex").alias("researcher"), "community", "community_size"
    )


def _popular_label(turn: int, state: np.ndarray, links: Links) -> tuple[np.ndarray, bool]:
    own, stays = state[0], state[1 + turn // 60] >> (turn % 60) & 1
    owner = links.per_link(np.arange(len(own)))
    order = np.lexsort((links.near, owner))
    label = links.near[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(label, prepend=-1))
    votes, label, owner = np.add.reduceat(links.weight[order], first), label[first], owner[first]
    most = np.maximum.reduceat(votes, np.searchsorted(owner, np.arange(len(own))))
    best = votes == most[owner]
    owner, label = owner[best], label[best]
    wanted = label[np.searchsorted(owner, np.arange(len(own)))]
    content = owner[label == own[owner]]
    wanted[content] = own[content]
    return np.vstack((np.where(stays == 0, wanted, own), state[1:])), bool((wanted != own).any())


# DuckDB SQL over a view named ``publication_lines``, stating the graph
# queries independently (links from an entry-level self join); the test suite
# compares the operators above with it.
_GRAPH = f"""WITH entries AS ({_ENTRIES_SQL}),
members AS (
  SELECT DISTINCT line_id, position, paper_id, unnest(authors) AS author FROM entries WHERE authors IS NOT NULL
),
links AS (
  SELECT DISTINCT a.author AS src, b.author AS dst FROM members a
  JOIN members b ON a.line_id = b.line_id AND a.position = b.position AND a.author < b.author
),
adj AS (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links),
deg AS (SELECT src AS vertex, count(*) AS degree FROM adj GROUP BY src),
paper_authors AS (SELECT DISTINCT paper_id, author FROM members)"""

RESEARCHER_DEGREES_SQL = f"""{_GRAPH}
SELECT r.researcher, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, CAST(coalesce(p.n, 0) AS BIGINT) AS n_papers
FROM (SELECT DISTINCT author AS researcher FROM members) r
LEFT JOIN deg d ON d.vertex = r.researcher
LEFT JOIN (SELECT author, count(*) AS n FROM paper_authors GROUP BY author) p ON p.author = r.researcher
"""

PAPER_SIZE_HISTOGRAM_SQL = f"""{_GRAPH},
sizes AS (
  SELECT p.paper_id, CAST(count(pa.author) AS INTEGER) AS n_authors
  FROM (SELECT DISTINCT paper_id FROM entries) p LEFT JOIN paper_authors pa USING (paper_id)
  GROUP BY p.paper_id
)
SELECT n_authors, CAST(count(*) AS BIGINT) AS n_papers FROM sizes GROUP BY n_authors
"""

COAUTHOR_PAIR_COUNTS_SQL = f"""{_GRAPH}
SELECT a.author AS author_a, b.author AS author_b, CAST(count(*) AS BIGINT) AS n_papers
FROM paper_authors a JOIN paper_authors b ON a.paper_id = b.paper_id AND a.author < b.author
GROUP BY a.author, b.author
"""

_TWO_HOP = """
two_hop AS (
  SELECT a.src, b.dst, count(*) AS n_common FROM adj a JOIN adj b ON a.dst = b.src
  WHERE a.src <> b.dst GROUP BY a.src, b.dst
),
unlinked AS (
  SELECT t.* FROM two_hop t WHERE NOT EXISTS (SELECT 1 FROM adj x WHERE x.src = t.src AND x.dst = t.dst)
)"""

TWO_HOP_REACH_SQL = f"""{_GRAPH},{_TWO_HOP}
SELECT d.vertex AS researcher, CAST(d.degree AS BIGINT) AS n_direct, CAST(coalesce(u.n, 0) AS BIGINT) AS n_two_hop
FROM deg d LEFT JOIN (SELECT src, count(*) AS n FROM unlinked GROUP BY src) u ON u.src = d.vertex
"""

RECOMMEND_COLLABORATORS_ALL_SQL = f"""{_GRAPH},{_TWO_HOP},
ranked AS (
  SELECT src, dst, n_common, row_number() OVER (PARTITION BY src ORDER BY n_common DESC, dst) AS rank FROM unlinked
)
SELECT src AS researcher, CAST(rank AS INTEGER) AS rank, dst AS candidate, CAST(n_common AS BIGINT) AS n_common
FROM ranked WHERE rank <= 5
"""

JACCARD_SIMILAR_RESEARCHERS_SQL = f"""{_GRAPH},{_TWO_HOP}
SELECT t.src AS researcher_a, t.dst AS researcher_b, CAST(t.n_common AS BIGINT) AS n_common,
       t.n_common / (da.degree + db.degree - t.n_common) AS jaccard
FROM two_hop t JOIN deg da ON da.vertex = t.src JOIN deg db ON db.vertex = t.dst
WHERE t.src < t.dst AND t.n_common / (da.degree + db.degree - t.n_common) >= 0.5
"""

ADAMIC_ADAR_RECOMMENDATIONS_SQL = f"""{_GRAPH},
scores AS (
  SELECT b.dst AS candidate, count(*) AS n_common, sum(1.0 / ln(d.degree)) AS score
  FROM adj a JOIN adj b ON a.dst = b.src JOIN deg d ON d.vertex = a.dst
  WHERE a.src = '8' AND b.dst <> '8'
    AND NOT EXISTS (SELECT 1 FROM adj x WHERE x.src = '8' AND x.dst = b.dst)
  GROUP BY b.dst
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, candidate) AS INTEGER) AS rank, candidate,
       CAST(n_common AS BIGINT) AS n_common, score
FROM scores ORDER BY rank LIMIT 10
"""

TRIANGLE_COUNTS_SQL = f"""{_GRAPH},
tri AS (
  SELECT a.src AS v, count(*) AS n FROM adj a JOIN adj b ON a.dst = b.src JOIN adj c ON b.dst = c.src AND c.dst = a.src
  WHERE a.dst < b.dst GROUP BY a.src
)
SELECT d.vertex AS researcher, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(t.n, 0) AS BIGINT) AS triangles,
       CASE WHEN d.degree >= 2 THEN coalesce(t.n, 0) / (d.degree * (d.degree - 1) / 2) END AS clustering
FROM deg d LEFT JOIN tri t ON t.v = d.vertex
"""

COLLABORATION_COMPONENTS_SQL = f"""{_GRAPH},
parsed AS ({_PARSED_SQL}),
vertices AS (
  SELECT researcher AS v FROM parsed WHERE reason IS NULL
  UNION
  SELECT DISTINCT author FROM members
),
closure AS (
  WITH RECURSIVE r(v, l) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT a.dst, r.l FROM r JOIN adj a ON a.src = r.v
  )
  SELECT v, min(l) AS component FROM r GROUP BY v
)
SELECT v AS researcher, component, CAST(count(*) OVER (PARTITION BY component) AS BIGINT) AS component_size
FROM closure
"""

COLLABORATION_DISTANCE_SQL = f"""{_GRAPH},
bfs AS (
  WITH RECURSIVE b(v, hops) AS (
    SELECT DISTINCT author, 0 FROM members WHERE author = '8'
    UNION
    SELECT a.dst, b.hops + 1 FROM b JOIN adj a ON a.src = b.v WHERE b.hops < 64
  )
  SELECT v, min(hops) AS hops FROM b GROUP BY v
)
SELECT v AS researcher, CAST(hops AS INTEGER) AS hops FROM bfs
"""
