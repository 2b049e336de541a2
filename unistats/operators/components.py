"""Connected components of any graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unistats.session import ensure_checkpoint_dir


def component_labels(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(vertex, label) for every vertex of ``links`` (src, dst); label is the smallest vertex reachable.

    Each round first hangs a vertex's larger neighbours, then its smaller ones,
    on the smallest vertex in sight. Links never leave their component, and the
    graph shrinks to one star per component in a number of rounds that grows
    with the logarithm of its size. Links to a null or to itself are ignored.
    Raises ``RuntimeError`` when ``max_rounds`` rounds do not finish the work.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst")
        .distinct()
        .checkpoint()
    )
    before = None
    for _ in range(max_rounds):
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if state == before:
            stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("label"))
            return stars.unionByName(stars.select(F.col("label").alias("vertex"), "label").distinct())
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of the vertex and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    larger = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return larger.join(least, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    near = edges.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
