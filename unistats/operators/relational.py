"""Generic relational building blocks used by several queries.

Ranking over an aggregated frame never sorts the whole input: ``top_one``
becomes a ``TakeOrderedAndProject``, ``top_with_ties`` a semi join against a
one-row broadcast maximum, and ``top_k_per_group`` a window whose rank filter
Spark turns into a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_one(df: DataFrame, score: str, tiebreak: Sequence[str]) -> DataFrame:
    """The single row with the largest ``score``; ties go to the smallest ``tiebreak``."""
    return df.orderBy(F.col(score).desc(), *[F.col(c).asc() for c in tiebreak]).limit(1)


def top_with_ties(df: DataFrame, score: str) -> DataFrame:
    """Every row whose ``score`` equals the largest one (exact equality).

    The maximum is a one-row aggregate, so broadcasting it is always safe; the
    semi join then keeps the matching rows without a global sort or a
    single-partition window. An empty input gives no rows.
    """
    best = df.agg(F.max(score).alias(score)).where(F.col(score).isNotNull())
    return df.join(F.broadcast(best), on=score, how="left_semi").select(*df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_name``.

    ``order`` must be a total order inside a group, so the result is
    deterministic.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def rank_desc(df: DataFrame, score: str, rank_name: str = "rank") -> DataFrame:
    """Competition rank by descending ``score``: 1 + number of rows with a larger score.

    The rank is computed over the distinct scores only: a per-score count is
    aggregated, the running total of larger scores is taken over that (small)
    frame and joined back, so the rows themselves never meet in one partition.
    """
    per_score = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy(F.col(score).desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranks = per_score.select(
        score, (F.sum("_n").over(running) - F.col("_n") + 1).cast("int").alias(rank_name)
    )
    return df.join(ranks, on=score, how="inner")


def top_one_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in a total ``order``, numbered 1..k in ``rank``.

    ``limit`` after ``orderBy`` plans as ``TakeOrderedAndProject`` (each
    partition keeps its own best ``k``); numbering the k survivors is cheap.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def paired_members(rows: DataFrame, group: str, member: str, block: int = 1000) -> DataFrame:
    """(group, a, b) for every two different members of a group, in both orders.

    ``rows`` holds each (group, member) once. A large group is cut into blocks
    of about ``block`` members, and every two blocks meet under a key of their
    own, so one large group is spread over many tasks. Both joins are merged:
    members are often made by an explode, from before which Spark takes their
    size, so it would broadcast sides that fit no single machine.
    """
    blocks = F.ceil(F.col("_n") / block).cast("int")
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    placed = rows.join(sizes.hint("merge"), group).select(
        group, member, F.pmod(F.xxhash64(member), blocks).cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"),
    )
    left = placed.select(group, F.col("_own").alias("_i"), F.col("_other").alias("_j"), F.col(member).alias("a"))
    right = placed.select(group, F.col("_other").alias("_i"), F.col("_own").alias("_j"), F.col(member).alias("b"))
    return left.join(right.hint("merge"), [group, "_i", "_j"]).where(F.col("a") != F.col("b")).select(group, "a", "b")
