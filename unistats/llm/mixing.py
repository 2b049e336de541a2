"""Mixing document sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size wants 1.4 copies of each document:
one whole copy, and a further one with probability 0.4. Rounding these
probabilities one by one would leave each source's words to chance. Here two
documents at a time trade probability, word for word, until one of them has 0
or 1; the other goes on to the next. Each document keeps its own chance, and a
source misses its target by less than the words of one document.

The trades run as a reduction tree: small blocks of documents settle side by
side, and the one document that each leaves open moves to the next level.
Everything is DataFrame code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unistats.llm.rows import numbered
from unistats.session import ensure_checkpoint_dir

#: Documents that settle together in one task's hands, on average.
BLOCK = 64
SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3) -> DataFrame:
    """(source, source_size, target, n) per source of ``sizes`` (source, size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size. None gets more than ``most_copies`` times its own size; what
    that leaves over is shared among the others by weight. With sources sorted
    by the level at which they fill up, that common level is the largest of the
    levels that result from filling each leading part of the list.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("full_at", "source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    full = F.col("source_size") * most_copies
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sources.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_size",
            F.least(F.col("weight") * F.col("level"), full.cast("double")).alias("target"), "n",
        )
    )


def _trade(state: Column, other: Column, seed: int) -> Column:
    """Let the open document of ``state`` trade words with ``other`` until one of the two is settled."""
    one = state["open"]
    draw = F.pmod(F.xxhash64(one["tie"], other["tie"], F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    up = F.least(one["size"] * (1 - one["chance"]), other["size"] * other["chance"])
    down = F.least(one["size"] * one["chance"], other["size"] * (1 - other["chance"]))
    moved = F.when(draw * (up + down) < down, up).otherwise(-down)

    def settle(words: Column) -> Column:
        first = one.withField("chance", _snap(one["chance"] + words / one["size"]))
        second = other.withField("chance", _snap(other["chance"] - words / other["size"]))
        return F.struct(first.alias("first"), second.alias("second"))

    def keep(pair: Column) -> Column:
        done = pair["first"]["chance"].isin(0.0, 1.0)
        return F.struct(
            F.when(done, pair["second"]).otherwise(pair["first"]).alias("open"),
            F.concat(state["closed"], F.array(F.when(done, pair["first"]).otherwise(pair["second"]))).alias("closed"),
        )

    # A one-element array gives the traded pair a name, so that it is worked out once.
    pairs = F.transform(F.array(moved), settle)
    return F.transform(pairs, keep)[0]


def _snap(chance: Column) -> Column:
    return F.when(chance < SETTLED, 0.0).when(chance > 1 - SETTLED, 1.0).otherwise(chance)


def _settle_blocks(rows: DataFrame, seed: int) -> DataFrame:
    """Trade within each (source, block); at most one row of a block stays open."""
    unit = F.struct("tie", "row_no", "doc_id", "size", "copies", "chance")
    shared = ["source", "source_size", "target", "block"]
    blocks = rows.groupBy(*shared).agg(F.array_sort(F.collect_list(unit)).alias("units"))
    start = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("closed"))
    ends = F.aggregate(F.expr("slice(units, 2, size(units))"), start, lambda state, other: _trade(state, other, seed))
    settled = blocks.select(*shared, ends.alias("end")).select(
        *shared, F.explode(F.concat("end.closed", F.array("end.open"))).alias("unit")
    )
    return settled.select(*shared, "unit.*")


def mix(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_copies: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each row of ``sizes`` (row_no, doc_id, source, size, tie).

    Returns (row_no, doc_id, source, size, source_size, target, copies), one row
    per given row. ``tie`` is a number drawn from a row's content, on which all
    random choices rest, so reruns agree. Rows of size 0 add no words and are
    taken once. ``sizes`` must be saved or checkpointed: it is read several times.
    """
    ensure_checkpoint_dir(sizes.sparkSession)
    targets = source_targets(sizes, weights, most_copies).checkpoint()
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rows = (
        sizes.alias("r")
        .join(targets.alias("t"), F.expr("r.source <=> t.source"))
        .select("row_no", "doc_id", "r.source", "size", "tie", "source_size", "target", "n", wanted.alias("wanted"))
        .withColumn("copies", F.floor(F.col("wanted") + SETTLED))
        .withColumn("chance", _snap(F.greatest(F.col("wanted") - F.col("copies"), F.lit(0.0))))
        .withColumn("block", F.pmod(F.xxhash64("tie", F.lit(seed)), F.ceil(F.col("n") / BLOCK)))
    )
    columns = ["row_no", "doc_id", "source", "size", "source_size", "target", "copies", "chance", "tie", "block"]
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1) & (F.col("size") > 0)
    blocks = (targets.agg(F.max("n")).first()[0] or 0) / BLOCK
    parts = [rows.where(~is_open).withColumn("chance", F.lit(0.0)).select(columns)]
    pending = rows.where(is_open).select(columns)
    while True:
        level = _settle_blocks(pending, seed).select(columns).checkpoint()
        if blocks <= 1:
            parts.append(level)
            break
        parts.append(level.where(~is_open))
        pending = level.where(is_open).withColumn("block", F.floor(F.col("block") / BLOCK))
        blocks /= BLOCK
    draw = F.pmod(F.xxhash64("tie", F.lit(seed + 1)), F.lit(1 << 40)) / float(1 << 40)
    return reduce(DataFrame.unionByName, parts).select(
        "row_no", "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") + F.when(F.col("chance") > draw, 1).otherwise(0)).cast("long").alias("copies"),
    )


def content_tie(text: Column) -> Column:
    """A number from a row's doc_id and text; rows without a doc_id differ by position too."""
    position = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return F.xxhash64("doc_id", text, position)


def document_shares(docs: DataFrame, **settings) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for every document; see :func:`mix`.

    ``taken`` is the number of words that the mix takes from the document, with
    repeats. A null text has size 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "source",
        word_count(F.col("text")).alias("size"), content_tie(F.col("text")).alias("tie"),
    ).checkpoint()
    return mix(sizes, **settings).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it, or left out."""
    rows = numbered(docs, size=word_count(F.col("text")), tie=content_tie(F.col("text")))
    shares = mix(rows.select("row_no", "row.doc_id", "row.source", "size", "tie"), **settings)
    taken = shares.where("copies > 0").select("row_no", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    return rows.select("row_no", "row").join(taken, "row_no").select("row.*")
