"""Frequent item sets, counted on bitmaps.

Baskets are cut into blocks. A block has one bitmap per frequent item, with a
bit for each of its baskets, so the baskets that hold a whole set are the bits
that all bitmaps of its items share. Sets grow by one item per round, from
frequent sets only. The work of a round is the number of sets tried times the
number of blocks, whatever the length of the baskets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unistats.session import ensure_checkpoint_dir

#: Baskets in one block, a multiple of 64.
BLOCK_BASKETS = 65_536
#: Sets that a task gets together with a block.
_CHUNK_SETS = 4_096


def frequent_sets(baskets: DataFrame, items: str, min_count: int) -> DataFrame:
    """(items, freq) of every non-empty set of items that at least ``min_count`` baskets hold.

    ``items`` names an array column of distinct texts. Each round sends the sets
    to try to all tasks; their number depends on ``min_count`` relative to the
    number of baskets, not on the number of baskets.
    """
    ensure_checkpoint_dir(baskets.sparkSession)
    singles = baskets.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    # At most the mean basket size times baskets / min_count items are this frequent.
    frequent = sorted(singles.where(F.col("freq") >= min_count).collect(), key=lambda row: row.item)
    names = [row.item for row in frequent]
    spark = baskets.sparkSession
    found = spark.createDataFrame([([i], row.freq) for i, row in enumerate(frequent)], "numbers array<int>, freq bigint")
    blocks = baskets.select(items).mapInArrow(_packer(names), "bits binary").checkpoint()
    levels = [found]
    for size in range(2, len(names) + 1):
        found = _count(blocks, _longer(found, size), len(names)).where(F.col("freq") >= min_count).checkpoint()
        if found.isEmpty():
            break
        levels.append(found)
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    texts = F.array(*map(F.lit, names)) if names else F.array().cast("array<string>")
    return every.select(F.transform("numbers", lambda i: F.get(texts, i)).alias("items"), "freq")


def _longer(found: DataFrame, size: int) -> DataFrame:
    """Sets of ``size`` ascending numbers of which two parts with one number less are in ``found``."""
    head, last = F.slice("numbers", 1, size - 2), F.element_at("numbers", -1)
    a = found.select(head.alias("head"), last.alias("a"))
    b = found.select(head.alias("head"), last.alias("b"))
    return a.join(b, "head").where("a < b").select(F.concat("head", F.array("a", "b")).alias("numbers"))


def _count(blocks: DataFrame, tried: DataFrame, n_items: int) -> DataFrame:
    """(numbers, freq): how many baskets of all blocks hold each set."""
    chunk = F.floor(F.monotonically_increasing_id() / _CHUNK_SETS)
    chunks = tried.select("numbers", chunk.alias("chunk")).groupBy("chunk").agg(F.collect_list("numbers").alias("sets"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bits, sets in zip(batch["bits"], batch["sets"], strict=True):
                bitmaps = np.frombuffer(bits.as_buffer(), np.uint64).reshape(n_items, -1)
                numbers = sets.values.flatten().to_numpy().reshape(len(sets), -1)
                freq = np.array([np.bitwise_count(np.bitwise_and.reduce(bitmaps[row])).sum(dtype=np.int64) for row in numbers])
                yield pa.RecordBatch.from_arrays([sets.values, pa.array(freq)], ["numbers", "freq"])

    pairs = blocks.crossJoin(F.broadcast(chunks.select("sets")))
    return pairs.mapInArrow(count, "numbers array<int>, freq bigint").groupBy("numbers").agg(F.sum("freq").alias("freq"))


def _packer(names: list[str]):
    """A function that turns baskets into blocks: for each name the bits of the baskets that hold it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = np.zeros((len(names), BLOCK_BASKETS), bool), 0

        def block() -> pa.RecordBatch:
            used = -(-at // 64) * 64
            return pa.RecordBatch.from_arrays([pa.array([np.packbits(held[:, :used], axis=1).tobytes()], pa.binary())], ["bits"])

        for batch in batches:
            column, start = batch.column(0), 0
            while start < len(column):
                part = column.slice(start, BLOCK_BASKETS - at)
                numbers = pc.index_in(part.flatten(), pa.array(names, part.type.value_type))
                rows = pc.list_parent_indices(part).filter(numbers.is_valid())
                held[numbers.drop_null().to_numpy(), rows.to_numpy() + at] = True
                at, start = at + len(part), start + len(part)
                if at == BLOCK_BASKETS:
                    yield block()
                    held[:], at = False, 0
        if at:
            yield block()

    return pack
