"""Exact top-k inner products with a bit-sliced index.

Vectors are kept in blocks. A block holds one bitmap per dimension and bit of
the upper bits of its components. For a query, these slices are added up with
bitmap arithmetic, as often as the query's own rounded components say, which
gives the slices of a rough score for 64 rows per machine word. The k best rows
by rough score are selected from the most significant slice downward. Rounding
shifts a score by a known amount at most, so every row that could still belong
to the best is then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unistats.session import ensure_checkpoint_dir

BLOCK_ROWS = 1 << 16
QUERY_BLOCK = 512
#: A block of vectors is copied once for about so many blocks of queries.
QUERY_BLOCKS_PER_COPY = 4
#: Bits of a component that the index and the rounded query keep.
INDEX_BITS, QUERY_BITS = 7, 6
BLOCKS = "block long, width int, vec_ids binary, parts binary"


def _blocks(vectors: DataFrame, rows_per_block: int) -> DataFrame:
    """Consecutive vectors of equal length packed into blocks of (ids, integer components)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(width: int) -> pa.RecordBatch:
            ids, parts = zip(*held.pop(width), strict=True)
            row = {"block": [0], "width": [width], "vec_ids": [np.concatenate(ids).tobytes()], "parts": [np.concatenate(parts).tobytes()]}
            return pa.RecordBatch.from_pydict(row, schema=pa.schema([("block", pa.int64()), ("width", pa.int32()), ("vec_ids", pa.binary()), ("parts", pa.binary())]))

        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(1)
            widths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                rows = np.flatnonzero(widths == width)
                parts = flat[starts[rows][:, None] + np.arange(width)]
                for at in range(0, len(rows), rows_per_block):
                    own = slice(at, at + rows_per_block)
                    held.setdefault(width, []).append((ids[rows[own]], parts[own]))
                    if sum(len(i) for i, _ in held[width]) >= rows_per_block:
                        yield packed(width)
        yield from [packed(width) for width in list(held)]

    return vectors.mapInArrow(run, BLOCKS).withColumn("block", F.monotonically_increasing_id())


class BitSlices:
    """The bit-sliced index of one block."""

    def __init__(self, vec_ids: np.ndarray, parts: np.ndarray):
        self.vec_ids, self.parts, self.n = vec_ids, parts, len(vec_ids)
        self.low = parts.min(axis=0)
        spread = int((parts.max(axis=0) - self.low).max(initial=0))
        self.dropped = max(0, spread.bit_length() - INDEX_BITS)
        kept = ((parts - self.low) >> self.dropped).astype(np.uint8)
        self.empty = np.zeros(-(-self.n // 64), np.uint64)
        self.slices = [[self._bitmap(column >> bit & 1) for bit in range(INDEX_BITS)] for column in kept.T]
        self.rows = self._bitmap(np.ones(self.n, np.uint8))
        self.reach = (parts - self.low).max(axis=0)

    def _bitmap(self, bits: np.ndarray) -> np.ndarray:
        held = np.zeros(len(self.empty) * 8, np.uint8)
        packed = np.packbits(bits, bitorder="little")
        held[: len(packed)] = packed
        return held.view(np.uint64)

    def _members(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[: self.n])

    def _rough(self, rounded: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum over dimensions of |weight| times the kept bits, turned around for negative weights."""
        total: list[np.ndarray] = []
        for weight, slices in zip(rounded.tolist(), self.slices, strict=True):
            own = [s ^ self.rows for s in slices] if weight < 0 else slices
            weight = abs(weight)
            for shift in range(weight.bit_length()):
                if weight >> shift & 1:
                    _add(total, own, shift, self.empty)
        return total

    def best(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(vec_ids, scores) of the k best rows but those named ``own_id``, ties to smaller vec_id."""
        spare = max(0, int(np.abs(query).max(initial=0)).bit_length() - QUERY_BITS)
        rounded = np.sign(query) * (np.abs(query) >> spare)
        total = self._rough(rounded)
        own = self.vec_ids == own_id
        left = self.rows & ~self._bitmap(own.astype(np.uint8)) if own.any() else self.rows
        # Dropped bits of the components, then of the query, both in units of the rough score.
        unit = 1 << (self.dropped + spare)
        error = int(np.abs(rounded).sum()) * ((1 << self.dropped) - 1) << spare
        error += int(((np.abs(query) - (np.abs(rounded) << spare)) * self.reach).sum())
        rows = self._members(_at_least(total, left, kth_value(total, left, k) - -(-error // unit) - 1))
        scores = self.parts[rows] @ query
        order = np.lexsort((self.vec_ids[rows], -scores))[:k]
        return self.vec_ids[rows[order]], scores[order]


def _add(total: list[np.ndarray], slices: list[np.ndarray], shift: int, empty: np.ndarray) -> None:
    """Add a sliced number, shifted to the left, to the sliced numbers in ``total``."""
    carry = None
    at = shift
    while at < shift + len(slices) or carry is not None and carry.any():
        while len(total) <= at:
            total.append(empty)
        one = total[at]
        other = slices[at - shift] if at < shift + len(slices) else None
        if other is None or carry is None:
            other = carry if other is None else other
            total[at], carry = one ^ other, one & other
        else:
            half = one ^ other
            total[at], carry = half ^ carry, one & other | half & carry
        at += 1


def kth_value(total: list[np.ndarray], rows: np.ndarray, k: int) -> int:
    """The k-th largest sliced number among ``rows``; 0 if there are fewer."""
    value, ahead = 0, 0
    for at in range(len(total) - 1, -1, -1):
        high = rows & total[at]
        n = int(np.bitwise_count(high).sum())
        if ahead + n >= k:
            rows, value = high, value | 1 << at
        else:
            rows, ahead = rows & ~total[at], ahead + n
    return value if ahead + int(np.bitwise_count(rows).sum()) >= k else 0


def _at_least(total: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
    """The bitmap of ``rows`` whose sliced number is ``least`` or more."""
    if least <= 0:
        return rows
    over, equal = np.zeros_like(rows), rows
    for at in range(max(len(total), least.bit_length()) - 1, -1, -1):
        bits = total[at] if at < len(total) else np.zeros_like(rows)
        if least >> at & 1:
            equal = equal & bits
        else:
            over, equal = over | equal & bits, equal & ~bits
    return over | equal


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, parts) with floor(scale * x) of each component x; vectors with null or non-finite parts go."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("parts")
    )


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both are (vec_id, parts: array<long>). Returns (query_id, rank, vec_id,
    score), ties to the smaller vec_id. A query meets vectors of its own length
    and another vec_id; one without any has no row. A repeated query has its k
    rows each time, and a repeated vector counts each time. Products must fit 64 bits.
    Every block of queries meets every block of vectors, a few at a time under a key
    of their own, so pairs spread over all tasks; each returns k rows per query at most.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    indexed = _blocks(vectors, BLOCK_ROWS).checkpoint()
    asked = _blocks(queries, QUERY_BLOCK).checkpoint()
    asked = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns))
    copies = max(1, -(-asked.count() // QUERY_BLOCKS_PER_COPY))
    # Blocks of equal width are paired by their numbers alone; they are moved only to where their pair belongs.
    grid = asked.select("q_block", F.col("q_width").alias("width")).join(indexed.select("block", "width"), "width").drop("width")
    placed = grid.join(asked, "q_block").withColumn("copy", F.pmod(F.xxhash64("q_block"), F.lit(copies)).cast("int"))
    copied = indexed.drop("width").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    met = placed.join(copied, ["block", "copy"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, slices = None, None
        for batch in batches:
            for row in (r for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
                if row["block"] != last:
                    ids = np.frombuffer(row["vec_ids"], np.int64)
                    slices = BitSlices(ids, np.frombuffer(row["parts"], np.int64).reshape(len(ids), -1))
                    last = row["block"]
                asked_ids = np.frombuffer(row["q_vec_ids"], np.int64)
                asked_parts = np.frombuffer(row["q_parts"], np.int64).reshape(len(asked_ids), -1)
                found = [slices.best(q, i, k) for i, q in zip(asked_ids.tolist(), asked_parts, strict=True)]
                sizes = [len(ids) for ids, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(asked_ids, sizes)),
                        pa.array(np.full(sum(sizes), row["q_block"], np.int64)),
                        pa.array(np.repeat(np.arange(len(found)), sizes)),
                        pa.array(np.concatenate([ids for ids, _ in found])),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    names=["query_id", "q_block", "place", "vec_id", "score"],
                )

    best = met.mapInArrow(run, "query_id long, q_block long, place long, vec_id long, score long")
    order = Window.partitionBy("q_block", "place").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
