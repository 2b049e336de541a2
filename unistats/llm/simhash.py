"""Near-duplicate documents by SimHash, with candidates from pigeonring filtering.

A fingerprint has one bit per position that is set in over half of the 64-bit
hashes of a document's word shingles. Documents are linked when their
fingerprints differ in at most ``max_distance`` bits, and groups are the
connected components of those links.

Candidates: cut the 64 bits into ``max_distance + 1`` segments on a ring. If two
fingerprints differ in at most ``max_distance`` bits, then from some segment on
every chain of ``n`` consecutive segments differs in at most
``n * max_distance / segments`` bits. The first segment of such a chain is then
equal and the second differs in one bit at most, which an equality join can
find; longer chains and the full distance are tested in the join's condition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unistats.llm.rows import numbered
from unistats.operators.components import component_labels
from unistats.session import ensure_checkpoint_dir, work_dir

BITS = 64
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :] - 1
    hashed = xxhash.xxh64_intdigest
    hashes = np.array(
        [hashed(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist(), strict=True)],
        dtype=">u8",
    )
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, n, 50_000):
        set_bits += np.unpackbits(hashes[at : at + 50_000].view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > n).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The SimHash of a text column; a null text counts as empty."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return hashed(text)


def _segment(fingerprint: Column, at: int, cuts: list[int]) -> Column:
    """Segment ``at`` of the ring; ``cuts`` are bit positions from the lowest bit."""
    at %= len(cuts) - 1
    mask = (1 << (cuts[at + 1] - cuts[at])) - 1
    return F.shiftrightunsigned(fingerprint, cuts[at]).bitwiseAND(F.lit(mask))


def near_pairs(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Distinct (src, dst) of different ``fingerprint`` values at most ``max_distance`` bits apart, src < dst.

    ``prints`` must hold every value once. Each value looks for partners under
    one key per segment, and is found under one key per segment and per bit of
    the next segment, so rows grow with the number of values.
    """
    n = max_distance + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    value = F.col("fingerprint")
    seeks, offers = [], []
    for i in range(n):
        first, second = _segment(value, i, cuts), _segment(value, i + 1, cuts)
        width = cuts[(i + 1) % n + 1] - cuts[(i + 1) % n]
        head = F.shiftleft(first, 32).bitwiseOR(F.lit(i << 56))
        seeks.append(head.bitwiseOR(second))
        flips = [0] + [1 << b for b in range(width)] if n > 1 else [0]
        offers += [head.bitwiseOR(second.bitwiseXOR(F.lit(f))) for f in flips]
    left = prints.select(value.alias("src"), F.explode(F.array(*seeks)).alias("key"))
    right = prints.select(value.alias("dst"), F.explode(F.array(*offers)).alias("key"))
    start = F.shiftrightunsigned("key", 56)
    apart = F.col("src").bitwiseXOR(F.col("dst"))
    differ = [F.bit_count(_segment(apart, i, cuts)) for i in range(n)]
    chains = F.lit(False)
    for i in range(n):
        within, total = start == i, differ[i]
        for length in range(2, n):
            total = total + differ[(i + length - 1) % n]
            within = within & (total <= length * max_distance // n)
        chains = chains | within
    near = (F.col("src") < F.col("dst")) & (F.bit_count(apart) <= max_distance) & chains
    # Spark takes a side's size from before the explode, and would send all of its keys to every executor.
    return left.join(right.hint("merge"), "key").where(near).select("src", "dst").distinct()


def fingerprint_groups(prints: DataFrame, first: Column, max_distance: int = 4) -> DataFrame:
    """(fingerprint, first): the smallest ``first`` of any row whose fingerprint is reachable from this one.

    Links join distinct fingerprints, so copies cost nothing.
    """
    values = prints.groupBy("fingerprint").agg(F.min(first).alias("own"))
    labels = component_labels(near_pairs(values.select("fingerprint"), max_distance))
    linked = labels.join(values, F.col("vertex") == F.col("fingerprint"))
    roots = linked.groupBy("label").agg(F.min("own").alias("shared"))
    grouped = linked.join(roots, "label").select("fingerprint", "shared")
    return values.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("shared", "own").alias("first")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): one row per document with the smallest doc_id of its group.

    Documents without words share fingerprint 0. A null doc_id is kept and names
    no group unless every member's is null. Repeated rows stay repeated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    # Saved groups are shuffled anew for the last join, so that Spark can split a fingerprint of very many copies.
    folder = work_dir(docs.sparkSession, "fingerprint_groups")
    fingerprint_groups(prints, F.col("doc_id"), max_distance).write.parquet(folder)
    groups = docs.sparkSession.read.parquet(folder)
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of ``docs`` per group of near-duplicates: the one with the smallest doc_id, nulls last."""
    rows = numbered(docs, fingerprint=fingerprint_column(F.col("text"), shingle_words))
    order = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row_no")
    kept = fingerprint_groups(rows, order, max_distance).select(F.col("first.row_no").alias("row_no")).distinct()
    return rows.join(kept, "row_no", "left_semi").select("row.*")
