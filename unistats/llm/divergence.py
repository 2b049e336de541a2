"""How far the sources of each language differ in the words they use, in exact numbers.

Every source gives each kept term of its language a share, out of
``SHARE_UNITS``. Two sources differ by the sum over all terms of
``(p - q)^2 / q``. Most terms are missing from most sources, so that sum starts
from what it would be if neither source used any term. It is then corrected for
the terms that one of them uses, by a table of each source's different counts,
and for those that both use.

The last correction comes from a frequent-pattern tree. Each term is a row of its
nonzero counts, in a fixed order of sources with the most common first. Equal
rows are merged with their multiplicity, and sorted rows with an equal beginning
share the nodes of that path. Each node is set against each node above it once,
for all the terms below it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unistats.llm.word_counts import whole_quotient, word_counts
from unistats.session import work_dir

SHARE_UNITS = 1_000_000_000
_EXACT = "decimal(38,0)"
#: Letters of ASCII in lower case and all bytes of other characters; the rest parts terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def text_terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_TERM_BYTES).split()


def _share(count: Column, size: Column, terms: Column) -> Column:
    """A term's share of a source with ``size`` uses of ``terms`` kept terms; one use more is given to each term.

    The units are multiplied in as two factors, so that counts up to 10^14 stay within 64 bits.
    """
    first, second = SHARE_UNITS // 32_000, 32_000
    part, whole = (count + 1) * F.lit(first), size + terms
    return whole_quotient(part, whole) * second + whole_quotient(part % whole * second, whole) + 1


def _distance(p: Column, q: Column) -> Column:
    return whole_quotient((p - q) * (p - q), q)


def term_rows(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """(lang, term, total, uses: array of (source, n)) for every term in at least ``min_docs`` documents of its language."""
    found = word_counts(docs.select("lang", "source", "text"), text_terms)
    # One shuffle by term serves both groupings.
    per_source = found.repartition("lang", "word").groupBy("lang", "word", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (
        per_source.groupBy("lang", "word")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("uses"))
        .where(F.col("docs") >= min_docs)
        .select("lang", F.col("word").cast("string").alias("term"), "total", "uses")
    )


def _sources(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """(lang, source, place, size, lang_size, terms, zero): every source of each language, those with most terms first."""
    sizes = rows.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(F.sum("use.n").alias("size"), F.count(F.lit(1)).alias("own"))
    kept = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_size"))
    found = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("own"), "source"))
    # Without any kept term there is nothing to share out.
    zero = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("size"), F.col("terms"))).otherwise(1)
    return found.select("lang", "source", place.alias("place"), "size", "lang_size", "terms", zero.alias("zero"))


def _np_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def path_corrections(place: np.ndarray, share: np.ndarray, zero: np.ndarray, terms: np.ndarray) -> dict[tuple[int, int], int]:
    """What terms used by two sources add to the distance of one from the other, by their places.

    ``place``, ``share`` and ``zero`` hold one sorted path per row, filled up with place -1;
    ``terms`` is each path's multiplicity.
    """
    begins = np.ones(place.shape, bool)
    begins[1:] = np.logical_or.accumulate((place[1:] != place[:-1]) | (share[1:] != share[:-1]), axis=1)
    found: dict[tuple[int, int], int] = defaultdict(int)
    n = int(place.max(initial=0)) + 1
    for depth in range(1, place.shape[1]):
        first = np.flatnonzero(begins[:, depth])
        below = np.add.reduceat(terms, first)
        is_node = place[first, depth] >= 0
        rows, below = first[is_node], below[is_node]
        s, p, p0 = place[rows, depth], share[rows, depth], zero[rows, depth]
        for above in range(depth):
            t, q, q0 = place[rows, above], share[rows, above], zero[rows, above]
            for key, a, a0, b, b0 in ((s * n + t, p, p0, q, q0), (t * n + s, q, q0, p, p0)):
                value = _np_distance(a, b) - _np_distance(a, b0) - _np_distance(a0, b) + _np_distance(a0, b0)
                # Two halves of 31 bits and more keep the sums of up to 2^32 terms within 64 bits.
                keys, at = np.unique(key, return_inverse=True)
                high, low = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
                np.add.at(high, at, (value >> 31) * below)
                np.add.at(low, at, (value & 0x7FFFFFFF) * below)
                for k, h, rest in zip(keys.tolist(), high.tolist(), low.tolist(), strict=True):
                    found[divmod(k, n)] += (h << 31) + rest
    return found


def _tree_corrections(paths: DataFrame) -> DataFrame:
    """(lang, place, other, value) from sorted ``paths`` (lang, path, terms)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, int] = defaultdict(int)
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            path, terms = batch.column("path"), batch.column("terms").to_numpy()
            widths = np.diff(path.offsets.to_numpy())
            filled = np.arange(widths.max(initial=0)) < widths[:, None]
            parts = []
            for values, blank in zip(path.flatten().flatten(), (-1, 1, 1), strict=True):
                matrix = np.full(filled.shape, blank, np.int64)
                matrix[filled] = values.to_numpy()
                parts.append(matrix)
            cuts = [0, *(np.flatnonzero(langs[1:] != langs[:-1]) + 1).tolist(), len(langs)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a < b:
                    for pair, value in path_corrections(*(m[a:b] for m in parts), terms[a:b]).items():
                        found[langs[a], *pair] += value
        if found:
            lang, place, other = zip(*found, strict=True)
            value = pa.array([Decimal(v) for v in found.values()], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(place, pa.int32()), pa.array(other, pa.int32()), value],
                names=["lang", "place", "other", "value"],
            )

    return paths.mapInArrow(run, f"lang string, place int, other int, value {_EXACT}")


def source_divergence(docs: DataFrame, top_terms: int = 200, min_docs: int = 3) -> DataFrame:
    """What sets each source apart: its distance from the others of its language, and its most telling terms.

    ``docs`` has (text, lang, source); nulls count as empty strings. Returns (lang, source,
    part, item, value, rank). Part ``pair`` has every other source of the language as
    item, part ``term`` the ``top_terms`` terms that the source uses more than
    its language does. Ranks go by value, then item. Repeated documents
    count each time. A source without kept terms still has its pairs.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "source_divergence")
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))

    def saved(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = saved(term_rows(docs, min_docs), "terms")
    sources = saved(_sources(docs, rows), "sources")

    by_lang = sources.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("place", "size", "zero")))).alias("known"),
        F.first("terms").alias("terms"), F.first("lang_size").alias("lang_size"),
    )
    known = rows.join(by_lang, "lang")

    def found(use: Column) -> Column:
        return F.struct(F.col("known")[use["source"]].alias("own"), use["n"].alias("n"))

    def placed(use: Column) -> Column:
        own = use["own"]
        return F.struct(own["place"].cast("long").alias("place"), _share(use["n"], own["size"], F.col("terms")).alias("share"), own["zero"].cast("long").alias("zero"))

    path = F.sort_array(F.transform(F.transform("uses", found), placed))
    paths = saved(known.select("lang", path.alias("path")).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms")), "paths")
    both = _tree_corrections(paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path"))

    other = sources.select("lang", *(F.col(c).alias(f"other_{c}") for c in ("source", "place", "zero")))
    pairs = sources.join(other, "lang").where("place <> other_place")
    neither = pairs.select("lang", "place", F.col("other_place").alias("other"), (_distance(F.col("zero"), F.col("other_zero")).cast(_EXACT) * F.col("terms")).cast(_EXACT).alias("value"))

    used = (
        paths.select("lang", "terms", F.explode("path").alias("use"))
        .groupBy("lang", "use.place", "use.share", "use.zero").agg(F.sum("terms").alias("terms"))
        .join(other, "lang").where("place <> other_place")
    )

    def change(place: str, to: str, new: Column, old: Column) -> Column:
        return F.struct(F.col(place).cast("int").alias("place"), F.col(to).cast("int").alias("other"), (new - old).alias("change"))

    own, zero, far = F.col("share"), F.col("zero"), F.col("other_zero")
    one = used.select(
        "lang", "terms",
        F.explode(F.array(
            change("place", "other_place", _distance(own, far), _distance(zero, far)),
            change("other_place", "place", _distance(far, own), _distance(far, zero)),
        )).alias("to"),
    ).select("lang", "to.place", "to.other", (F.col("to.change").cast("decimal(20,0)") * F.col("terms").cast("decimal(17,0)")).cast(_EXACT).alias("value"))

    distances = neither.unionByName(one).unionByName(both).groupBy("lang", "place", "other").agg(F.sum("value").cast("long").alias("value"))
    named = distances.join(pairs.select("lang", "place", F.col("other_place").alias("other"), "source", F.col("other_source").alias("item")), ["lang", "place", "other"])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    apart = named.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    usual = _share(F.col("total"), F.col("lang_size"), F.col("terms"))
    telling = (
        known.select("lang", "term", usual.alias("usual"), "terms", "known", F.explode("uses").alias("use"))
        .select("lang", F.col("use.source").alias("source"), F.col("term").alias("item"), "usual", placed(found(F.col("use")))["share"].alias("own"))
        .where("own > usual")
        .select("lang", "source", F.lit("term").alias("part"), "item", _distance(F.col("own"), F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_terms)
    )
    return apart.select(*columns).unionByName(telling.select(*columns))
