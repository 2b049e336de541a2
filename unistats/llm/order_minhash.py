"""Document fingerprints that reflect edit distance: Order MinHash over word pairs.

Every pair of neighbouring words is a k-mer; its repeats are numbered, so that
they count as different. A hash deals the numbered k-mers to ``SKETCHES`` bins.
From each bin the two smallest are put in the order in which they stand in the
text, and hashed together. A bin with only one, as most are in a short text, takes
the smallest of the next bin in use for its second. Two texts agree in a bin if they share these
k-mers and have them in the same order. Everything is DataFrame code.

K-mers travel as 64-bit numbers: the upper bits hold the hash, the lower
``PLACE_BITS`` the place in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unistats.session import work_dir

SKETCH_BITS = 6
PLACE_BITS = 26
#: Rows whose successors are looked up in one task, on average.
CELL_ROWS = 4096
#: Rows are cut into so many equal parts at most, and each of these into as many again.
MOST_QUANTILES = 1024


def _upper(value: Column) -> Column:
    return F.shiftright(value, PLACE_BITS)


def _with_place(hashed: Column, place: Column) -> Column:
    return F.shiftleft(_upper(hashed), PLACE_BITS).bitwiseOR(place)


def _earlier_equals(sorted_kmers: Column, kmer: Column, at: Column) -> Column:
    """How many elements just before ``at`` hold the same k-mer; long runs by halving steps."""

    def same(back) -> Column:
        return F.coalesce(_upper(F.get(sorted_kmers, at - back)) == _upper(kmer), F.lit(False))

    steps = F.array(*(F.lit(1 << bit) for bit in range(PLACE_BITS - 1, -1, -1)))
    run = F.aggregate(steps, F.lit(0), lambda known, step: F.when(same(known + step), known + step).otherwise(known))
    return F.when(~same(1), 0).when(~same(2), 1).when(~same(3), 2).otherwise(run)


def with_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``: an array of one number per bin in use.

    Empty for an empty text. Each step is a column of its own, so that no step
    is worked out again inside a later one.
    """
    step = f"_{name}"
    words, kmers = F.col(step), F.col(step)

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - SKETCH_BITS)

    def numbered(kmer: Column, at: Column) -> Column:
        place = kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        return _with_place(F.xxhash64(_upper(kmer), _earlier_equals(kmers, kmer, at)), place)

    def tuple_hash(kmer: Column, at: Column) -> Column:
        other = F.coalesce(F.get(kmers, at + 1), F.get(kmers, F.lit(0)))
        place = F.lit((1 << PLACE_BITS) - 1)
        in_order = kmer.bitwiseAND(place) <= other.bitwiseAND(place)
        hashed = F.when(in_order, F.xxhash64(_upper(kmer), _upper(other))).otherwise(F.xxhash64(_upper(other), _upper(kmer)))
        first = ~F.coalesce(bin_of(F.get(kmers, at - 1)) == bin_of(kmer), F.lit(False))
        return F.when(first, F.shiftleft(bin_of(kmer), 26).bitwiseOR(F.shiftrightunsigned(hashed, 38)))

    return (
        rows.withColumn(step, F.filter(F.split(text, r"\s+"), lambda word: word != ""))
        .withColumn(step, F.transform(words, lambda w, at: _with_place(F.xxhash64(w, F.get(words, at + 1)), at)))
        .withColumn(step, F.sort_array(step))
        .withColumn(step, F.sort_array(F.transform(kmers, numbered)))
        .withColumn(step, F.filter(kmers, lambda k, at: (at < 2) | (bin_of(F.get(kmers, at - 2)) != bin_of(k))))
        .withColumn(name, F.filter(F.transform(kmers, tuple_hash), lambda x: x.isNotNull()))
        .drop(step)
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of equal entries of two fingerprints, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(one, other))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / union)


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")


def _part_of(value: Column, edges: Column) -> Column:
    """The last of the sorted ``edges`` that is not above ``value``, by number, found by halving steps."""
    steps = F.array(*(F.lit(1 << bit) for bit in range(MOST_QUANTILES.bit_length() - 1, -1, -1)))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(edges, at + step) <= value, at + step).otherwise(at))


def _with_cell(docs: DataFrame, named: int, unnamed: Column) -> DataFrame:
    """Add a ``cell`` that never falls as doc_id grows and that few of the ``named`` rows share.

    Quantiles over all rows give parts, and quantiles within each part give cells, so
    these are even however doc_ids lie. Their list has ``MOST_QUANTILES`` rows at most.
    """
    if not named:
        return docs.withColumn("cell", unnamed.cast("long"))
    parts = min(MOST_QUANTILES, -(-named // CELL_ROWS))
    cells = min(MOST_QUANTILES, -(-named // (parts * CELL_ROWS)))

    def quantiles(n: int) -> Column:
        return F.percentile_approx("doc_id", [i / n for i in range(n)], 10 * MOST_QUANTILES)

    edges = F.array(*map(F.lit, docs.agg(quantiles(parts)).first()[0]))
    part = F.when(F.col("doc_id").isNotNull(), _part_of(F.col("doc_id"), edges))
    if cells == 1:
        return docs.withColumn("cell", F.coalesce(part, unnamed).cast("long"))
    folder = work_dir(docs.sparkSession, "document_parts")
    docs.select("doc_id", part.alias("part")).where("part IS NOT NULL").groupBy("part").agg(quantiles(cells).alias("edges")).write.parquet(folder)
    within = docs.sparkSession.read.parquet(folder)
    cell = F.col("part") * cells + _part_of(F.col("doc_id"), F.col("edges"))
    return docs.withColumn("part", part).join(within, "part", "left").withColumn("cell", F.coalesce(cell, unnamed).cast("long")).drop("part", "edges")


def in_cells(docs: DataFrame) -> tuple[DataFrame, Window]:
    """(cell, guest, doc_id, text) and the order in which each row's next document follows it.

    Quantiles of doc_id cut its range into cells of about ``CELL_ROWS`` rows. Rows without a doc_id come last and are dealt by their text. The
    first document of the next cell stands at the end of each cell as a guest,
    and the first of all documents at the end of the last cell.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, named, low = docs.agg(F.count(F.lit(1)), F.count("doc_id"), F.min("doc_id")).first()
    unnamed = -1 - F.pmod(F.xxhash64("text"), F.lit(-(-(n - named) // CELL_ROWS) or 1))
    docs = _with_cell(docs, named, unnamed)
    rank = F.struct(F.coalesce("doc_id", F.lit(low or 0)).alias("id"), F.xxhash64("text").alias("tie"))

    folder = work_dir(docs.sparkSession, "document_cells")
    order = Window.orderBy(F.desc("cell"))
    docs.groupBy("cell").agg(F.max(rank).alias("first")).select(
        "cell", "first", F.coalesce(F.lag("cell").over(order), F.min("cell").over(Window.partitionBy())).alias("before")
    ).write.parquet(folder)
    cells = docs.sparkSession.read.parquet(folder)

    is_first = rank == F.col("first")
    places = F.array(F.struct(F.col("cell"), F.lit(False).alias("guest")))
    visit = F.array(F.struct(F.col("before").alias("cell"), F.lit(True).alias("guest")))
    rows = (
        docs.join(cells, "cell")
        .select("doc_id", "text", F.explode(F.when(is_first, F.concat(places, visit)).otherwise(places)).alias("at"))
        .select("at.*", "doc_id", "text")
    )
    return rows, Window.partitionBy("cell").orderBy("guest", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of its text with the last third replaced.

    The last floor(n / 3) of a text's n code points give way to the first as many
    (or all) of the next document in descending doc_id order; the first document
    follows the last. Returns (doc_id, n_chars, edited, fingerprint,
    edited_fingerprint, near_edited, near_next), with null texts as empty ones.
    """
    rows, order = in_cells(docs)
    n, cut = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("following", F.lit(1), cut))
    rows = rows.withColumn("following", F.lead("text").over(order)).withColumn("edited", F.coalesce(edited, F.lit("")))
    rows = with_fingerprint(with_fingerprint(rows.drop("following"), "text", "fingerprint"), "edited", "edited_fingerprint")
    return (
        rows.withColumn("next_fingerprint", F.lead("fingerprint").over(order))
        .where(~F.col("guest"))
        .select(
            "doc_id", n.cast("long").alias("n_chars"), "edited", "fingerprint", "edited_fingerprint",
            likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
            likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        )
    )
