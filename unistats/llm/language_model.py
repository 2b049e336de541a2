"""Log-probability of whole texts under a language model learnt from the corpus.

Words are counted over all texts to learn from. The most frequent ones are units
of a recurrent network; any other word belongs to a group by its last byte, and has a share of its
group by its count. One more word of each group stands for all unseen ones, so the
probabilities of what can come next add up to one.

The network learns from every such text in ``ROUNDS`` jobs, each over another
part of them. Tasks learn side by side from the same weights, and the next job starts
from their average. Counts of up to ``TABLE_WORDS`` frequent words travel with the tasks;
those of all others are joined by word.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unistats.llm.recurrent import Network
from unistats.session import work_dir

#: Words that the network knows one by one, the end of a text included.
UNIT_WORDS = 1024
GROUPS = 64
#: Frequent words, of up to ``LONGEST`` bytes, whose counts every task holds.
TABLE_WORDS, LONGEST = 1 << 18, 64
ROUNDS = 2
#: A task reads texts of so many words at a time.
BLOCK_WORDS = 2_000_000
#: Texts that are cut into words together.
BATCH_TEXTS = 2000
#: The word that ends every text; no other is empty.
END = b""


def text_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text, parted by ASCII white space, with A-Z in lower case, and the end."""
    # Seen as strings without a check, so that bytes that are no UTF-8 stay as they are.
    lower = pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()).fill_null(""))
    trimmed = pc.ascii_trim_whitespace(lower)
    # What follows a last space is an empty word: the end. An empty text is just that.
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    return pc.ascii_split_whitespace(ended)


def word_uses(texts: DataFrame) -> DataFrame:
    """(word, n) of ``texts`` (text binary). A task may return several rows for one word; add them up."""

    def counted(parts: list[pa.Array]) -> pa.RecordBatch:
        found = pc.value_counts(pa.chunked_array(parts))
        return pa.RecordBatch.from_arrays([found.field("values").cast(pa.binary()), found.field("counts")], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Array] = []
        for batch in (b.slice(at, BATCH_TEXTS) for b in batches for at in range(0, b.num_rows, BATCH_TEXTS)):
            held.append(text_words(batch.column("text")).flatten())
            if sum(map(len, held)) >= BLOCK_WORDS:
                yield counted(held)
                held.clear()
        if held:
            yield counted(held)

    return texts.mapInArrow(run, "word binary, n long")


def _groups(words: pa.Array) -> np.ndarray:
    """The group of each word: words share one with the same last letter or, for signs and digits, a like one."""
    last = np.frombuffer(b"".join(pc.binary_slice(words.cast(pa.binary()), -1).to_pylist()), np.uint8).astype(np.int64)
    return last % 32 + 32 * (last < 64)


def _group_column(word: Column) -> Column:
    last = F.conv(F.hex(F.substring(word, -1, 1)), 16, 10).cast("int")
    return last % 32 + F.when(last < 64, 32).otherwise(0)


@dataclass
class Vocabulary:
    """Counts over all texts learnt from, and those of the most frequent words by name."""

    tokens: int
    kinds: int
    #: The end first, then words by falling count.
    words: list[bytes]
    counts: np.ndarray
    #: Uses of the words of each group that are no units, half a use more for each and for an unseen one.
    groups: np.ndarray

    def unit_shares(self) -> np.ndarray:
        """Expected share of every unit of the network."""
        own = np.full(UNIT_WORDS, 1e-6)
        own[: len(self.counts)] = self.counts[:UNIT_WORDS] + 0.5
        shares = np.concatenate((own, self.groups))
        return shares / shares.sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table of (word, n)."""
    is_end, short = F.col("word") == F.lit(END), F.octet_length("word") <= LONGEST
    tokens, kinds, ends = counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(is_end, F.col("n")))).first()
    # The table takes all words from some count on; counts are told apart by sixteenths of their powers of two.
    size, named = F.floor(F.log2("n") * 16), counts.where(short & ~is_end)
    least, held = math.inf, 0
    for row in sorted(named.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > TABLE_WORDS:
            break
        least = row["size"]
    top = sorted((-r.n, bytes(r.word)) for r in named.where(size >= least).collect())
    words, n = [END, *(word for _, word in top)], np.array([ends or 0, *(-uses for uses, _ in top)], np.int64)
    groups = np.full(GROUPS, 0.5)
    for group, uses in counts.where(~is_end).groupBy(_group_column(F.col("word"))).agg(F.sum(F.col("n") + 0.5)).collect():
        groups[group] += uses
    np.subtract.at(groups, _groups(pa.array(words[1:UNIT_WORDS], pa.binary())), n[1:UNIT_WORDS] + 0.5)
    return Vocabulary(tokens or 0, kinds, words, n, groups)


def _encoded(texts: DataFrame, known: Vocabulary) -> DataFrame:
    """``texts`` (doc_id, held_out, text) as units, with what the table says of their words.

    ``by_count`` adds up the logarithms of counts, ``in_group`` those of shares of groups.
    ``rare`` lists the words that the table lacks; both sums still miss their counts.
    """
    # One value travels to the tasks faster than very many.
    names, counts, groups = b"\n".join(known.words), known.counts, np.log10(known.groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(names.split(b"\n"), pa.binary())
        unit = np.arange(len(words))
        unit[UNIT_WORDS:] = UNIT_WORDS + _groups(words[UNIT_WORDS:])
        by_count = np.log10(counts + 0.5)
        in_group = np.zeros(len(words))
        in_group[UNIT_WORDS:] = by_count[UNIT_WORDS:] - groups[unit[UNIT_WORDS:] - UNIT_WORDS]
        # One more place, the last, for words that the table lacks.
        known_use, by_count, in_group = (np.append(column, 0) for column in ((counts > 0).astype(np.int64), by_count, in_group))
        unit = np.append(unit, 0)
        for batch in (b.slice(at, BATCH_TEXTS) for b in batches for at in range(0, b.num_rows, BATCH_TEXTS)):
            found = text_words(batch.column("text"))
            ends, found = found.offsets.to_numpy(), found.flatten().cast(pa.binary())
            at = pc.index_in(found, value_set=words).fill_null(len(words)).to_numpy()
            missing = np.flatnonzero(at == len(words))
            rare = found.take(pa.array(missing))
            own, units, shares = _groups(rare), unit[at], in_group[at]
            units[missing], shares[missing] = UNIT_WORDS + own, -groups[own]
            # Every text has at least its end, so none of these sums is over nothing.
            sums = [np.add.reduceat(column, ends[:-1]) for column in (known_use[at], by_count[at], shares)]
            packed = [None, pa.py_buffer(2 * ends), pa.py_buffer(units.astype(np.uint16))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("held_out"), pa.array(np.diff(ends), pa.int64()), *map(pa.array, sums),
                    pa.Array.from_buffers(pa.binary(), batch.num_rows, packed),
                    pa.ListArray.from_arrays(np.searchsorted(missing, ends).astype(np.int32), rare),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_known", "by_count", "in_group", "units", "rare"],
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, by_count double, in_group double, units binary, rare array<binary>"
    return texts.mapInArrow(run, schema).withColumn("row_no", F.monotonically_increasing_id())


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """(texts as units, their row numbers) of (units, row_no) rows, about ``BLOCK_WORDS`` units at a time."""
    texts, numbers, size = [], [], 0
    for batch in batches:
        for units, number in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            texts.append(np.frombuffer(units, np.uint16))
            numbers.append(number)
            size += len(texts[-1])
            if size >= BLOCK_WORDS:
                yield texts, numbers
                texts, numbers, size = [], [], 0
    if texts:
        yield texts, numbers


def _total(vectors: DataFrame, parts: int) -> np.ndarray | None:
    """The sum of all vectors, added up in steps of 16 so that no task or driver holds many."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for at in range(batch.num_rows):
                vector = np.frombuffer(batch.column(0)[at].as_buffer())
                found = vector if found is None else found + vector
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["vector"])

    while parts > 16:
        parts = -(-parts // 16)
        vectors = vectors.repartition(parts).mapInArrow(add, "vector binary")
    rows = [np.frombuffer(row.vector) for row in vectors.collect()]
    return np.sum(rows, axis=0) if rows else None


def _learner(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks that returns the weights they arrive at, times the units they read, and that number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = 0
        for texts, _ in _blocks(batches):
            for _ in network.read(texts, learn=True):
                pass
            read += sum(map(len, texts))
        if read:
            vector = np.append(network.vector().astype(np.float64) * read, read).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([vector], pa.binary())], names=["vector"])

    return run


def train(encoded: DataFrame, known: Vocabulary) -> Network:
    """A network that has read every text of ``encoded`` that is not held out once."""
    network = Network(known.unit_shares(), UNIT_WORDS)
    parts = encoded.rdd.getNumPartitions()
    for number in range(ROUNDS):
        own = encoded.where(~F.col("held_out") & (F.pmod(F.xxhash64("row_no"), F.lit(ROUNDS)) == number))
        total = _total(own.select("units", "row_no").mapInArrow(_learner(network), "vector binary"), parts)
        if total is not None:
            network.load(total[:-1] / total[-1])
    return network


def text_scores(docs: DataFrame) -> DataFrame:
    """The log10-probability of every text of ``docs`` (doc_id, text), by single words and by the network.

    Texts with a CRC-32 of doc_id (as text, null as empty) that leaves 1 when divided by 5 are
    held out: nothing is learnt from them. A null text is empty and holds only its end.
    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one row per row of ``docs``.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "language_model")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    texts = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))

    found = word_uses(texts.where("NOT held_out").select("text"))
    found.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    known = vocabulary(counts)

    _encoded(texts, known).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    network = train(encoded, known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, numbers in _blocks(batches):
            logs = np.fromiter(network.read(texts), np.float64, len(texts)) / math.log(10)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array(logs)], names=["row_no", "by_network"])

    scored = encoded.select("units", "row_no").mapInArrow(score, "row_no long, by_network double")
    rare = (
        encoded.select("row_no", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row_no").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("rare_known"))
    )
    by_word = F.col("by_count") + F.col("rare_logs")
    each = math.log10(known.tokens + 0.5 * (known.kinds + 1))
    return encoded.drop("units", "rare").join(scored, "row_no").join(rare, "row_no", "left").fillna(0, ["rare_logs", "rare_known"]).select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (by_word - F.col("n_tokens") * each).alias("base_score"),
        (F.col("by_network") + F.col("in_group") + F.col("rare_logs")).alias("score"),
    )
