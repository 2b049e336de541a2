"""Phrases whose words stand together more often than chance, from streams of phrase counts.

Tasks cut texts into blocks, sort each block's phrases as numbers and pass on
one count per different phrase. Spark adds these up. Only phrases that are
frequent enough go on, for every part of such a phrase is as frequent.

The counts are then kept as two sorted streams: in prefix order, by the words
that a phrase begins with, and in suffix order, by those that it ends with. Merge
joins run through each of them in lockstep with the counts of single phrases.
The first gives the count of the words left of a cut, the second that of
those right of it. The longer phrases around a phrase are met in the same two
orders. No join builds a hash table, and Spark can split a part that very many phrases share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unistats.llm.word_counts import whole_quotient
from unistats.operators.relational import top_k_per_group
from unistats.session import work_dir

#: A task counts the phrases of so many words at a time.
BLOCK_WORDS = 6_000_000
_ROWS = 200_000
#: All marks that end a piece of text become full stops.
_ENDS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)


class _Numbers(dict):
    """Words numbered as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[starts], np.diff(starts, append=len(keys))


def block_phrases(ids: np.ndarray, words: int, most_words: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """(the words' numbers by position, counts) of all phrases in ``ids``, by length and in parts of ``_ROWS``.

    Numbers are below ``words``, and 0 stands between pieces of text.
    """
    at = np.flatnonzero(ids)
    keys, known = ids[at].astype(np.int64), []
    for length in range(1, most_words + 1):
        if length > 1:
            inside = at + length - 1 < len(ids)
            at, keys = at[inside], keys[inside]
            whole = ids[at + length - 1] > 0
            at, keys = at[whole], keys[whole]
            if int(keys.max(initial=0)) >= (1 << 62) // words:
                # Long phrases of very many words no longer fit a number: give their beginnings new ones.
                begun, keys = np.unique(keys, return_inverse=True)
                known.append((length - 1, begun))
            keys = keys * words + ids[at + length - 1]
        found, counts = _runs(keys)
        for start in range(0, len(found), _ROWS):
            parts, left = [], found[start : start + _ROWS]
            for place in range(length - 1, 0, -1):
                left, last = np.divmod(left, words)
                parts.append(last)
                for size, begun in known:
                    if size == place:
                        left = begun[left]
            yield [left, *reversed(parts)], counts[start : start + _ROWS]


def phrase_counts(texts: DataFrame, most_words: int = 3) -> DataFrame:
    """(lang, phrase, n): uses of all phrases of up to ``most_words`` words in ``texts`` (lang, text).

    The row with an empty phrase counts all words of its language. Language and
    phrase travel as one value with a tab between them, which keeps the shuffle small.
    """
    names = ["key", "n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers({b".": 0}), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            # Numbers in byte order give phrases in prefix order; neighbours then begin alike and compress well.
            _, *found = numbers
            order = np.array([0, *sorted(range(1, len(numbers)), key=lambda i: found[i - 1])])
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            words = pa.array(list(numbers), pa.binary()).take(pa.array(order))
            for lang, ids in held.items():
                ids = rank[np.concatenate(ids)]
                start = pa.scalar(lang.encode() + b"\t", pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([start.as_py()], pa.binary()), pa.array([np.count_nonzero(ids)], pa.int64())], names)
                for parts, counts in block_phrases(ids, len(numbers), most_words):
                    phrase = pc.binary_join_element_wise(*(words.take(pa.array(p)) for p in parts), pa.scalar(b" ", pa.binary()))
                    key = pc.binary_join_element_wise(start, phrase, pa.scalar(b"", pa.binary()))
                    yield pa.RecordBatch.from_arrays([key, pa.array(counts)], names)

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = (text or b"").lower().translate(_ENDS).replace(b".", b" . ").split()
                found.append(b".")
                held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                size += len(found)
                if size >= BLOCK_WORDS:
                    yield from counted()
                    numbers, held, size = _Numbers({b".": 0}), {}, 0
        yield from counted()

    found = texts.select("lang", F.col("text").cast("binary")).mapInArrow(run, "key binary, n long")
    # Blocks hold each phrase once, so counts are only added up after the shuffle.
    total = found.repartition("key").groupBy("key").agg(F.sum("n").alias("n")).withColumn("key", F.col("key").cast("string"))
    phrase = F.substring_index("key", "\t", -1)
    return total.select(F.expr("left(key, char_length(key) - char_length(substring_index(key, '\t', -1)) - 1)").alias("lang"), phrase.alias("phrase"), "n")


def _score(both: Column, left: Column, right: Column) -> Column:
    """A million times both^2 / (left * right), rounded down; exact for counts up to 10^14."""
    both = both.cast("decimal(14,0)")
    return whole_quotient(both * both * F.lit(1_000_000), left.cast("decimal(18,0)") * right.cast("decimal(18,0)"))


def collocations(docs: DataFrame, top: int = 2000, min_count: int = 10, most_words: int = 3, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how strongly their words belong together.

    ``docs`` has (text, lang); a null text is empty and a null language is ``und``. Words are parted by
    spaces and tabs, with A-Z in lower case, and phrases end at punctuation and line ends. A phrase of 2 to
    ``most_words`` words needs ``min_count`` uses. It is scored at its weakest cut, and left out if a longer phrase
    around it has ``covered_percent`` or more of its uses. Returns (lang, rank, phrase, a, l, r,
    n, score): uses of the phrase, of the words left and right of the cut, and all words. Ties go to more uses, then to the phrase in byte order.
    """
    folder = work_dir(docs.sparkSession, "phrase_counts")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = phrase_counts(texts, most_words).where((F.col("n") >= min_count) | (F.col("phrase") == ""))
    counts.write.parquet(folder)
    counts = docs.sparkSession.read.parquet(folder)

    single = counts.where("phrase <> ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("uses"))
    phrases = counts.where(F.contains("phrase", F.lit(" "))).select("lang", "phrase", F.split("phrase", " ").alias("parts"), F.col("n").alias("a"))

    def joined(start, length) -> Column:
        return F.array_join(F.slice("parts", start, length), " ")

    size = F.size("parts")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    by_prefix = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("part"))
    by_suffix = cuts.select("lang", "phrase", "k", joined(F.col("k") + 1, size - F.col("k")).alias("part"))
    left = by_prefix.join(single.hint("merge"), ["lang", "part"]).select("lang", "phrase", "a", "k", F.col("uses").alias("l"))
    right = by_suffix.join(single.hint("merge"), ["lang", "part"]).select("lang", "phrase", "k", F.col("uses").alias("r"))
    cut = F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")
    scored = left.join(right.hint("merge"), ["lang", "phrase", "k"]).groupBy("lang", "phrase", "a").agg(F.min(cut).alias("cut"))

    # The longer phrases that matter have one word more: those around them are no more frequent.
    ends = F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))
    around = phrases.where(size > 2).select("lang", "a", F.explode(ends).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent)
    )
    best = top_k_per_group(
        alone.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top
    )
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
