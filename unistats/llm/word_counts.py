"""Counts of the words of texts, added up inside tasks before Spark shuffles them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A task passes its counts on when it holds so many different words.
MOST_HELD = 300_000


def word_counts(texts: DataFrame, words: Callable[[bytes], list[bytes]]) -> DataFrame:
    """(keys..., word, n, docs) of ``texts`` (string keys..., text): uses of each word and texts that hold it.

    ``words`` cuts a text, given in UTF-8, into its words. Words are binary. A task may
    return several rows for one word; add them up. A null text holds no words.
    """
    keys = [name for name in texts.columns if name != "text"]
    names = [*keys, "word", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, tuple[Counter, Counter]] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for key, (n, docs) in uses.items():
                own = [pa.array([part], pa.string()).take(pa.array([0] * len(n), pa.int32())) for part in key]
                counts = [pa.array([c[word] for word in n], pa.int64()) for c in (n, docs)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(list(n), pa.binary()), *counts], names=names)
            uses.clear()

        held = 0
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            columns = [column.to_pylist() for column in batch.columns]
            for *key, text in zip(*columns, strict=True):
                found = words(text or b"")
                n, docs = uses.setdefault(tuple(key), (Counter(), Counter()))
                before = len(n)
                n.update(found)
                docs.update(set(found))
                held += len(n) - before
                if held >= MOST_HELD:
                    yield from counted()
                    held = 0
        yield from counted()

    schema = "".join(f"`{key}` string, " for key in keys) + "word binary, n long, docs long"
    return texts.select(*keys, F.col("text").cast("binary")).mapInArrow(run, schema)


def whole_quotient(dividend: Column, divisor: Column) -> Column:
    """The exact quotient of two whole numbers without its fraction; it must fit a long."""
    return F.call_function("div", dividend, divisor)
