"""Plain Python over rows inside Spark tasks, and rows that keep a number of their own."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from unistats.session import work_dir


def map_columns(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str, batch_chars: int = 4_000_000
) -> DataFrame:
    """Apply ``function`` to each partition's rows, given and returned as tuples in column order.

    Results leave in batches of about ``batch_chars`` characters or bytes, so
    long texts never pile up in a worker.
    """
    kinds = StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out_schema = to_arrow_schema(kinds)

        def tuples() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    yield from zip(*(column.to_pylist() for column in part.columns), strict=True)

        def packed(found: list[tuple]) -> pa.RecordBatch:
            columns = zip(*found, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, out_schema, strict=True)], schema=out_schema
            )

        held, size = [], 0
        for row in function(tuples()):
            held.append(row)
            size += sum(len(x) for x in row if isinstance(x, (str, bytes))) + 50
            if size >= batch_chars:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return rows.mapInArrow(run, kinds)


def numbered(docs: DataFrame, **extra: Column) -> DataFrame:
    """``docs`` saved in the shared work folder as (row, row_no, extra columns...).

    ``row`` holds a row's own columns, so no name can clash. ``row_no`` is unique
    and, being saved, stays the same when a lost task is run again.
    """
    folder = work_dir(docs.sparkSession, "numbered_rows")
    own = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")
    docs.select(
        own, F.monotonically_increasing_id().alias("row_no"), *(column.alias(name) for name, column in extra.items())
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)
