"""Text report sink: one formatted line per result row.

A report is a folder of text part files. Rows are formatted on the executors
with ``format_string`` and written in a total order by a distributed sort, so
the header (or the no-result message) is the first line of the first part and
the report reads top to bottom when the parts are concatenated in name order.
No single task or the driver ever holds the whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_report(
    df: DataFrame,
    template: str,
    columns: Sequence[str],
    order_by: Sequence[str] = (),
    header: str | None = None,
    empty_message: str | None = None,
) -> DataFrame:
    """The report lines as a frame (``_k``, order columns, ``value``), not yet ordered.

    ``template`` is a ``format_string`` pattern over ``columns``. ``header`` is
    printed before the rows even when there are none; ``empty_message`` is
    printed instead of rows when there are none.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in order_by]
    body = df.select(
        F.lit(1).alias("_k"),
        *[k.alias(f"_o{i}") for i, k in enumerate(keys)],
        F.format_string(template, *[F.col(c) for c in columns]).alias("value"),
    )
    extra = []
    if header is not None:
        extra.append((0, header))
    if empty_message is not None and df.isEmpty():
        extra.append((2, empty_message))
    if not extra:
        return body
    fixed = spark.createDataFrame(extra, "_k int, value string")
    for i in range(len(keys)):
        fixed = fixed.withColumn(f"_o{i}", F.lit(None).cast(body.schema[f"_o{i}"].dataType))
    return body.unionByName(fixed)


def write_report(
    df: DataFrame,
    path: str,
    template: str,
    columns: Sequence[str],
    order_by: Sequence[str] = (),
    header: str | None = None,
    empty_message: str | None = None,
) -> None:
    """Write ``df`` as a text report at ``path`` (replacing an earlier report there)."""
    lines = format_report(df, template, columns, order_by, header, empty_message)
    order = ["_k"] + [c for c in lines.columns if c.startswith("_o")]
    lines.orderBy(*order).select("value").write.mode("overwrite").text(path)
