"""Tables that streaming jobs keep up to date, one micro-batch at a time.

Everything is written so that a batch that runs again, after a failure between
writing and committing it, replaces its own earlier attempt and nothing else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Microseconds of a day.
DAY = 86_400_000_000
_VERSIONS = "part INT, slot INT, as_of BIGINT, side INT"


def utc_day(moment: str) -> Column:
    """Days since 1970 in UTC, whatever the session's time zone; -1 for null."""
    return F.coalesce(F.floor(F.unix_micros(moment) / DAY), F.lit(-1)).cast("int")


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that a stream writes; empty if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` below ``path``, replacing only the partitions by ``columns`` that they fall into."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int, *columns: str) -> None:
    """Write one micro-batch under ``batch_id=<n>``, replacing an earlier attempt of it."""
    overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, *columns, "batch_id")


@dataclass
class PartedTable:
    """A table in numbered parts, of which every batch replaces those that it touches.

    Each part has two slots. A batch writes a part's new version into the slot that does
    not hold its current one, and so over the version before that: two versions are kept at
    most. A small list names each part's current slot. It is kept twice as well, and is written
    last, so readers see a batch as a whole or not at all. A reader may go on while
    one batch is written, but must start again after the second.
    """

    spark: SparkSession
    path: str
    #: Columns without the part.
    schema: str

    def _current(self, before: int | None) -> tuple[dict[int, int], int]:
        """The slot of each part before batch ``before`` (or now), and which copy of the list says so."""
        rows = read_written(self.spark, f"{self.path}/versions", _VERSIONS).collect()
        batches = {row.as_of: row.side for row in rows if before is None or row.as_of < before}
        if not batches:
            return {}, 1
        newest = max(batches)
        return {row.part: row.slot for row in rows if row.as_of == newest}, batches[newest]

    def read(self, parts: list[int] | None = None, before: int | None = None) -> DataFrame:
        """Current rows of ``parts`` (or all), or those from before batch ``before``; only their folders are listed and read."""
        slots, _ = self._current(before)
        chosen = slots if parts is None else {part: slots[part] for part in parts if part in slots}
        schema = f"{self.schema}, part INT, slot INT"
        if not chosen:
            return self.spark.createDataFrame([], schema).drop("slot")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/rows")
        return reader.parquet(*(f"{self.path}/rows/part={part}/slot={slot}" for part, slot in chosen.items())).drop("slot")

    def replace(self, rows: DataFrame, parts: list[int], batch_id: int) -> None:
        """Make ``rows`` the new content of ``parts``; each of these must have a row. Large parts are written by several tasks."""
        slots, side = self._current(batch_id)
        second = [part for part in parts if slots.get(part) == 0]
        slot = F.col("part").isin(second).cast("int")
        overwrite_partitions(rows.hint("rebalance", "part").withColumn("slot", slot), f"{self.path}/rows", "part", "slot")
        slots |= dict.fromkeys(parts, 0) | dict.fromkeys(second, 1)
        listed = [(part, own, batch_id, 1 - side) for part, own in slots.items()]
        overwrite_partitions(self.spark.createDataFrame(listed, _VERSIONS).coalesce(1), f"{self.path}/versions", "side")
