"""Typed readers for the three input tables.

Each reader applies an explicit schema, so no schema inference runs and the
scan reads only the columns a plan needs (Parquet column pruning and filter
pushdown stay available to Catalyst).

``exam_lines`` and ``publication_lines`` carry raw record lines together with
their load metadata; ``exam_results`` is the feed of recorded results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXAM_LINES_SCHEMA = (
    "line_id BIGINT, source_file STRING, line_no INT, line STRING, loaded_at TIMESTAMP"
)
PUBLICATION_LINES_SCHEMA = EXAM_LINES_SCHEMA
EXAM_RESULTS_SCHEMA = (
    "result_id BIGINT, student STRING, subject STRING, term STRING, grade_text STRING, "
    "action STRING, held_at TIMESTAMP, recorded_at TIMESTAMP, office STRING"
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (``<dir>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_record_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Raw record lines of ``<tables_dir>/<name>.parquet`` or, where that is missing, of ``<name>.txt``.

    The latter may be one text file or a folder of them; see :func:`read_text_lines`.
    """
    try:
        return spark.read.schema(EXAM_LINES_SCHEMA).parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_text_lines(spark, f"{tables_dir.rstrip('/')}/{name}.txt")


def read_exam_results(spark: SparkSession, path: str) -> DataFrame:
    """The exam result feed, one row per message (re-sent copies included)."""
    return spark.read.schema(EXAM_RESULTS_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Delivered text files as raw record lines with the ``exam_lines`` columns.

    ``source_file`` is the file's path and ``line`` the text of one line
    (the default separator removes LF, CR LF and CR line ends). Text scans carry no line numbers, so ``line_id`` is
    unique within this scan but not a file position, and ``line_no`` is NULL.
    ``loaded_at`` is the file's modification time.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
    )
