"""Incremental load of delivered exam files into the sittings table.

Each run loads the files of its input that the ledger does not list yet:
their sittings are written to the sittings table and their bad lines to the
quarantine, all files of a run in one ``part`` folder; only then are the files
appended to the ledger. So the number of folders follows from the runs, not from
the files. A rerun of a batch finds its files in the ledger and does nothing. A
run stopped after writing data but before the ledger left rows of files that are
loaded again; these replace them where they lie, so there are no duplicates and
no gaps.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unistats.operators.exam_records import (
    parse_exam_lines,
    quarantined_exam_lines,
    unnest_exams,
)
from unistats.session import ensure_checkpoint_dir

SITTING_COLUMNS = ["line_id", "position", "student", "subject", "term", "grade", "grade_text"]
#: A task writes what comes from about so many lines, of many small files or of a part of a large one.
LINES_PER_TASK = 25_000


def _read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def loaded_files(spark: SparkSession, ledger: str) -> DataFrame:
    """Files recorded in the ledger as loaded."""
    return _read_if_present(spark, ledger, "source_file string, n_lines bigint, loaded_by_run string")


def load_new_exam_files(
    spark: SparkSession,
    lines: DataFrame,
    sittings: str,
    quarantine: str,
    ledger: str,
    run_id: str,
) -> int:
    """Load the files of ``lines`` not yet in the ledger; returns how many files were new."""
    ensure_checkpoint_dir(spark)
    new_lines = lines.join(loaded_files(spark, ledger).select("source_file"), on="source_file", how="left_anti")
    parsed = parse_exam_lines(new_lines).checkpoint()
    files = parsed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines")).checkpoint()
    n_files, n_lines = files.agg(F.count(F.lit(1)), F.sum("n_lines")).first()
    if n_files == 0:
        return 0
    new_sittings = unnest_exams(parsed.where(F.col("reason").isNull()), "source_file")
    n_tasks = -(-n_lines // LINES_PER_TASK)
    _replace_files(new_sittings, files, sittings, n_tasks)
    _replace_files(quarantined_exam_lines(parsed), files, quarantine, n_tasks)
    # The list of files is written as one, so that a run enters the ledger as a whole or not at all.
    files.withColumn("loaded_by_run", F.lit(run_id)).coalesce(1).write.mode("append").parquet(ledger)
    return n_files


def _replace_files(rows: DataFrame, files: DataFrame, path: str, n_tasks: int) -> None:
    """Write ``rows``, all those of ``files``, to the table at ``path`` in place of what it holds of these files."""
    written = _read_if_present(rows.sparkSession, path, StructType([*rows.schema]).add("part", "string"))
    names = files.select(F.col("source_file").alias("_file"))
    is_new = F.col("source_file").eqNullSafe(F.col("_file"))
    found = written.select("source_file", "part").distinct().join(names, is_new).select("_file", "part").checkpoint()
    parts = [row.part for row in found.select("part").distinct().collect()]
    part = F.lit(f"load-{uuid.uuid4().hex}")
    if parts:
        others = written.where(F.col("part").isin(parts)).join(names, is_new, "left_anti")
        placed = rows.join(found, is_new, "left").withColumn("part", F.coalesce("part", part)).drop("_file")
        placed = placed.unionByName(others).checkpoint()
    else:
        placed = rows.withColumn("part", part)
    (
        placed.repartition(n_tasks, "line_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(path)
    )


def read_sittings(spark: SparkSession, sittings: str) -> DataFrame:
    """The loaded sittings table with the sittings columns."""
    schema = "line_id bigint, position int, student string, subject string, term string, grade int, grade_text string"
    return _read_if_present(spark, sittings, schema + ", source_file string, part string").select(*SITTING_COLUMNS)
