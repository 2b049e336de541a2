"""Ingest jobs that write their tables: good records, quarantine and flat facts.

Each job parses the raw lines once, keeps the parsed frame for the duration of
the job and writes every table from it, so the text is never parsed twice.
Tables are Parquet folders under ``out_dir``; an earlier run's tables there
are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unistats.operators import exam_records as er
from unistats.operators import publication_records as pr
from unistats.plans.exams import exam_lines
from unistats.plans.publications import publication_lines
from unistats.sources.tables import read_text_lines


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_exam_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write ``exam_records``, ``exam_line_quarantine`` and ``exam_sittings`` under ``out_dir``."""
    return _write_exam_tables(exam_lines(spark, tables_dir), out_dir)


def load_exam_text_folder(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the same tables from a folder of exam record text files; returns the sittings.

    Columns: student, subject, term, grade, grade_text. A line ends at LF, CR LF,
    a lone CR or the end of its file.
    """
    paths = _write_exam_tables(read_text_lines(spark, folder), out_dir)
    return spark.read.parquet(paths["exam_sittings"]).select("student", "subject", "term", "grade", "grade_text")


def _write_exam_tables(lines: DataFrame, out_dir: str) -> dict[str, str]:
    out = out_dir.rstrip("/")
    parsed = er.parse_exam_lines(lines).persist()
    try:
        records = er.good_exam_records(parsed)
        paths = {
            "exam_records": f"{out}/exam_records",
            "exam_line_quarantine": f"{out}/exam_line_quarantine",
            "exam_sittings": f"{out}/exam_sittings",
        }
        _write(records, paths["exam_records"])
        _write(er.quarantined_exam_lines(parsed), paths["exam_line_quarantine"])
        _write(er.unnest_exams(records), paths["exam_sittings"])
        return paths
    finally:
        parsed.unpersist()


def write_publication_ingest(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Write ``publication_records``, ``publication_line_quarantine`` and ``paper_memberships``."""
    out = out_dir.rstrip("/")
    parsed = pr.parse_publication_lines(publication_lines(spark, tables_dir)).persist()
    try:
        records = pr.good_publication_records(parsed)
        paths = {
            "publication_records": f"{out}/publication_records",
            "publication_line_quarantine": f"{out}/publication_line_quarantine",
            "paper_memberships": f"{out}/paper_memberships",
        }
        _write(records, paths["publication_records"])
        _write(
            parsed.where("reason IS NOT NULL").select("line_id", "source_file", "line_no", "line", "reason"),
            paths["publication_line_quarantine"],
        )
        _write(pr.unnest_papers(records), paths["paper_memberships"])
        return paths
    finally:
        parsed.unpersist()
