"""Text reports of the six core answers, written into one output folder.

Each answer gets its own sub-folder of text lines with a header or a
no-result message; the wording is set here, not in the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unistats.functions.records import subject_term_label
from unistats.plans import exams, publications
from unistats.session import work_dir
from unistats.sources.reports import write_report


def write_core_reports(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    term: str = "12",
    grade_text: str = "8",
    min_exams: int = 3000,
    min_papers: int = 8,
    target: str = "8",
) -> list[str]:
    """Write the six core reports under ``out_dir``; returns their folder names."""
    out = out_dir.rstrip("/")
    write_report(
        exams.grade_stats(spark, tables_dir).withColumn("label", subject_term_label(F.col("subject"), F.col("term"))),
        f"{out}/grade_stats",
        "%s: max %d, min %d, avg %s",
        ["label", "max_grade", "min_grade", "avg_grade"],
        order_by=["subject", "term"],
        header="Grade summary per subject and term",
        empty_message="No sittings.",
    )
    write_report(
        exams.grade_histogram(spark, tables_dir),
        f"{out}/grade_histogram",
        "%s\t%s\t%d\t%d\t%d\t%d\t%d\t%d",
        ["subject", "term", "total", "g6", "g7", "g8", "g9", "g10"],
        order_by=["subject", "term"],
        header="subject\tterm\ttotal\tg6\tg7\tg8\tg9\tg10",
    )
    write_report(
        exams.busiest_subject_in_term(spark, tables_dir, term, grade_text),
        f"{out}/busiest_subject_in_term",
        f"Most sittings in term {term}: %s with %d",
        ["subject", "n_exams"],
        empty_message=f"No sittings in term {term} remain after excluding grade {grade_text}.",
    )
    write_report(
        exams.best_average_subjects(spark, tables_dir, min_exams),
        f"{out}/best_average_subjects",
        "Best mean grade: %s with %s",
        ["subject", "avg_grade"],
        order_by=["subject"],
        empty_message=f"No subject has at least {min_exams} sittings.",
    )
    write_report(
        publications.coauthor_stats(spark, tables_dir, min_papers),
        f"{out}/coauthor_stats",
        "researcher %s: min %d, max %d, avg %s co-authors",
        ["researcher", "min_coauthors", "max_coauthors", "avg_coauthors"],
        order_by=["researcher"],
        empty_message=f"No researcher has at least {min_papers} papers.",
    )
    write_report(
        publications.recommend_collaborators(spark, tables_dir, target),
        f"{out}/recommend_collaborators",
        "researcher %s (line %d) shares %d collaborators",
        ["researcher", "line_id", "n_common"],
        order_by=["researcher", "line_id"],
        header=f"Non-collaborators of {target} sharing the most collaborators:",
        empty_message=f"No candidate for researcher {target}.",
    )
    return [
        "grade_stats",
        "grade_histogram",
        "busiest_subject_in_term",
        "best_average_subjects",
        "coauthor_stats",
        "recommend_collaborators",
    ]


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """All report lines under ``out_dir``: report (folder name) and line."""
    rows = spark.read.text(f"{out_dir.rstrip('/')}/*")
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return rows.select(folder.alias("report"), F.col("value").alias("line"))


def text_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the core reports into a fresh folder and return their lines."""
    out = work_dir(spark, "text_reports")
    write_core_reports(spark, tables_dir, out)
    return read_reports(spark, out)
