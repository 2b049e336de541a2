"""Exam-record jobs: read ``exam_lines`` from a tables folder and answer one question.

Each function takes the session and the folder holding the input tables
(``<folder>/exam_lines.parquet``, or text in ``exam_lines.txt``) plus the job's parameters, and returns a
lazy DataFrame; :mod:`unistats.plans.outputs` writes the ingest tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unistats.operators import exam_records as er
from unistats.operators import grades as gr
from unistats.sources.tables import read_record_lines


def exam_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``exam_lines`` table."""
    return read_record_lines(spark, tables_dir, "exam_lines")


def sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sittings fact table derived from ``exam_lines``."""
    return er.exam_sittings(exam_lines(spark, tables_dir))


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good exam records (nested) derived from ``exam_lines``."""
    return er.ingest_exam_records(exam_lines(spark, tables_dir))


def ingest_exam_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed nested record per good exam line."""
    return records(spark, tables_dir)


def exam_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sitting of every good exam line."""
    return sittings(spark, tables_dir)


def exam_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam lines that break the record format, with the first reason."""
    return er.exam_line_quarantine(exam_lines(spark, tables_dir))


def exam_ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, good, bad, empty records, sittings, load window."""
    return er.exam_ingest_summary(exam_lines(spark, tables_dir))


def dedup_exam_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of every distinct exam line text with its number of copies."""
    return er.dedup_lines(exam_lines(spark, tables_dir))


def merged_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per student over their distinct good lines."""
    return er.merged_student_records(exam_lines(spark, tables_dir))


def grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest, lowest and mean grade per subject and term."""
    return gr.grade_stats(sittings(spark, tables_dir))


def grade_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings in total and per grade 6..10 per subject and term."""
    return gr.grade_histogram(sittings(spark, tables_dir))


def busiest_subject_in_term(
    spark: SparkSession, tables_dir: str, term: str = "12", grade_text: str = "8"
) -> DataFrame:
    """The term's subject with most sittings, ignoring records with the given grade."""
    return gr.busiest_subject(records(spark, tables_dir), term, grade_text)


def busiest_subject_with_ties(
    spark: SparkSession, tables_dir: str, term: str = "12", grade_text: str = "8"
) -> DataFrame:
    """Every subject tied for most sittings in the term after the exclusion."""
    return gr.busiest_subject_with_ties(records(spark, tables_dir), term, grade_text)


def term_subject_ranking(
    spark: SparkSession, tables_dir: str, term: str = "12", grade_text: str = "8"
) -> DataFrame:
    """All subjects of the term ranked by sittings after the exclusion."""
    return gr.term_subject_ranking(records(spark, tables_dir), term, grade_text)


def excluded_students(
    spark: SparkSession, tables_dir: str, term: str = "12", grade_text: str = "8"
) -> DataFrame:
    """Record lines removed by the term and grade exclusion."""
    return gr.excluded_records(records(spark, tables_dir), term, grade_text)


def best_average_subjects(spark: SparkSession, tables_dir: str, min_exams: int = 3000) -> DataFrame:
    """Subjects tied for the best mean among those with enough sittings."""
    return gr.best_average_subjects(sittings(spark, tables_dir), min_exams)


def subject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: sittings, terms, highest, lowest and mean grade."""
    return gr.subject_summary(sittings(spark, tables_dir))


def term_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per term: sittings, students, subjects and mean grade."""
    return gr.term_summary(sittings(spark, tables_dir))


def top_subjects_per_term(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k subjects with most sittings in every term."""
    return gr.top_subjects_per_term(sittings(spark, tables_dir), k)


def student_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per student: sittings, subjects, mean, highest and lowest grade."""
    return gr.student_averages(sittings(spark, tables_dir))


def top_students(
    spark: SparkSession, tables_dir: str, k: int = 10, min_sittings: int = 20
) -> DataFrame:
    """The k best students by mean grade among those with enough sittings."""
    return gr.top_students(sittings(spark, tables_dir), k, min_sittings)


def retake_sittings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students who sat a subject in more than one term, with best and worst grade."""
    return gr.retake_sittings(sittings(spark, tables_dir))


def subject_grade_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact grade quartiles and 90th percentile per subject."""
    return gr.subject_grade_quantiles(sittings(spark, tables_dir))


def out_of_range_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sittings with a grade outside 6..10 or in an unusual written form."""
    return gr.out_of_range_grades(sittings(spark, tables_dir))


def subject_pair_coenrollment(
    spark: SparkSession, tables_dir: str, min_students: int = 50
) -> DataFrame:
    """Students shared by each pair of subjects, for pairs with enough of them."""
    return gr.subject_pair_coenrollment(sittings(spark, tables_dir), min_students)
