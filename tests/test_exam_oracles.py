"""Exam queries over the sf0.01 and odd tables, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from unistats.operators import exam_records as er
from unistats.operators import grades as gr
from unistats.plans import exams as P

CASES = [
    (P.exam_sittings, er.EXAM_SITTINGS_SQL),
    (P.exam_line_quarantine, er.EXAM_LINE_QUARANTINE_SQL),
    (P.exam_ingest_summary, er.EXAM_INGEST_SUMMARY_SQL),
    (P.dedup_exam_lines, er.DEDUP_EXAM_LINES_SQL),
    (P.grade_stats, gr.GRADE_STATS_SQL),
    (P.grade_histogram, gr.GRADE_HISTOGRAM_SQL),
    (P.busiest_subject_in_term, gr.BUSIEST_SUBJECT_IN_TERM_SQL),
    (P.busiest_subject_with_ties, gr.BUSIEST_SUBJECT_WITH_TIES_SQL),
    (P.term_subject_ranking, gr.TERM_SUBJECT_RANKING_SQL),
    (P.excluded_students, gr.EXCLUDED_STUDENTS_SQL),
    (P.best_average_subjects, gr.BEST_AVERAGE_SUBJECTS_SQL),
    (P.subject_summary, gr.SUBJECT_SUMMARY_SQL),
    (P.term_summary, gr.TERM_SUMMARY_SQL),
    (P.top_subjects_per_term, gr.TOP_SUBJECTS_PER_TERM_SQL),
    (P.student_averages, gr.STUDENT_AVERAGES_SQL),
    (P.top_students, gr.TOP_STUDENTS_SQL),
    (P.retake_sittings, gr.RETAKE_SITTINGS_SQL),
    (P.subject_grade_quantiles, gr.SUBJECT_GRADE_QUANTILES_SQL),
    (P.out_of_range_grades, gr.OUT_OF_RANGE_GRADES_SQL),
    (P.subject_pair_coenrollment, gr.SUBJECT_PAIR_COENROLLMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), sql, tables)


def test_retakes_are_dealt_before_they_are_grouped(spark):
    sat = [("s1", "x", "1", 6), ("s1", "x", "2", 9), ("s1", "x", "2", 9), ("s1", "y", "1", 8), ("s1", "y", "1", 7), ("s2", "x", "1", 10)]
    found = gr.retake_sittings(spark.createDataFrame(sat, "student string, subject string, term string, grade int"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]
    assert [tuple(row) for row in found.collect()] == [("s1", "x", 2, 3, 9, 6)]
