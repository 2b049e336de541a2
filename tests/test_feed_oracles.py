"""Result-feed queries over the sf0.01 and odd tables, compared with DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from unistats.operators import feed as fd
from unistats.plans import feed as P

CASES = [
    (P.result_feed_quarantine, fd.RESULT_FEED_QUARANTINE_SQL),
    (P.current_grades_batch, fd.CURRENT_GRADES_SQL),
    (P.late_results, fd.LATE_RESULTS_SQL),
    (P.office_backlog, fd.OFFICE_BACKLOG_SQL),
    (P.result_arrival_latency, fd.RESULT_ARRIVAL_LATENCY_SQL),
    (P.correction_rates, fd.CORRECTION_RATES_SQL),
    (P.yearly_grade_trend, fd.YEARLY_GRADE_TREND_SQL),
    (P.running_student_average, fd.RUNNING_STUDENT_AVERAGE_SQL),
]

STREAM_CASES = [
    (P.current_grades, fd.CURRENT_GRADES_SQL),
    (P.stream_grade_stats, fd.STREAM_GRADE_STATS_SQL),
    (P.daily_sittings_by_subject, fd.DAILY_SITTINGS_BY_SUBJECT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert_same_rows(job(spark, tables), sql, tables)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_streams_match_duckdb(spark, data_root, job, sql):
    tables = f"{data_root}/odd"
    assert_same_rows(job(spark, tables), sql, tables)


def test_dedup_stream_keeps_each_message_once(spark, data_root):
    tables = f"{data_root}/odd"
    out = P.dedup_result_stream(spark, tables)
    raw = P.exam_results(spark, tables)
    assert out.count() == raw.select("result_id").distinct().count()
    assert out.exceptAll(raw.dropDuplicates(["result_id"])).count() == 0
