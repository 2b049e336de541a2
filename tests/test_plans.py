"""Plan shape: no Python UDFs, pruned scans, partial aggregation, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest
from unistats.plans import exams as E
from unistats.plans import feed as F
from unistats.plans import publications as P


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_grade_stats_reads_only_the_line_column_and_aggregates_partially(spark, sf001):
    text = plan_text(E.grade_stats(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text
    assert "partial_max" in text and "partial_count" in text


def test_parse_is_not_copied_into_filters(spark, sf001):
    text = plan_text(E.exam_sittings(spark, sf001))
    filters = [line for line in text.splitlines() if line.startswith("Condition")]
    assert filters and all("transform" not in line for line in filters)


def test_top_with_ties_is_a_broadcast_semi_join(spark, sf001):
    text = plan_text(E.best_average_subjects(spark, sf001, 100))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Window" not in text


def test_feed_filters_reach_the_scan(spark, sf001):
    text = plan_text(F.late_results(spark, sf001))
    scan = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert scan and "EqualTo(action,add)" in scan[0]


def test_correction_rates_read_three_columns(spark, sf001):
    text = plan_text(F.correction_rates(spark, sf001))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<result_id:bigint,action:string,office:string>"]


def test_building_the_latency_plan_runs_no_job(spark, sf001):
    spark.sparkContext.setJobGroup("latency-plan", "building a plan")
    F.result_arrival_latency(spark, sf001)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("latency-plan")
    spark.sparkContext.setJobGroup("tests", "other tests")
    assert list(jobs) == []


def test_recommendation_shuffles_only_lines_that_share_a_member(spark, sf001):
    text = plan_text(P.recommend_collaborators(spark, sf001))
    main = text.split("===== Subqueries =====")[0]
    assert "BroadcastHashJoin" in main and "SortMergeJoin" not in main
