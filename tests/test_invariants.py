"""Invariants: partitioning does not change answers, ties agree with ranks, text round-trips."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.fixtures import lines
from unistats.operators import exam_records as er
from unistats.operators import grades as gr
from unistats.operators.relational import top_with_ties
from unistats.plans import exams as E


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_answers_do_not_depend_on_partitioning(spark, odd_dir):
    raw = E.exam_lines(spark, odd_dir)
    shuffled = raw.repartition(13, "line").sortWithinPartitions(F.rand(5))
    for job in (gr.grade_stats, gr.grade_histogram, gr.subject_grade_quantiles):
        assert rows(job(er.exam_sittings(raw))) == rows(job(er.exam_sittings(shuffled)))
    assert rows(gr.busiest_subject(er.ingest_exam_records(shuffled), "12", "8")) == rows(
        gr.busiest_subject(er.ingest_exam_records(raw), "12", "8")
    )


def test_top_with_ties_equals_rank_one(spark, odd_dir):
    counts = gr.term_subject_counts(E.records(spark, odd_dir), "1", "8")
    ranked = counts.withColumn("_r", F.rank().over(Window.orderBy(F.col("n_exams").desc())))
    assert rows(top_with_ties(counts, "n_exams")) == rows(ranked.where("_r = 1").drop("_r"))
    summary = gr.grade_stats(E.sittings(spark, odd_dir))
    ranked = summary.withColumn("_r", F.rank().over(Window.orderBy(F.col("avg_grade").desc())))
    assert rows(top_with_ties(summary, "avg_grade")) == rows(ranked.where("_r = 1").drop("_r"))


def test_min_mean_max_order(spark, odd_dir):
    summary = gr.grade_stats(E.sittings(spark, odd_dir))
    assert summary.where(~((F.col("min_grade") <= F.col("avg_grade")) & (F.col("avg_grade") <= F.col("max_grade")))).count() == 0


def test_rendered_lines_parse_back_to_the_same_records(spark, odd_dir):
    records = E.records(spark, odd_dir)
    rendered = er.render_exam_lines(records).select(
        "line_id",
        F.lit("rendered").alias("source_file"),
        F.lit(1).alias("line_no"),
        "line",
        F.current_timestamp().alias("loaded_at"),
    )
    again = er.ingest_exam_records(rendered)
    assert er.exam_line_quarantine(rendered).count() == 0
    assert rows(again) == rows(records)


def test_round_trip_edge_records(spark):
    # Made-up lines whose records are awkward to write back.
    texts = ["", "s", "s\r\r", "\r", "s\t;c,,08;,t,+7,x", "s\t\tignored"]
    records = er.ingest_exam_records(lines(spark, texts))
    rendered = er.render_exam_lines(records).select(
        "line_id", F.lit("f").alias("source_file"), F.lit(1).alias("line_no"), "line",
        F.current_timestamp().alias("loaded_at"),
    )
    assert rows(er.ingest_exam_records(rendered)) == rows(records)
