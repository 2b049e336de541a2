"""Result-feed jobs: read ``exam_results`` from a tables folder and answer one question.

Batch jobs return lazy DataFrames. Streaming jobs read the feed as a stream,
run it to completion (``availableNow``) with their checkpoint and output below
a fresh folder under the session's ``spark.checkpoint.dir``, and return the
resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unistats.operators import feed
from unistats.operators.identifiers import identifier_spellings as spellings
from unistats.operators.identifiers import identifier_uses
from unistats.plans.exams import sittings
from unistats.plans.publications import records
from unistats.session import work_dir
from unistats.sources.tables import read_exam_results, table_path
from unistats.streaming import feed as streams
from unistats.streaming import windows


def exam_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw ``exam_results`` feed."""
    return read_exam_results(spark, table_path(tables_dir, "exam_results"))


def feed_source(tables_dir: str) -> str:
    """Stream source for the feed table.

    File-stream sources watch a folder or a glob; a single table file is
    watched through a glob that matches exactly that file.
    """
    path = table_path(tables_dir, "exam_results")
    return f"{path[:-1]}[{path[-1]}]"


def result_feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that cannot be applied, with the reason."""
    return feed.result_feed_quarantine(exam_results(spark, tables_dir))


def current_grades_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current grade of every sitting, computed in one batch pass over the feed."""
    return feed.current_grades(exam_results(spark, tables_dir))


def late_results(spark: SparkSession, tables_dir: str, max_delay_days: int = 14) -> DataFrame:
    """Results recorded long after the exam was held."""
    return feed.late_results(exam_results(spark, tables_dir), max_delay_days)


def result_arrival_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact recording-delay percentiles per records office."""
    return feed.result_arrival_latency(exam_results(spark, tables_dir))


def office_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results held but not yet recorded at the end of each week, per office."""
    return feed.office_backlog(exam_results(spark, tables_dir))


def correction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of results each office later corrects or annuls."""
    return feed.correction_rates(exam_results(spark, tables_dir))


def yearly_grade_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean current grade per subject and exam year, with the yearly change."""
    return feed.yearly_grade_trend(current_grades_batch(spark, tables_dir))


def subject_retake_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sittings per subject and exam term that are retakes."""
    return feed.subject_retake_rates(current_grades_batch(spark, tables_dir))


def export_exam_record_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish current grades as exam record text files and list the students whose lines they hold."""
    folder = work_dir(spark, "exam_record_files")
    write_exam_record_files(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/exam_record_lines")


def write_exam_record_files(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write text files (``exam_lines.txt``), their lines as a table, and the sittings that the format cannot hold."""
    current = current_grades_batch(spark, tables_dir)
    feed.exam_record_lines(current).write.parquet(f"{out_dir}/exam_record_lines")
    spark.read.parquet(f"{out_dir}/exam_record_lines").select("line").write.text(f"{out_dir}/exam_lines.txt")
    feed.unprintable_sittings(current).write.parquet(f"{out_dir}/unprintable_sittings")


def identifier_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Students, subjects and researchers that occur in several spellings, with the usual one."""
    uses = identifier_uses(sittings(spark, tables_dir), exam_results(spark, tables_dir), records(spark, tables_dir))
    return spellings(uses)


def grade_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grade that each sitting has had and when it was valid, kept in a table by streaming the feed."""
    root = work_dir(spark, "grade_history")
    streams.start_grade_history(spark, feed_source(tables_dir), f"{root}/history", f"{root}/checkpoint").awaitTermination()
    return streams.read_grade_history(spark, f"{root}/history")


def running_student_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each student's running mean grade over their current sittings."""
    return feed.running_student_average(current_grades_batch(spark, tables_dir))


def results_vs_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed grades reconciled with exam-line grades per student, subject and term."""
    return feed.results_vs_records(sittings(spark, tables_dir), current_grades_batch(spark, tables_dir))


def dedup_result_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed read as a stream with re-sent copies dropped, each message once."""
    root = work_dir(spark, "dedup_result_stream")
    query = streams.start_result_dedup(spark, feed_source(tables_dir), f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return streams.read_deduplicated_results(spark, f"{root}/out")


def _run_current_grades(spark: SparkSession, tables_dir: str, job: str, refresh_stats: bool = True) -> str:
    root = work_dir(spark, job)
    query = streams.start_current_grades(
        spark,
        feed_source(tables_dir),
        grades=f"{root}/grades",
        quarantine=f"{root}/quarantine",
        stats=f"{root}/stats",
        checkpoint=f"{root}/checkpoint",
        refresh_stats=refresh_stats,
    )
    query.awaitTermination()
    return root


def current_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current grade of every sitting, kept in a table by streaming the feed."""
    root = _run_current_grades(spark, tables_dir, "current_grades", refresh_stats=False)
    return streams.read_current_grades(spark, f"{root}/grades")


def stream_grade_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade statistics per subject and term, refreshed after every streamed batch."""
    root = _run_current_grades(spark, tables_dir, "stream_grade_stats")
    return streams.latest_grade_stats(spark, f"{root}/stats").drop("sum_grade")


def stream_best_average_subjects(spark: SparkSession, tables_dir: str, min_exams: int = 3000) -> DataFrame:
    """Best-mean subjects with enough current sittings, from the streamed statistics."""
    root = _run_current_grades(spark, tables_dir, "stream_best_average_subjects")
    return streams.best_average_from_stats(streams.latest_grade_stats(spark, f"{root}/stats"), min_exams)


def daily_sittings_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results and mean grade per subject and exam day, in event-time windows that close after a grace period."""
    root = work_dir(spark, "daily_sittings_by_subject")
    windows.start_daily_windows(spark, feed_source(tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    windows.emit_open_windows(spark, f"{root}/out")
    return windows.read_daily_windows(spark, f"{root}/out")
