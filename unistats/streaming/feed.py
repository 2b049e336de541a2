"""Streaming jobs over the exam result feed.

The feed is read with an explicit schema from a folder (or glob) of Parquet
files. Every job keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off; outputs are written so that replaying a micro-batch
(after a failure between writing and committing it) changes nothing:

* the deduplicated feed goes to Spark's file sink, which commits each batch
  exactly once through its metadata log;
* the other jobs write each batch's rows into a ``batch_id=<n>`` partition with
  dynamic partition overwrite, so a replay replaces its own earlier attempt.

Current grades are a table of each sitting's last message, cut into parts by
subject and term. A batch reads the parts it touches, applies its messages and
writes these parts anew. Annulled sittings stay in the table, so that older news
cannot revive them, and are left out on reading. Statistics are kept in a table
with the same parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unistats.operators import feed
from unistats.operators.relational import top_with_ties
from unistats.sources.tables import EXAM_RESULTS_SCHEMA
from unistats.streaming.tables import PartedTable, read_written, utc_day, write_batch

GRADE_COLUMNS = [*feed.SITTING_KEY, "recorded_at", "result_id", "action", "grade"]
GRADES_SCHEMA = (
    "student STRING, subject STRING, term STRING, held_at TIMESTAMP, recorded_at TIMESTAMP, "
    "result_id BIGINT, action STRING, grade INT"
)
STATS_SCHEMA = (
    "subject STRING, term STRING, n_sittings BIGINT, sum_grade BIGINT, max_grade INT, min_grade INT, avg_grade DOUBLE"
)
QUARANTINE_SCHEMA = "result_id BIGINT, action STRING, reason STRING, recorded_at TIMESTAMP, batch_id BIGINT"
HISTORY_COLUMNS = ["result_id", *feed.SITTING_KEY, "action", "grade", "recorded_at"]
HISTORY_SCHEMA = (
    "result_id BIGINT, student STRING, subject STRING, term STRING, held_at TIMESTAMP, action STRING, grade INT, "
    "recorded_at TIMESTAMP, valid_to TIMESTAMP"
)
#: Deduplicated messages are stored by periods of so many days, to keep files large.
_PERIOD_DAYS = 30


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result feed as a stream from a folder or glob of Parquet files."""
    reader = spark.readStream.schema(EXAM_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_query(writer, checkpoint: str, available_now: bool, output: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output) if output else writer.start()


def stored_results(spark: SparkSession, path: str) -> DataFrame:
    """Messages written by :func:`append_new_results`, with their ``period`` and ``batch_id``."""
    return read_written(spark, path, f"{EXAM_RESULTS_SCHEMA}, period int, batch_id long")


def period_of(day: Column) -> Column:
    """The period under which messages of a day are stored."""
    return F.floor(day / _PERIOD_DAYS).cast("int")


def append_new_results(batch: DataFrame, path: str, batch_id: int, by: str = "recorded_at") -> None:
    """Add the messages of a batch that ``path`` does not hold yet, stored by periods of the time ``by``.

    Copies of a message carry the same times, so only the periods that the batch
    touches are searched. A batch that runs again replaces its own rows.
    """
    new = batch.dropDuplicates(["result_id"]).withColumn("period", period_of(utc_day(by)))
    periods = [row.period for row in new.select("period").distinct().collect()]
    held = stored_results(batch.sparkSession, path).where(F.col("period").isin(periods) & (F.col("batch_id") < batch_id))
    fresh = new.join(held.select("period", "result_id"), ["period", "result_id"], "left_anti")
    write_batch(fresh, path, batch_id, "period")


def start_result_dedup(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct result_id of the feed exactly once to ``output``, however late it arrives."""
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, number: append_new_results(batch, output, number))
    return start_query(writer, checkpoint, available_now)


def read_deduplicated_results(spark: SparkSession, output: str) -> DataFrame:
    """The committed output of :func:`start_result_dedup`."""
    return stored_results(spark, output).drop("period", "batch_id")


def read_current_grades(spark: SparkSession, grades: str) -> DataFrame:
    """The current grade of every sitting, from the table kept by :func:`start_current_grades`."""
    return feed.present_sittings(PartedTable(spark, grades, GRADES_SCHEMA).read())


def _stats_of_parts(latest: DataFrame) -> DataFrame:
    """Per (subject, term): sittings, grade sum, highest, lowest and mean current grade; those without sittings too."""
    n, grade = F.count(F.when(F.col("action") != "void", 1)), F.when(F.col("action") != "void", F.col("grade"))
    return latest.groupBy("part", "subject", "term").agg(
        n.alias("n_sittings"), F.sum(grade).cast("bigint").alias("sum_grade"),
        F.max(grade).alias("max_grade"), F.min(grade).alias("min_grade"), F.avg(grade).alias("avg_grade"),
    )


def start_current_grades(
    spark: SparkSession,
    source: str,
    grades: str,
    quarantine: str,
    stats: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    refresh_stats: bool = True,
    parts: int = 64,
) -> StreamingQuery:
    """Apply the feed batch by batch: quarantine bad messages, update current grades and statistics.

    ``parts`` is the number of parts of the grades table and must stay the same
    for one table. With ``refresh_stats`` off, no statistics are written. A copy
    re-sent in a later batch cannot change a sitting's last message, so no
    result_id needs to be remembered.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    part = F.pmod(F.xxhash64("subject", "term"), F.lit(parts)).cast("int")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        judged = feed.one_copy_per_result(batch).withColumn("reason", feed.feed_problem()).persist()
        try:
            bad = judged.where(F.col("reason").isNotNull()).select("result_id", "action", "reason", "recorded_at")
            write_batch(bad, quarantine, batch_id)
            good = judged.where(F.col("reason").isNull()).withColumn("grade", F.col("grade_text").try_cast("int"))
            update_grades(good.select(*GRADE_COLUMNS), batch_id)
        finally:
            judged.unpersist()

    def update_grades(good: DataFrame, batch_id: int) -> None:
        touched = [row.part for row in good.select(part.alias("part")).distinct().collect()]
        if not touched:
            return
        table = PartedTable(good.sparkSession, grades, GRADES_SCHEMA)
        latest = feed.latest_events(table.read(touched, before=batch_id).select(*GRADE_COLUMNS).unionByName(good))
        table.replace(latest.withColumn("part", part), touched, batch_id)
        if refresh_stats:
            fresh = _stats_of_parts(table.read(touched))
            PartedTable(good.sparkSession, stats, STATS_SCHEMA).replace(fresh, touched, batch_id)

    return start_query(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def start_grade_history(
    spark: SparkSession,
    source: str,
    history: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    parts: int = 64,
) -> StreamingQuery:
    """Keep all good messages with the time when the next one of their sitting ended them.

    Students are dealt to ``parts`` parts, which must stay the same for one table.
    A batch writes the parts it touches anew, so messages may arrive in any order
    and more than once.
    """
    part = F.pmod(F.xxhash64("student"), F.lit(parts)).cast("int")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        good = feed.good_results(batch).select(*HISTORY_COLUMNS, part.alias("part")).persist()
        try:
            touched = [row.part for row in good.select("part").distinct().collect()]
            if touched:
                table = PartedTable(batch.sparkSession, history, HISTORY_SCHEMA)
                known = table.read(touched, before=batch_id).select(*HISTORY_COLUMNS, "part").unionByName(good).distinct()
                table.replace(feed.with_end(known), touched, batch_id)
        finally:
            good.unpersist()

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def read_grade_history(spark: SparkSession, history: str) -> DataFrame:
    """Every grade of every sitting with its time of validity, from the table kept by :func:`start_grade_history`."""
    return feed.grade_versions(PartedTable(spark, history, HISTORY_SCHEMA).read())


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Quarantined messages written by :func:`start_current_grades`, one row per result_id."""
    return read_written(spark, quarantine, QUARANTINE_SCHEMA).drop("batch_id").dropDuplicates(["result_id"])


def latest_grade_stats(spark: SparkSession, stats: str) -> DataFrame:
    """The statistics table without (subject, term) groups whose sittings were all annulled."""
    return PartedTable(spark, stats, STATS_SCHEMA).read().where("n_sittings > 0").select(
        "subject", "term", "n_sittings", "max_grade", "min_grade", "avg_grade", "sum_grade"
    )


def best_average_from_stats(stats: DataFrame, min_exams: int = 3000) -> DataFrame:
    """Subjects tied for the best mean current grade among those with enough sittings."""
    per_subject = stats.groupBy("subject").agg(
        F.sum("n_sittings").alias("_n"), (F.sum("sum_grade") / F.sum("n_sittings")).cast("double").alias("avg_grade")
    )
    return top_with_ties(per_subject.where(F.col("_n") >= min_exams), "avg_grade").select("subject", "avg_grade")
