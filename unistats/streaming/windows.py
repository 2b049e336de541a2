"""Exam results per day and subject, in event-time windows that close after a grace period.

Spark's own watermark drops rows that arrive after a newer one, whatever their
times say. Here only a message's own times make it late, so each batch stores the
messages that count and then emits windows itself: those that the batch closes,
and closed ones that it changes. When the stream ends, the open ones are emitted as they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from unistats.operators import feed
from unistats.streaming.feed import append_new_results, period_of, read_feed_stream, start_query, stored_results
from unistats.streaming.tables import DAY, PartedTable, read_written, utc_day, write_batch

EMITTED = "day DATE, subject STRING, n_results BIGINT, avg_grade DOUBLE, at_end BOOLEAN, batch_id BIGINT"
_KEY = ["_day", "subject"]


def _progress(spark: SparkSession, output: str) -> PartedTable:
    """One row: the last day whose window is closed, and the batch that said so."""
    return PartedTable(spark, f"{output}/progress", "closed INT, batch BIGINT")


def _emit(messages: DataFrame, output: str, batch_id: int, at_end: bool) -> None:
    counted = messages.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n_results"), F.avg(F.col("grade_text").try_cast("int")).alias("avg_grade"))
    rows = counted.select(F.date_from_unix_date("_day").alias("day"), "subject", "n_results", "avg_grade", F.lit(at_end).alias("at_end"))
    write_batch(rows, f"{output}/windows", batch_id, "at_end")


def start_daily_windows(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    grace_days: int = 30,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Emit results and mean grade per exam day and subject below ``output``, each once its window has closed.

    Only good ``add`` messages count. A message is late, and not counted, when it
    was recorded more than ``grace_days`` after the end of its UTC day, whatever
    else has arrived before it. A window closes when a message recorded later than that
    arrives; a message that still counts afterwards has it emitted anew.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session, progress = batch.sparkSession, _progress(batch.sparkSession, output)
        before = progress.read(before=batch_id).first()
        closed = before.closed if before else None
        newest = batch.agg(F.max(F.unix_micros("recorded_at"))).first()[0]
        now = max(x for x in (closed, (newest - 1) // DAY - 1 - grace_days if newest is not None else None, -(1 << 31)) if x is not None)

        good = batch.where(feed.feed_problem().isNull() & (F.col("action") == "add"))
        on_time = good.where(F.unix_micros("recorded_at") <= (utc_day("held_at") + 1 + grace_days) * F.lit(DAY))
        append_new_results(on_time, f"{output}/messages", batch_id, by="held_at")

        stored = stored_results(session, f"{output}/messages").where(F.col("batch_id") <= batch_id).withColumn("_day", utc_day("held_at"))
        fresh = stored.where((F.col("batch_id") == batch_id) & (F.col("_day") <= now))
        periods = [row.period for row in fresh.select("period").distinct().collect()]
        closes = F.col("_day") <= now
        touched = F.col("period").isin(periods)
        if closed is not None:
            closes = closes & (F.col("_day") > closed)
            touched = touched | (F.col("period") >= period_of(F.lit(closed)))
            stored = stored.where(touched)
        changed = stored.where(closes).select(*_KEY).unionByName(fresh.select(*_KEY)).distinct()
        _emit(stored.join(changed, _KEY, "left_semi"), output, batch_id, at_end=False)
        progress.replace(session.createDataFrame([(now, batch_id, 0)], "closed INT, batch BIGINT, part INT"), [0], batch_id)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    return start_query(stream.writeStream.foreachBatch(apply_batch), checkpoint, available_now)


def emit_open_windows(spark: SparkSession, output: str) -> None:
    """Emit the windows that are still open once the stream has ended; a later run may go on with them."""
    progress = _progress(spark, output).read().first()
    if progress:
        stored = stored_results(spark, f"{output}/messages").withColumn("_day", utc_day("held_at"))
        _emit(stored.where(F.col("_day") > progress.closed), output, progress.batch, at_end=True)


def emitted_windows(spark: SparkSession, output: str) -> DataFrame:
    """Everything that was emitted, in the order of ``batch_id`` and ``at_end``."""
    return read_written(spark, f"{output}/windows", EMITTED)


def read_daily_windows(spark: SparkSession, output: str) -> DataFrame:
    """(day, subject, n_results, avg_grade): every window as it was emitted last."""
    last = F.max_by(F.struct("n_results", "avg_grade"), F.struct("batch_id", "at_end")).alias("last")
    return emitted_windows(spark, output).groupBy("day", "subject").agg(last).select("day", "subject", "last.*")
