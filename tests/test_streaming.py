"""Streaming jobs over a made-up feed delivered as several files, with a stop and resume."""

from __future__ import annotations

import datetime as dt
import os

from tests.fixtures import results
from unistats.operators import feed
from unistats.plans import feed as jobs
from unistats.streaming import feed as streams
from unistats.streaming import windows
from unistats.streaming.tables import PartedTable


def T(day, hour=0):
    return dt.datetime(2023, 6, day, hour)


# Made-up feed messages: (result_id, student, subject, term, grade_text, action, held_at, recorded_at, office)
FILES = [
    [
        (1, "s1", "a", "6", "7", "add", T(1, 9), T(2), "SO-01"),
        (2, "s2", "a", "6", "9", "add", T(1, 9), T(2, 1), "SO-01"),
        (3, "s3", "b", "6", "x", "add", T(1, 9), T(2, 2), "SO-02"),
    ],
    [
        (4, "s1", "a", "6", "8", "fix", T(1, 9), T(3), "SO-01"),
        (2, "s2", "a", "6", "9", "add", T(1, 9), T(2, 1), "SO-01"),
        (5, "s2", "a", "6", None, "void", T(1, 9), T(3, 1), "SO-01"),
        (6, None, "b", "6", "6", "add", T(1, 9), T(3, 2), "SO-02"),
    ],
    [
        (7, "s2", "a", "6", "10", "add", T(1, 9), T(4), "SO-01"),
        (8, "s4", "b", "6", "6", "add", T(2, 9), T(4, 1), "SO-02"),
        (9, "s5", "b", "6", "7", "add", T(2, 9), T(4, 2), "SO-03"),
    ],
    [
        (10, "s5", "b", "6", None, "void", T(2, 9), T(5), "SO-03"),
        (11, "s6", "c", "7", "9", "add", T(1, 9), T(5, 1), "SO-03"),
        (12, "s6", "c", "7", "9", "add", T(8, 9), dt.datetime(2023, 8, 1), "SO-03"),
    ],
]


def _write_files(spark, folder, files):
    for i, rows in enumerate(files):
        results(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def test_grades_stream_survives_stop_and_matches_batch(spark, scratch):
    source = f"{scratch}/feed"
    _write_files(spark, source, FILES[:2])
    paths = dict(
        grades=f"{scratch}/grades", quarantine=f"{scratch}/q", stats=f"{scratch}/stats", checkpoint=f"{scratch}/ck"
    )
    glob = f"{source}/*/*.parquet"
    streams.start_current_grades(spark, glob, max_files_per_trigger=1, **paths).awaitTermination()
    _write_files(spark, source, FILES)
    streams.start_current_grades(spark, glob, max_files_per_trigger=1, **paths).awaitTermination()

    everything = results(spark, [r for rows in FILES for r in rows])
    want = sorted(map(tuple, feed.current_grades(everything).collect()))
    got = sorted(map(tuple, streams.read_current_grades(spark, paths["grades"]).collect()))
    assert got == want
    assert [(r[0], r[4]) for r in want] == [("s1", 8), ("s2", 10), ("s4", 6), ("s6", 9), ("s6", 9)]

    stats = {(r.subject, r.term): tuple(r)[2:6] for r in streams.latest_grade_stats(spark, paths["stats"]).collect()}
    assert stats == {("a", "6"): (2, 10, 8, 9.0), ("b", "6"): (1, 6, 6, 6.0), ("c", "7"): (2, 9, 9, 9.0)}
    bad = sorted((r.result_id, r.reason) for r in streams.read_quarantine(spark, paths["quarantine"]).collect())
    assert bad == [(3, "bad_grade"), (6, "missing_key")]
    best = streams.best_average_from_stats(streams.latest_grade_stats(spark, paths["stats"]), 2)
    assert sorted(map(tuple, best.collect())) == [("a", 9.0), ("c", 9.0)]


def test_best_average_job_runs_over_a_whole_feed(spark, scratch):
    results(spark, [r for rows in FILES for r in rows]).coalesce(1).write.parquet(f"{scratch}/exam_results.parquet")
    best = jobs.stream_best_average_subjects(spark, scratch, min_exams=2).collect()
    assert sorted(map(tuple, best)) == [("a", 9.0), ("c", 9.0)]


def test_feeds_without_good_messages_give_empty_tables(spark, scratch):
    # Made-up feeds: one without messages, one with a bad message only.
    for name, rows in {"empty": [], "bad": [FILES[0][2]]}.items():
        results(spark, rows).coalesce(1).write.parquet(f"{scratch}/{name}/feed/exam_results.parquet")
        paths = {key: f"{scratch}/{name}/{key}" for key in ("grades", "quarantine", "stats", "checkpoint")}
        source = f"{scratch}/{name}/feed/*/*.parquet"
        streams.start_current_grades(spark, source, **paths).awaitTermination()
        assert streams.read_current_grades(spark, paths["grades"]).count() == 0
        stats = streams.latest_grade_stats(spark, paths["stats"])
        assert stats.count() == 0 and streams.best_average_from_stats(stats, 1).count() == 0
        assert streams.read_quarantine(spark, paths["quarantine"]).count() == len(rows)


def test_dedup_stream_drops_later_copies(spark, scratch):
    source = f"{scratch}/feed"
    _write_files(spark, source, FILES)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    streams.start_result_dedup(spark, f"{source}/*/*.parquet", out, ck, max_files_per_trigger=1).awaitTermination()
    ids = sorted(r.result_id for r in streams.read_deduplicated_results(spark, out).collect())
    assert ids == list(range(1, 13))


def test_daily_windows_count_on_time_adds(spark, scratch):
    source = f"{scratch}/feed"
    _write_files(spark, source, FILES)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    windows.start_daily_windows(spark, f"{source}/*/*.parquet", out, ck, max_files_per_trigger=1).awaitTermination()
    windows.emit_open_windows(spark, out)
    got = sorted(map(tuple, windows.read_daily_windows(spark, out).collect()))
    assert got == [
        (dt.date(2023, 6, 1), "a", 3, 26 / 3),
        (dt.date(2023, 6, 1), "c", 1, 9.0),
        (dt.date(2023, 6, 2), "b", 2, 6.5),
    ]


def test_messages_far_out_of_order_are_kept_once(spark, scratch):
    """A made-up feed whose second file holds older news, a copy, and one result that is truly late."""

    def message(number, held, recorded):
        utc = dt.timezone.utc
        return (number, "s", "a", "1", "8", "add", held.replace(tzinfo=utc), recorded.replace(tzinfo=utc), "SO-01")

    day = dt.datetime
    files = [
        [message(1, day(2024, 5, 1, 23, 59), day(2024, 5, 2))],
        [message(2, day(2024, 1, 1), day(2024, 1, 31)), message(1, day(2024, 5, 1, 23, 59), day(2024, 5, 2))],
        [message(3, day(2024, 1, 1), day(2024, 2, 2)), message(4, day(2024, 1, 1), day(2024, 1, 2))],
    ]
    for i, rows in enumerate(files):
        results(spark, rows).coalesce(1).write.parquet(f"{scratch}/feed/{i}")
    source, once = f"{scratch}/feed/*/*.parquet", {"max_files_per_trigger": 1}
    streams.start_result_dedup(spark, source, f"{scratch}/a", f"{scratch}/ca", **once).awaitTermination()
    assert sorted(r.result_id for r in streams.read_deduplicated_results(spark, f"{scratch}/a").collect()) == [1, 2, 3, 4]
    windows.start_daily_windows(spark, source, f"{scratch}/b", f"{scratch}/cb", **once).awaitTermination()
    windows.emit_open_windows(spark, f"{scratch}/b")
    assert {(str(r.day), r.n_results) for r in windows.read_daily_windows(spark, f"{scratch}/b").collect()} == {("2024-05-01", 1), ("2024-01-01", 2)}
    assert streams.read_deduplicated_results(spark, f"{scratch}/none").count() == 0


def test_windows_are_emitted_when_closed_corrected_and_at_the_end(spark, scratch):
    """Made-up messages: one window closes, is corrected by a row that still counts, and another stays open."""

    def message(number, held, recorded):
        return (number, "s", "a", "1", str(5 + number), "add", held, recorded, "SO-01")

    def day(month, n):
        return dt.datetime(2024, month, n, 12, tzinfo=dt.timezone.utc)

    files = [
        [message(1, day(1, 1), day(1, 3))],
        [message(2, day(3, 1), day(3, 2))],
        [message(3, day(1, 1), day(1, 20)), message(1, day(1, 1), day(1, 3))],
        [message(4, day(3, 1), day(3, 3))],
    ]

    def run(n):
        for i, rows in enumerate(files[:n]):
            results(spark, rows).coalesce(1).write.mode("ignore").parquet(f"{scratch}/feed/{i}")
        windows.start_daily_windows(spark, f"{scratch}/feed/*/*.parquet", f"{scratch}/o", f"{scratch}/c", max_files_per_trigger=1).awaitTermination()
        return sorted((r.batch_id, r.at_end, str(r.day), r.n_results, r.avg_grade) for r in windows.emitted_windows(spark, f"{scratch}/o").collect())

    assert run(1) == []
    closed = (1, False, "2024-01-01", 1, 6.0)
    assert run(2) == [closed]
    corrected = (2, False, "2024-01-01", 2, 7.0)
    assert run(3) == [closed, corrected]
    windows.emit_open_windows(spark, f"{scratch}/o")
    open_one = (2, True, "2024-03-01", 1, 7.0)
    assert run(4) == [closed, corrected, open_one]
    windows.emit_open_windows(spark, f"{scratch}/o")
    last = {(str(r.day), r.n_results, r.avg_grade) for r in windows.read_daily_windows(spark, f"{scratch}/o").collect()}
    assert last == {("2024-01-01", 2, 7.0), ("2024-03-01", 2, 8.0)}


def test_tables_of_very_many_parts_keep_two_versions(spark, scratch):
    parts = list(range(2000))
    table = PartedTable(spark, f"{scratch}/t", "value BIGINT")
    for batch in range(4):
        touched = parts if batch == 0 else parts[:3]
        rows = spark.range(len(touched)).selectExpr(f"id + {batch} AS value", "CAST(id AS INT) AS part")
        table.replace(rows, touched, batch)
    assert table.read().count() == 2000
    assert sorted(r.value for r in table.read([0, 1, 2]).collect()) == [3, 4, 5]
    assert sorted(r.value for r in table.read([0, 1, 1900], before=3).collect()) == [2, 3, 1900]
    table.replace(spark.createDataFrame([(9, 0)], "value BIGINT, part INT"), [0], 3)
    # The batch that ran again replaced its own attempt: parts 1 and 2 are as the batch before left them.
    assert sorted(r.value for r in table.read([0, 1, 2]).collect()) == [3, 4, 9]
    assert len(os.listdir(f"{scratch}/t/rows/part=0")) == 2


def test_a_large_part_is_written_by_several_tasks(spark, scratch):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "100000")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("id AS value", "CAST(id % 50 = 0 AS INT) AS part")
        PartedTable(spark, f"{scratch}/t", "value BIGINT").replace(rows, [0, 1], 0)
    finally:
        spark.conf.set(name, before)
    assert len([f for f in os.listdir(f"{scratch}/t/rows/part=0/slot=0") if f.endswith(".parquet")]) > 3
