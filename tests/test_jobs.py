"""Incremental loading and the text report sink, on small made-up inputs."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tests.fixtures import lines
from unistats.operators.exam_records import exam_sittings
from unistats.plans import incremental
from unistats.plans.incremental import load_new_exam_files, read_sittings
from unistats.sources.reports import write_report


def _delivery(spark, files):
    rows, line_id = [], 0
    for day, (name, texts) in enumerate(files):
        for no, text in enumerate(texts, start=1):
            line_id += 1
            rows.append((line_id, name, no, text, datetime.datetime(2024, 1, 1 + day)))
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string, loaded_at timestamp")


FILES = [
    ("a.txt", ["s1\tx,1,8;y,1,9", "s2\tx,1,7", "\t"]),
    ("b.txt", ["s3\tz,2,10", "s1\tx,2,6;bad"]),
    ("c.txt", ["s4\ty,3,08", "s5"]),
]


def test_incremental_runs_equal_one_full_load(spark, scratch):
    everything = _delivery(spark, FILES)
    targets = dict(sittings=f"{scratch}/s", quarantine=f"{scratch}/q", ledger=f"{scratch}/l")
    day = F.dayofmonth("loaded_at")
    assert load_new_exam_files(spark, everything.where(day <= 1), run_id="1", **targets) == 1
    assert load_new_exam_files(spark, everything.where(day <= 2), run_id="2", **targets) == 1
    assert load_new_exam_files(spark, everything.where(day <= 2), run_id="2b", **targets) == 0
    # A run that wrote its data but stopped before the ledger: its files are loaded again.
    load_new_exam_files(spark, everything, run_id="stopped", sittings=targets["sittings"],
                        quarantine=targets["quarantine"], ledger=f"{scratch}/lost-ledger")
    assert load_new_exam_files(spark, everything, run_id="3", **targets) == 1
    got = sorted(map(tuple, read_sittings(spark, targets["sittings"]).collect()))
    want = sorted(map(tuple, exam_sittings(everything).collect()))
    assert got == want and len(got) == 5
    quarantined = spark.read.parquet(targets["quarantine"]).select("line_id", "reason").collect()
    assert sorted(map(tuple, quarantined)) == [(3, "only_tabs"), (5, "short_entry")]


def test_large_files_are_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "LINES_PER_TASK", 10)
    everything = _delivery(spark, [("large.txt", [f"s{i}\tx,1,8" for i in range(100)]), ("small.txt", ["s\tx,1,7"])])
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        load_new_exam_files(spark, everything, f"{scratch}/s", f"{scratch}/q", f"{scratch}/l", "1")
    finally:
        spark.conf.set(coalesce, before)
    written = spark.read.parquet(f"{scratch}/s").select("source_file", F.input_file_name()).collect()
    large, small = ([part for name, part in written if name == file] for file in ("large.txt", "small.txt"))
    assert len(large) == 100 and len(set(large)) > 1 and len(small) == 1


def test_small_files_share_folders_and_a_stopped_run_is_replaced(spark, scratch):
    everything = _delivery(spark, [(f"{i}.txt", [f"s{i}\tx,1,8", "\t"]) for i in range(25)])
    targets = dict(sittings=f"{scratch}/s", quarantine=f"{scratch}/q")
    day = F.dayofmonth("loaded_at")
    assert load_new_exam_files(spark, everything.where(day <= 10), ledger=f"{scratch}/l", run_id="1", **targets) == 10
    # Stopped before the ledger; the next run gets fewer files, and the last one all.
    load_new_exam_files(spark, everything.where(day > 10), ledger=f"{scratch}/lost-ledger", run_id="stopped", **targets)
    assert load_new_exam_files(spark, everything.where(day <= 20), ledger=f"{scratch}/l", run_id="2", **targets) == 10
    assert load_new_exam_files(spark, everything, ledger=f"{scratch}/l", run_id="3", **targets) == 5
    for path, lines_of in ((targets["sittings"], 1), (targets["quarantine"], 0)):
        rows = spark.read.parquet(path).select("line_id", F.regexp_extract(F.input_file_name(), "(.*)/", 1)).collect()
        assert sorted(line_id for line_id, _ in rows) == [i for i in range(1, 51) if i % 2 == lines_of]
        assert len({folder for _, folder in rows}) <= 3


def test_report_has_header_then_sorted_rows(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "name string, n int")
    write_report(df.repartition(3), f"{scratch}/r", "%s=%d", ["name", "n"], order_by=["name"], header="top")
    text = [r.value for r in spark.read.text(f"{scratch}/r").collect()]
    assert sorted(text) == sorted(["top", "a=1", "b=2", "c=3"])
    parts = sorted(spark.read.text(f"{scratch}/r").select(F.col("_metadata.file_name").alias("f"), "value")
                   .collect(), key=lambda r: r.f)
    assert [r.value for r in parts][0] == "top"


def test_report_empty_message(spark, scratch):
    empty = spark.createDataFrame([], "name string, n int")
    write_report(empty, f"{scratch}/e", "%s=%d", ["name", "n"], empty_message="nothing found")
    assert [r.value for r in spark.read.text(f"{scratch}/e").collect()] == ["nothing found"]


def test_ingest_jobs_write_all_tables(spark, scratch, data_root):
    from unistats.plans import exams, outputs, publications

    tables = f"{data_root}/odd"
    paths = outputs.write_exam_ingest(spark, tables, f"{scratch}/exams")
    assert spark.read.parquet(paths["exam_sittings"]).count() == exams.exam_sittings(spark, tables).count()
    assert spark.read.parquet(paths["exam_line_quarantine"]).count() == exams.exam_line_quarantine(spark, tables).count()
    assert spark.read.parquet(paths["exam_records"]).count() == exams.ingest_exam_records(spark, tables).count()
    paths = outputs.write_publication_ingest(spark, tables, f"{scratch}/pubs")
    assert spark.read.parquet(paths["paper_memberships"]).count() == publications.paper_memberships(spark, tables).count()
