"""Scanning delivered text files gives the same records as the line table."""

from __future__ import annotations

import os

from tests.fixtures import SMALL_EXAMS, lines
from unistats.operators.exam_records import ingest_exam_records
from unistats.operators.exam_records import exam_sittings
from unistats.operators.grades import grade_stats
from unistats.operators.publication_records import ingest_publication_records
from unistats.plans import exams
from unistats.sources.tables import read_text_lines


def test_text_files_ingest_like_the_table(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    # Made-up delivery files with CRLF line ends and no final newline.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("\r\n".join(SMALL_EXAMS[:2]))
    with open(os.path.join(folder, "b.txt"), "w", newline="") as f:
        f.write("\r\n".join(SMALL_EXAMS[2:]))
    scanned = read_text_lines(spark, folder)
    assert scanned.count() == len(SMALL_EXAMS)
    assert {r.source_file.rsplit("/", 1)[-1] for r in scanned.select("source_file").collect()} == {"a.txt", "b.txt"}
    from_files = sorted((r.student, [tuple(e) for e in r.exams]) for r in ingest_exam_records(scanned).collect())
    from_table = sorted(
        (r.student, [tuple(e) for e in r.exams]) for r in ingest_exam_records(lines(spark, SMALL_EXAMS)).collect()
    )
    assert from_files == from_table
