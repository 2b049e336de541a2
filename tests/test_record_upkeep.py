"""Grade history, retakes, published record files, repaired records and identifier spellings."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.oracle import assert_same_rows
from unistats.operators import feed as fd
from unistats.operators.exam_records import exam_sittings
from unistats.operators.identifiers import identifier_spellings
from unistats.operators.publication_records import repaired_publication_records
from unistats.plans import exams
from unistats.plans import feed as P
from unistats.plans import publications
from unistats.streaming import feed as streams

CASES = [
    (P.subject_retake_rates, fd.SUBJECT_RETAKE_RATES_SQL),
    (P.grade_history, fd.GRADE_HISTORY_SQL),
    (P.export_exam_record_files, fd.EXAM_RECORD_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, which):
    tables = f"{data_root}/{which}"
    assert assert_same_rows(job(spark, tables), sql, tables) > 0


def test_history_does_not_depend_on_batches(spark, odd_dir, scratch):
    results = P.exam_results(spark, odd_dir)
    results.unionByName(results.limit(50)).repartition(5).write.parquet(f"{scratch}/feed")
    streams.start_grade_history(spark, f"{scratch}/feed", f"{scratch}/h", f"{scratch}/c", max_files_per_trigger=1).awaitTermination()
    assert_same_rows(streams.read_grade_history(spark, f"{scratch}/h"), fd.GRADE_HISTORY_SQL, odd_dir)


def test_published_files_read_back_as_the_same_sittings(spark, odd_dir, scratch):
    P.write_exam_record_files(spark, odd_dir, scratch)
    lines = exams.exam_lines(spark, scratch)
    back = exam_sittings(lines).select("student", "subject", "term", "grade")
    current = P.current_grades_batch(spark, odd_dir)
    out = spark.read.parquet(f"{scratch}/unprintable_sittings")
    want = current.join(out, fd.SITTING_KEY, "left_anti").select(*back.columns)
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0
    assert exams.exam_line_quarantine(spark, scratch).count() == 0


def test_repaired_records_agree_with_each_other(spark, odd_dir):
    authors, owners = defaultdict(set), set()
    for row in publications.records(spark, odd_dir).collect():
        owner = row.researcher.strip(" ")
        owners |= {owner} - {""}
        for paper in row.papers:
            named = {a.strip(" ") for a in paper.authors or []} - {""}
            if paper.paper_id and named:
                authors[paper.paper_id] |= named | ({owner} - {""})
    people = owners.union(*authors.values())
    want = {p: [(i, sorted(a)) for i, a in sorted(authors.items()) if p in a] for p in people}
    found = publications.repaired_publication_records(spark, odd_dir)
    assert found.inputFiles() and all("/repaired_publication_records/" in file for file in found.inputFiles())
    assert {r.researcher: [(p.paper_id, p.authors) for p in r.papers] for r in found.collect()} == want
    again = repaired_publication_records(found)
    assert again.exceptAll(found).count() == found.exceptAll(again).count() == 0


def test_spellings_share_the_usual_one(spark, odd_dir):
    rows = [("subject", "Math", 3), ("subject", "math ", 3), ("subject", "Art", 9), ("student", "MATH", 1)]
    uses = spark.createDataFrame(rows, "kind string, spelling string, n_uses long")
    found = {(r.kind, r.spelling, r.usual_spelling) for r in identifier_spellings(uses).collect()}
    assert found == {("subject", "Math", "Math"), ("subject", "math ", "Math")}

    counts = Counter()
    for row in exams.sittings(spark, odd_dir).collect():
        counts.update([("student", row.student), ("subject", row.subject)])
    for row in P.exam_results(spark, odd_dir).dropDuplicates(["result_id"]).collect():
        counts.update([("student", row.student), ("subject", row.subject)])
    for row in publications.records(spark, odd_dir).collect():
        counts.update([("researcher", row.researcher), *(("researcher", a) for p in row.papers for a in p.authors or [])])
    groups = Counter((kind, text.strip(" ").lower()) for kind, text in counts if text is not None)
    want = {(k, t): n for (k, t), n in counts.items() if t is not None and groups[k, t.strip(" ").lower()] > 1}
    assert {(r.kind, r.spelling): r.n_uses for r in P.identifier_spellings(spark, odd_dir).collect()} == want
