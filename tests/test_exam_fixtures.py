"""Exam ingest and grade queries on small made-up lines with known answers."""

from __future__ import annotations

import pytest

from tests.fixtures import SMALL_EXAMS, lines
from unistats.operators import exam_records as er
from unistats.operators import grades as gr


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def small(spark):
    return lines(spark, SMALL_EXAMS)


def test_grade_stats_small(spark, small):
    got = rows(gr.grade_stats(er.exam_sittings(small)))
    assert got == [
        ("art", "1", 6, 6, 6.0),
        ("art", "2", 9, 8, 8.5),
        ("law", "1", 10, 10, 10.0),
        ("law", "2", 7, 7, 7.0),
        ("math", "1", 9, 7, 23 / 3),
        ("math", "2", 10, 10, 10.0),
    ]


def test_grade_histogram_small(spark, small):
    got = rows(gr.grade_histogram(er.exam_sittings(small)))
    assert got == [
        ("art", "1", 2, 2, 0, 0, 0, 0),
        ("art", "2", 2, 0, 0, 1, 1, 0),
        ("law", "1", 1, 0, 0, 0, 0, 1),
        ("law", "2", 1, 0, 1, 0, 0, 0),
        ("math", "1", 3, 0, 2, 0, 1, 0),
        ("math", "2", 1, 0, 0, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    "term,grade,expected",
    [("1", "9", [("math", 2)]), ("2", "8", [("art", 1)]), ("1", "7", [("art", 2)]), ("3", "6", [])],
)
def test_busiest_subject_small(spark, small, term, grade, expected):
    assert rows(gr.busiest_subject(er.ingest_exam_records(small), term, grade)) == expected


@pytest.mark.parametrize("min_exams,expected", [(2, [("law", 8.5)]), (4, [("math", 8.25)]), (5, [])])
def test_best_average_small(spark, small, min_exams, expected):
    assert rows(gr.best_average_subjects(er.exam_sittings(small), min_exams)) == expected


def test_split_rules(spark):
    df = lines(spark, ["s\tc,t,7;", "s", "s\t", "s\tc,t,7,x\ty", "", "s\tc,t,7\r"])
    records = rows(er.ingest_exam_records(df).select("line_id", "student", "exams"))
    exams = {r[0]: [tuple(e) for e in r[2]] for r in records}
    assert exams == {
        1: [("c", "t", 7, "7")],
        2: [],
        3: [],
        4: [("c", "t", 7, "7")],
        5: [],
        6: [("c", "t", 7, "7")],
    }
    assert dict((r[0], r[1]) for r in records)[5] == ""


@pytest.mark.parametrize(
    "text,reason",
    [
        ("s\tc,t, 8", "bad_grade"),
        ("s\tc,t,8.0", "bad_grade"),
        ("s\tc,t,A", "bad_grade"),
        ("s\tc,t,", "short_entry"),
        ("s\tc,t", "short_entry"),
        ("s\tc,t,7;;c,t,8", "short_entry"),
        ("s\tc,t,2147483648", "bad_grade"),
        ("\t", "only_tabs"),
        ("\t\t\r", "only_tabs"),
        ("s\tc,t,x;d,u", "bad_grade"),
        ("s\td,u;c,t,x", "short_entry"),
    ],
)
def test_quarantine_reason(spark, text, reason):
    df = lines(spark, [text, "ok\tc,t,+8"])
    assert [(r.line_id, r.reason) for r in er.exam_line_quarantine(df).collect()] == [(1, reason)]
    good = er.exam_sittings(df).collect()
    assert [(r.grade, r.grade_text) for r in good] == [(8, "+8")]


def test_exclusion_is_per_line_and_by_text(spark):
    cases = [
        (["s1\ta,t,8;b,t,9", "s2\ta,t,7;b,t,7", "s3\ta,t,6", "s4\tc,t,8;b,t,6"], [("a", 2)]),
        (["s\ta,t,08;b,u,8"], [("a", 1)]),
        (["s\ta,t,8", "s\tb,t,7"], [("b", 1)]),
        (["s\ta,t,6;a,t,7"], [("a", 2)]),
    ]
    for texts, expected in cases:
        records = er.ingest_exam_records(lines(spark, texts))
        assert rows(gr.busiest_subject(records, "t", "8")) == expected


def test_ties_and_out_of_range(spark):
    sittings = er.exam_sittings(lines(spark, ["s\ta,t,7;a,u,9;b,t,8;c,t,6"]))
    assert rows(gr.best_average_subjects(sittings, 1)) == [("a", 8.0), ("b", 8.0)]
    five = gr.grade_histogram(er.exam_sittings(lines(spark, ["s\tc,t,5"])))
    assert rows(five) == [("c", "t", 1, 0, 0, 0, 0, 0)]


def test_subject_and_term_are_separate_keys(spark):
    sittings = er.exam_sittings(lines(spark, ["s\ta&b,c,6;a,b&c,10"]))
    assert gr.grade_stats(sittings).count() == 2


def test_quarantine_and_records_split_the_lines(spark, odd_dir):
    from unistats.plans import exams

    raw = exams.exam_lines(spark, odd_dir)
    good = exams.ingest_exam_records(spark, odd_dir).select("line_id")
    bad = exams.exam_line_quarantine(spark, odd_dir).select("line_id")
    assert good.count() + bad.count() == raw.count()
    assert good.intersect(bad).count() == 0


def test_merged_records_keep_line_order(spark):
    df = lines(spark, ["s\tb,t,7", "s\ta,t,9;c,u,6", "s\tb,t,7\r", "x"])
    merged = {r.student: r for r in er.merged_student_records(df).collect()}
    assert merged["s"].n_lines == 2 and merged["s"].n_sittings == 3
    assert [e.subject for e in merged["s"].exams] == ["b", "a", "c"]
    assert merged["x"].exams == [] and merged["x"].n_sittings == 0


def test_quantiles_and_ranking(spark):
    sittings = er.exam_sittings(lines(spark, ["s\ta,t,6;a,t,7;a,t,8;a,t,9;b,t,10;b,t,10;c,t,6"]))
    q = {r.subject: tuple(r)[1:] for r in gr.subject_grade_quantiles(sittings).collect()}
    assert q["a"] == (4, 6, 7, 8, 9)
    records = er.ingest_exam_records(lines(spark, ["s\ta,t,6;a,t,7;b,t,10;b,t,10;c,t,6;c,t,9"]))
    ranking = rows(gr.term_subject_ranking(records, "t", "8"))
    assert ranking == [("a", 2, 1), ("b", 2, 1), ("c", 2, 1)]
