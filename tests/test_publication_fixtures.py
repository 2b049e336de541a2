"""Publication ingest and collaboration queries on small made-up lines."""

from __future__ import annotations

import pytest

from tests.fixtures import lines
from unistats.operators import publication_records as pr


def records_of(spark, texts):
    return pr.ingest_publication_records(lines(spark, texts))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_entry_parsing(spark):
    recs = records_of(spark, ["A\tp;q:;r:,,;:B;s:A, B,A:x;;t:C,"])
    papers = [tuple(p) for p in recs.first().papers]
    assert papers == [
        ("p", None),
        ("q", None),
        ("r", []),
        ("", ["B"]),
        ("s", ["A", " B", "A"]),
        ("", None),
        ("t", ["C"]),
    ]


def test_bad_publication_lines(spark):
    df = lines(spark, ["\t\t", "A\tp:A;::", "A\tp:A", "B"])
    bad = {r.line_id: r.reason for r in pr.publication_line_quarantine(df).collect()}
    assert bad == {1: "only_tabs", 2: "colon_only_entry"}
    assert [r.line_id for r in pr.ingest_publication_records(df).collect()] == [3, 4]


def test_line_issues(spark):
    df = lines(spark, ["A\tp;q:,,;r:B;s:A,A;u:A, C;v", "B", "\t"])
    got = rows(pr.publication_line_issues(df).select("line_id", "position", "issue"))
    assert got == [
        (1, 1, "no_authors"),
        (1, 2, "comma_only"),
        (1, 3, "owner_missing"),
        (1, 4, "duplicate_author"),
        (1, 5, "author_space"),
        (1, 6, "no_authors"),
        (2, 0, "no_papers"),
        (3, 0, "bad_line"),
    ]
