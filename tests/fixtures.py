"""Builders for small, made-up record lines used by the unit tests."""

from __future__ import annotations

import datetime

from unistats.sources.tables import EXAM_LINES_SCHEMA, EXAM_RESULTS_SCHEMA

LOADED = datetime.datetime(2024, 1, 1, 12, 0, 0)


def lines(spark, texts, source_file="made-up/file.txt"):
    """An ``exam_lines``/``publication_lines`` shaped frame from raw line texts."""
    rows = [(i + 1, source_file, i + 1, text, LOADED) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, EXAM_LINES_SCHEMA)


def results(spark, rows):
    """An ``exam_results`` shaped frame from tuples in schema order."""
    return spark.createDataFrame(rows, EXAM_RESULTS_SCHEMA)


# Five made-up students: one without exams, one who sat a subject twice.
SMALL_EXAMS = [
    "u7\tmath,1,9;art,1,6",
    "u8\tmath,1,7;math,2,10;art,2,8",
    "u9",
    "u10\tart,1,6;law,1,10;art,2,9",
    "u11\tlaw,2,7;math,1,7",
]

# A made-up chain of researchers, from K over L to the group of M, N and O; N also wrote y alone.
SMALL_PUBLICATIONS = [
    "K\tw:K,L",
    "L\tw:K,L;x:L,M,N",
    "M\tx:L,M,N;z:M,N,O",
    "N\tx:L,M,N;y:N;z:M,N,O",
    "O\tz:M,N,O",
]
