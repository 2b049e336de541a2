"""Spark parsers against a plain-Python statement of the same rules on random lines.

The lines are made up for the test from an alphabet rich in separators, so
that empty pieces, trailing separators, stray carriage returns, signs, spaces
and over-long digit runs all occur.
"""

from __future__ import annotations

import random
import re

from tests.fixtures import lines
from unistats.operators.exam_records import parse_exam_lines
from unistats.operators.publication_records import parse_publication_lines

INT_TEXT = re.compile(r"[+-]?[0-9]+")


def split_drop(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def body_of(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def list_of(body: str) -> str:
    return body.split("\t")[1] if "\t" in body else ""


def only_tabs(body: str) -> bool:
    return body != "" and set(body) == {"\t"}


def exam_reference(line: str):
    body = body_of(line)
    student = body.split("\t", 1)[0]
    if only_tabs(body):
        return student, "only_tabs", None
    fields = [split_drop(e, ",") for e in split_drop(list_of(body), ";")]
    for f in fields:
        if len(f) < 3:
            return student, "short_entry", None
        if not INT_TEXT.fullmatch(f[2]) or not -(2**31) <= int(f[2]) < 2**31:
            return student, "bad_grade", None
    return student, None, [(f[0], f[1], int(f[2]), f[2]) for f in fields]


def publication_reference(line: str):
    body = body_of(line)
    researcher = body.split("\t", 1)[0]
    if only_tabs(body):
        return researcher, "only_tabs", None
    entries = split_drop(list_of(body), ";")
    if any(e and set(e) == {":"} for e in entries):
        return researcher, "colon_only_entry", None
    papers = []
    for e in entries:
        f = split_drop(e, ":")
        papers.append((f[0] if f else "", split_drop(f[1], ",") if len(f) >= 2 else None))
    return researcher, None, papers


def random_line(rng: random.Random, alphabet: list[str]) -> str:
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24)))


EXAM_ALPHABET = ["\t", ";", ",", ",", "7", "8", "0", "1", "+", "-", " ", "a", "B", "\r", ".", "2147483648"]
PUB_ALPHABET = ["\t", ";", ":", ",", ",", "A", "b", "1", " ", "\r", ":"]


def test_exam_parser_matches_reference(spark):
    rng = random.Random(11)
    texts = [random_line(rng, EXAM_ALPHABET) for _ in range(600)]
    texts += ["s\tc,t,8", "s\tc,t,+8;d,u,-0", "\t\t\r", "", "\r"]
    parsed = {r.line_id: r for r in parse_exam_lines(lines(spark, texts)).collect()}
    for i, text in enumerate(texts, start=1):
        student, reason, exams = exam_reference(text)
        row = parsed[i]
        assert (row.student, row.reason) == (student, reason), repr(text)
        got = None if row.exams is None else [tuple(e) for e in row.exams]
        assert got == exams, repr(text)


def test_publication_parser_matches_reference(spark):
    rng = random.Random(12)
    texts = [random_line(rng, PUB_ALPHABET) for _ in range(600)]
    texts += ["A\tp:A,B;q;r:", "A\t::", "\t", ""]
    parsed = {r.line_id: r for r in parse_publication_lines(lines(spark, texts)).collect()}
    for i, text in enumerate(texts, start=1):
        researcher, reason, papers = publication_reference(text)
        row = parsed[i]
        assert (row.researcher, row.reason) == (researcher, reason), repr(text)
        got = None if row.papers is None else [(p.paper_id, p.authors) for p in row.papers]
        assert got == papers, repr(text)
