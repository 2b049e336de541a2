"""Personal data in texts, found by expanding anchors.

One pass of an Aho-Corasick automaton finds the places where personal data can
be: at-signs, digits and plus signs, scheme separators and words that announce
an identifier. A small parser for each kind of anchor then finds and checks the
exact bounds around it. Spans are (kind, start, end) in code points, end
exclusive. Kinds, in the order in which equal starts are listed:

* ``email``, ``ip``, ``card`` (12 to 19 digits that pass the Luhn test), ``phone``
  (9 to 15 digits after a plus sign);
* ``login``: the user part of an address such as ``scheme://user:password@host``;
* ``account``: an identifier after a cue such as "IBAN" or "account no.".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unistats.llm.rows import map_columns

KINDS = ("email", "ip", "card", "phone", "login", "account")
BASE_KINDS = KINDS[:4]
CUES = ("account", "acct", "iban", "passport", "ssn", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can't start within a run of digits that failed from its start, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Everything that an ip, card or phone can consist of.
_NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?(?=@)")
#: What may stand between a cue and its identifier, and an identifier's groups of capitals and digits.
_AFTER_CUE = re.compile(r"(?:[ ]?(?:no|nr|number))?[.:#]{0,2}[ ]?")
_GROUPS = re.compile(r"[A-Z0-9]{2,}+(?:[ -][A-Z0-9]{2,}+)*+")
_SPACE = re.compile(r"[ -]")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "0123456789+":
        found.add_word(sign, "number")
    found.add_word("@", "at")
    found.add_word("://", "scheme")
    for cue in CUES:
        for spelling in (cue, cue.capitalize(), cue.upper()):
            found.add_word(spelling, "cue")
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _numbers(zone: str, at: int) -> Iterator[tuple[str, int, int]]:
    """Ips, cards and phones of a numeric zone that starts at ``at`` in its text."""
    for match in _IP.finditer(zone):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in match[0].split("."))):
            yield "ip", at + match.start(), at + match.end()
    for match in _CARD.finditer(zone):
        digits = _SPACE.sub("", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", at + match.start(), at + match.end()
    for match in _PHONE.finditer(zone) if "+" in zone else ():
        if 9 <= sum(c.isdigit() for c in match[0]) <= 15:
            yield "phone", at + match.start(), at + match.end()


def _identifier(text: str, at: int) -> tuple[int, int, int] | None:
    """(start, end, end of what was read) of the groups after a cue that ends before ``at``.

    A last group that runs on in small letters is a word, and no part of the identifier.
    """
    if not (groups := _GROUPS.match(text, _AFTER_CUE.match(text, at).end())):
        return None
    start, read = groups.span()
    end = read
    if text[read : read + 1].isascii() and text[read : read + 1].isalnum():
        end = max(text.rfind(" ", start, read), text.rfind("-", start, read), start)
    return start, end, read


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of personal data in ``text``, by start and then kind."""
    spans, mail_end, number_end, account_end = [], 0, 0, 0
    for at, kind in _anchors().iter(text):
        if kind == "number":
            if at >= number_end:
                zone = _NUMERIC.match(text, at)
                number_end = zone.end()
                if number_end - at >= 7:
                    spans.extend(_numbers(zone[0], at))
        elif kind == "at":
            start = at
            while start > mail_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                mail_end = domain.end()
                spans.append(("email", start, mail_end))
        elif kind == "scheme":
            if login := _LOGIN.match(text, at + 1):
                spans.append(("login", *login.span()))
        elif at >= account_end and (found := _identifier(text, at + 1)):
            # A later cue within these groups would find fewer digits, so none of them is read twice.
            start, end, account_end = found
            if sum(c.isdigit() for c in text[start:end]) >= 5:
                spans.append(("account", start, end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row; ``spans`` is an array of (kind, start, end), empty for a null text."""

    def run(rows: Iterator[tuple]) -> Iterable[tuple]:
        for doc_id, text in rows:
            spans = personal_spans(text or "")
            yield doc_id, [s[0] for s in spans], [s[1] for s in spans], [s[2] for s in spans]

    found = map_columns(docs.select("doc_id", "text"), run, "doc_id long, kind array<string>, start array<long>, end array<long>")
    return found.select("doc_id", F.arrays_zip("kind", "start", "end").alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str) -> str:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans, the first to start."""
    parts, at = [], 0
    for kind, start, end in personal_spans(text):
        if start >= at:
            parts += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_column(text: Column) -> Column:
    """:func:`masked` for a text column; null stays null."""

    @F.pandas_udf("string")
    def run(texts):
        return texts.map(masked, na_action="ignore")

    return run(text)
