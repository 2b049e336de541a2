"""Phrases and their counts against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from unistats.llm import collocations

SCHEMA = "text string, lang string, phrase string, n string, part string"


def plain_collocations(docs, top):
    counts = defaultdict(Counter)
    for text, lang in docs:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= 10}
        rows = []
        for phrase, a in candidates.items():
            if any(len(o) > len(phrase) and phrase in (o[:2], o[1:]) and 100 * b >= 50 * a for o, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        found |= {(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top])}
    return found


def made_up_docs():
    rng = random.Random(5)
    words = "new york city the The of é中 x\x00y İ in".split(" ")
    texts = [
        "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", "\x1c"]) for _ in range(rng.randrange(60))) + rng.choice(["", "new york city", "q r s"])
        for _ in range(400)
    ]
    return [(t, rng.choice(["en", "de", None])) for t in texts] + [(None, "en"), ("", None), ("a " * 30_000, "long"), ("b" * 100_000, "long"), ("...", "none")]


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", 900)
    docs = made_up_docs()
    given = spark.createDataFrame([(*d, "own", "own", "own") for d in docs], SCHEMA).repartition(3)
    got = [tuple(r) for r in collocations.collocations(given, top=40).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_collocations(docs, 40)


def test_phrases_of_very_many_words_are_told_apart():
    ids = np.array([5, 6, 7, 5, 6, 7, 0, 5, 6, 8], np.int64)
    few = [(np.array(parts).T.tolist(), counts.tolist()) for parts, counts in collocations.block_phrases(ids, 9, 4)]
    many = [(np.array(parts).T.tolist(), counts.tolist()) for parts, counts in collocations.block_phrases(ids, 1 << 30, 4)]
    assert few == many
    assert few[2] == ([[5, 6, 7], [5, 6, 8], [6, 7, 5], [7, 5, 6]], [2, 1, 1, 1])


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
