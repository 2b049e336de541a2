"""The language model against plain counts, its own sums of probabilities and held-out texts. All texts are made up."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from unistats.llm import language_model
from unistats.llm.recurrent import PER_CLASS, Network

SCHEMA = "doc_id long, text string, row_no string, word string, n string"


def small_network(seed=1):
    shares = np.arange(2 * PER_CLASS + 5, 0, -1.0)
    return Network(shares / shares.sum(), 2 * PER_CLASS)


def some_texts(rng, n):
    """Each unit follows from the one before; the last stays in the range of the first."""
    texts = []
    for _ in range(n):
        start = rng.randrange(1, 60)
        texts.append(np.array([*((start + 7 * i) % 130 + 1 for i in range(rng.randrange(1, 60))), 0]))
    return texts


def test_probabilities_add_up_and_do_not_depend_on_neighbours():
    network, rng = small_network(), random.Random(1)
    texts = some_texts(rng, 300)
    before = sum(network.read(texts))
    for _ in range(5):
        list(network.read(texts, learn=True))
    together = list(network.read(texts))
    assert sum(together) > 0.7 * before
    assert [next(network.read([text])) for text in texts[:20]] == pytest.approx(together[:20], rel=1e-4)
    # The state is carried on from one window of steps to the next.
    for begun in ([5, 12, 19], list(range(1, 40))):
        known = next(network.read([np.array(begun)]))
        following = network.read([np.array([*begun, unit]) for unit in range(2 * PER_CLASS + 5)])
        assert sum(math.exp(whole - known) for whole in following) == pytest.approx(1, rel=1e-3)


def test_gradients_equal_differences():
    """A step along each gradient changes the likelihood as the gradient says."""
    text = [np.array([3, 70, 131, 9, 0])]
    for name in ("input", "state", "class", "word"):
        network = small_network()
        rng = np.random.default_rng(2)
        network.weights = {k: (w + rng.normal(0, 0.3, w.shape)).astype(np.float64) for k, w in network.weights.items()}
        found = np.zeros(network.weights[name].shape)

        def keep(which, gradient, rows=slice(None), found=found, name=name):
            if which == name:
                found[rows] += gradient

        network._step = keep
        list(network.read(text, learn=True))
        way = rng.normal(0, 1, found.shape)
        sides = []
        for step in (1e-3, -1e-3):
            network.weights[name] = network.weights[name] + step * way
            sides.append(next(network.read(text)))
            network.weights[name] = network.weights[name] - step * way
        assert (sides[1] - sides[0]) / 2e-3 == pytest.approx(float((found * way).sum()), rel=0.02, abs=1e-3)


def test_words_of_many_texts_are_cut_and_counted_together(spark):
    texts = [None, b"", b" \n\x0b", b" The  cat\tTHE\x0c", b"x\x00y\x1cz \xc3\x84\xff a", b"one"]
    want = [[*(text or b"").lower().split(), b""] for text in texts]
    assert language_model.text_words(pa.array(texts, pa.binary())).cast(pa.list_(pa.binary())).to_pylist() == want
    found = language_model.word_uses(spark.createDataFrame([(text,) for text in texts], "text binary").coalesce(1)).collect()
    assert {bytes(r.word): r.n for r in found} == Counter(word for words in want for word in words)
    assert len(found) == len({bytes(r.word) for r in found})


def test_scores_of_all_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_WORDS", 40)
    rng = random.Random(3)
    kinds = [["the", "cat", "sat", "on", "a", "Mat,", "and"], ["der", "Hund", "lief", "über", "das", "Feld."]]
    texts = [" ".join(rng.choices(kinds[i % 2], k=rng.randrange(5, 80)) + [f"w{rng.randrange(90)}"]) for i in range(600)]
    texts += [None, "", "  \n", "the the", "the the", "z" * 100_000, "x\x00y\x1cz İ"]
    rows = [(i, text, "own", "own", "own") for i, text in enumerate(texts)] + [(None, "no number", "own", "own", "own")]
    got = language_model.text_scores(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 5 == 1 for i, *_ in rows}
    counts = Counter(word for i, text, *_ in rows if not held[i] for word in tokens(text))
    bottom = counts.total() + 0.5 * (len(counts) + 1)
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text, *_ in rows:
        found, r = tokens(text), by_id[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(found), sum(counts[w] > 0 for w in found), counts.total())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / bottom) for w in found))
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert by_id[603].score == pytest.approx(by_id[604].score, rel=1e-4)


def test_no_documents_and_none_to_learn_from(spark):
    rows = spark.createDataFrame([(i, "one two", "", "", "") for i in range(30) if zlib.crc32(str(i).encode()) % 5 == 1], SCHEMA)
    assert language_model.text_scores(rows.where("false")).collect() == []
    assert all(r.train_tokens == r.n_known == 0 and r.score < 0 for r in language_model.text_scores(rows).collect())
