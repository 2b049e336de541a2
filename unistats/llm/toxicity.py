"""Toxicity scores from weak supervision.

Many simple voters look at a text: one per word or word beginning that the
labelled rows suggest, and a few patterns of style. A generative label model
estimates how often each voter speaks up on toxic and on clean texts, and how
far voters only repeat each other, and gives every training text a probability.
A linear classifier over the same evidence learns these probabilities and then
scores all texts.

Labelled rows are used up to ``SAMPLE`` in number, chosen by a hash of doc_id.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unistats.llm.rows import map_columns

SAMPLE = 20_000
LEXICON = 400
#: Word beginnings of these lengths are evidence, besides whole words.
BEGINNINGS = (4, 5, 6)
#: A term must stand in so many toxic training texts to get a voter.
LEAST_TEXTS = 5
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_SIGNS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())
PATTERNS = {
    "shouting": lambda text: len(_CAPITALS.findall(text)) > 0.5 * max(40, len(text)),
    "exclaiming": lambda text: text.count("!") * 100 > len(text) + 200,
    "masked word": re.compile(r"\b[A-Za-z]+[*@#$]{2,}[A-Za-z]+\b").search,
}


def text_terms(text: str) -> set[str]:
    """Distinct lower-case words of a text, without signs around them, and their beginnings ("idio-")."""
    words = {word.strip(_SIGNS) for word in set(text.lower().split())}
    terms = set(words)
    for n in BEGINNINGS:
        terms.update([word[:n] + "-" for word in words if len(word) > n])
    return terms


@dataclass
class Scorer:
    """A linear classifier over voters."""

    terms: dict[str, int]
    weights: np.ndarray
    bias: float

    def votes(self, text: str) -> list[int]:
        """Numbers of the voters that speak up on ``text``; the patterns come after the terms."""
        found = [self.terms[t] for t in text_terms(text) & self.terms.keys()]
        return found + [len(self.terms) + i for i, test in enumerate(PATTERNS.values()) if test(text)]

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.votes(text or "")].sum())))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> DataFrame:
    """(text, toxic) of at most ``rows`` documents whose labels agree, chosen by a hash of doc_id."""
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other"))
        .where("toxic = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        .select("doc_id", "toxic")
    )
    # At most ``rows`` pairs of numbers are sent to the executors.
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")


def suggested_terms(sample: DataFrame, most: int = LEXICON) -> list[str]:
    """Terms that set toxic sample texts apart most clearly from clean ones."""

    def counts(rows: Iterator[tuple]) -> Iterable[tuple]:
        seen = Counter(), Counter()
        for text, toxic in rows:
            seen[bool(toxic)].update(text_terms(text))
            if len(seen[0]) > 500_000:
                yield from ((t, n, 0) for t, n in seen[0].items())
                seen[0].clear()
        yield from ((t, n, 0) for t, n in seen[0].items())
        yield from ((t, 0, n) for t, n in seen[1].items())

    totals = sample.agg(F.sum(F.lit(1) - F.col("toxic")).alias("all_clean"), F.sum("toxic").alias("all_toxic"))
    found = map_columns(sample, counts, "term string, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    in_toxic, in_clean = (F.col("toxic") + 0.5) / (F.col("all_toxic") + 1), (F.col("clean") + 0.5) / (F.col("all_clean") + 1)
    clear = F.log(in_toxic / in_clean) * F.sqrt("toxic")
    ranked = found.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("term") != "")).join(F.broadcast(totals)).where(in_toxic > 4 * in_clean)
    return [row.term for row in ranked.orderBy(F.desc(clear), "term").limit(most).select("term").collect()]


def label_model(votes: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from its votes and the given label as one more voter.

    ``votes`` is a 0/1 matrix of texts and voters. Each round estimates from the
    current probabilities how often every voter speaks up on either kind of
    text and how strongly voters go together within a kind. A voter's word
    then counts the less, the more others merely repeat it.
    """
    votes = np.column_stack([votes, given]).astype(np.float32)
    chance = np.where(given > 0, 0.9, 0.1)
    for _ in range(rounds):
        kinds = []
        together = np.zeros((votes.shape[1],) * 2, np.float32)
        for part in (chance, 1 - chance):
            part = part.astype(np.float32)
            rate = (part @ votes + 0.1) / (part.sum() + 1)
            apart = (votes - rate) * np.sqrt(part)[:, None]
            spread = np.sqrt((apart**2).sum(axis=0)) + 1e-6
            together = np.maximum(together, np.abs(apart.T @ apart) / np.outer(spread, spread))
            kinds.append((rate.clip(1e-4, 1 - 1e-4), part.mean()))
        (toxic, share), (clean, rest) = kinds
        heard = 1 / np.maximum(1, (together**2).sum(axis=0))
        heard[-1] = 1
        spoke, silent = np.log(toxic / clean), np.log((1 - toxic) / (1 - clean))
        odds = np.log((share + 1e-6) / (rest + 1e-6)) + votes @ (heard * (spoke - silent)) + (heard * silent).sum()
        chance = 1 / (1 + np.exp(-odds.clip(-30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, rounds: int = 400, decay: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on probabilities, by accelerated gradient steps."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype(np.float32)
    step = 4 / max(1e-6, float(np.linalg.norm(x.T @ x / len(x), 2)))
    weights = previous = np.zeros(x.shape[1], np.float32)
    for i in range(rounds):
        ahead = weights + i / (i + 3) * (weights - previous)
        error = 1 / (1 + np.exp(-(x @ ahead))) - chance
        previous, weights = weights, ahead - step * (x.T @ error / len(x) + decay * np.append(ahead[:-1], 0)).astype(np.float32)
    return weights[:-1].astype(float), float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE) -> Scorer:
    """A scorer learnt from the documents that ``labels`` (doc_id, toxic) covers.

    Without labelled documents every score is 0.01, and without toxic ones it is low.
    """
    sample = labelled_sample(docs, labels, rows)
    terms = {term: i for i, term in enumerate(suggested_terms(sample))}
    width = len(terms) + len(PATTERNS)
    scorer = Scorer(terms, np.zeros(width), float(np.log(0.01 / 0.99)))

    def cast(found: Iterator[tuple]) -> Iterable[tuple]:
        return ((scorer.votes(text), toxic) for text, toxic in found)

    # At most ``rows`` short lists of voter numbers come to the driver.
    found = map_columns(sample, cast, "votes array<int>, toxic int").collect()
    if found:
        votes = np.zeros((len(found), width), np.float32)
        for i, row in enumerate(found):
            votes[i, row.votes] = 1
        chance = label_model(votes, np.array([row.toxic for row in found]))
        scorer.weights, scorer.bias = fit_linear(votes, chance)
    return scorer


def score_column(scorer: Scorer, text: Column) -> Column:
    """The toxicity score of a text column, 0 to 1; a null text counts as empty."""

    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(scorer.score).astype(float)

    return run(text)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by the CRC-32 of its number as text, on which no label is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))
