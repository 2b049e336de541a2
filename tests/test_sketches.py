"""Approximate and sampling queries checked against exact answers."""

from __future__ import annotations

import math
import random
from itertools import combinations

from unistats.operators import grades as gr
from unistats.operators import subject_sets


def test_frequent_subject_sets_equal_a_count_of_all_sets(spark):
    rng = random.Random(3)
    baskets = [{s for s in "abcdef" if rng.random() < 0.5} for _ in range(80)]
    rows = [(f"s{i}", subject) for i, basket in enumerate(baskets) for subject in sorted(basket) * 2]
    n = sum(map(bool, baskets))
    want = {}
    for size in range(1, 7):
        for subjects in combinations("abcdef", size):
            shared = sum(basket >= set(subjects) for basket in baskets)
            if shared / n >= 0.1:
                want[subjects] = shared
    found = gr.frequent_subject_sets(spark.createDataFrame(rows, "student string, subject string"), 0.1).collect()
    assert {tuple(r.subjects): r.n_students for r in found} == want
    assert len(found) == len(want) and max(map(len, want)) >= 3


def test_frequent_sets_are_summed_over_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(subject_sets, "BLOCK_BASKETS", 64)
    monkeypatch.setattr(subject_sets, "_CHUNK_SETS", 3)
    rng = random.Random(5)
    baskets = [[s for s in "abcdefg" if rng.random() < 0.6] for _ in range(500)]
    want = {}
    for size in range(1, 8):
        for items in combinations("abcdefg", size):
            shared = sum(set(basket) >= set(items) for basket in baskets)
            if shared >= 40:
                want[items] = shared
    table = spark.createDataFrame([(basket,) for basket in baskets], "items array<string>").repartition(3)
    found = subject_sets.frequent_sets(table, "items", 40).collect()
    assert {tuple(row["items"]): row.freq for row in found} == want and len(found) == len(want)
    assert max(map(len, want)) >= 4
