"""Exact per-office percentiles against a plain sorted list."""

from __future__ import annotations

import random

from unistats.operators.feed import MICROS_PER_HOUR, office_percentiles


def test_percentiles_with_ties_and_a_dominant_office(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(20000):
        office = "big" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        hours = round(rng.expovariate(1 / 40.0), 1) if rng.random() < 0.5 else rng.randint(-3, 30)
        rows.append((office, int(hours * MICROS_PER_HOUR)))
    rows += [("tiny", 5), ("pair", 1), ("pair", 2), ("unknown", None), ("unknown", 7), ("unknown", None)]
    per_office: dict = {}
    for office, delay in rows:
        per_office.setdefault(office, []).append(delay)
    want = {}
    for office, delays in per_office.items():
        ordered = sorted(delays, key=lambda d: (d is None, d or 0))
        picks = [ordered[-(-len(ordered) * percent // 100) - 1] for percent in (50, 90)]
        picks.append(max(d for d in delays if d is not None))
        want[office] = (len(ordered), *(None if d is None else d / MICROS_PER_HOUR for d in picks))
    got = office_percentiles(spark.createDataFrame(rows, "office string, delay long")).collect()
    assert {row.office: tuple(row)[1:] for row in got} == want and len(got) == len(want)
