"""Source divergence against a plain count over all terms. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from unistats.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, place string, terms string, value string"


def plain_divergence(docs, top_terms):
    texts = defaultdict(list)
    for text, lang, source in docs:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        texts[lang or ""].append((source or "", ["".join(c.lower() if c.isascii() else c for c in w) for w in words]))
    found = set()
    for lang, rows in texts.items():
        docs_with = Counter(term for _, words in rows for term in set(words))
        kept = sorted(term for term, n in docs_with.items() if n >= 3)
        groups = {source: Counter() for source, _ in rows}
        for source, words in rows:
            groups[source].update(w for w in words if docs_with[w] >= 3)
        whole = sum(groups.values(), Counter())

        def shares(counts, kept=kept):
            return {t: 1 + 10**9 * (counts[t] + 1) // (counts.total() + len(kept)) for t in kept}

        share, usual = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in share.items() if o != source]
            terms = [(-((p[t] - usual[t]) ** 2 // usual[t]), t) for t in kept if groups[source][t] and p[t] > usual[t]]
            for part, ranked in (("pair", pairs), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top_terms])):
                ranked.sort(key=lambda x: (x[0], x[1].encode()))
                found |= {(lang, source, part, item, -value, rank + 1) for rank, (value, item) in enumerate(ranked)}
    return found


def test_equals_a_plain_count(spark):
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "aBcdéßİ" for b in ("x", "Y", "中", "oo")]
    docs = [
        (" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.randrange(0, 40))) + rng.choice([".", "-A1b", ""]), rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "s4", None]))
        for _ in range(300)
    ]
    docs += [(None, "en", "silent"), ("", "en", "silent"), ("alone", "fr", "a"), (None, "fr", "b"), ("once", None, "c"), ("Z" * 50_000 + " aX" * 9_000, "en", "s1")]
    given = spark.createDataFrame([(*d, "own", "own", "own") for d in docs], SCHEMA).repartition(5)
    got = [tuple(r) for r in source_divergence(given, top_terms=7).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(docs, 7)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
