"""Source mixing: targets against a plain water-filling loop, taken words against targets."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpora import documents  # the fixture
from rare_events.llm import mixing


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(sum(weight[s] for s in free), 1)
        over = [s for s in free if weight[s] * level > most * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: most * sizes[s] for s in over}


def test_mix_reaches_its_targets(documents):
    rng = random.Random(3)
    sources = [rng.choice(["hot"] * 6 + ["a", "b", "é", "Z", None]) for _ in range(3000)]
    texts = [rng.choice(["", None, "  "]) if i % 50 == 0 else " ".join(["w"] * rng.randint(1, 60)) for i in range(3000)]
    docs = documents(texts, sources)
    rows = mixing.mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        s = sources[r.doc_id]
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken in (0, r.size, 2 * r.size)
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    want = plain_targets(dict(sizes))
    assert len(rows) == 3000 and sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in sizes:
        assert target[s] == pytest.approx(want[s]) and abs(taken[s] - target[s]) <= 61 + 0.01 * target[s]
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert sorted(again) == sorted(rows)


def test_mix_of_odd_rows(documents):
    docs = documents(["a b", None, "c"], ["x", None, "x"]).withColumn("band", F.lit("b"))
    mixed = mixing.mixed_documents(docs.unionByName(docs))
    assert mixed.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sources(documents(["", None])).collect()} == {0}
