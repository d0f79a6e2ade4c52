"""Fingerprints: likeness against the exact generalised Jaccard similarity, and the order of neighbours."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpora import documents  # the fixture
from rare_events.llm import fingerprints


def bag(text):
    words = text.split()
    return Counter(zip(words, words[1:]))


def test_likeness_estimates_generalised_jaccard():
    rng = random.Random(4)
    left = [" ".join(rng.choices("abcdefgh", k=300)) for _ in range(60)]
    right = [" ".join(t.split()[: rng.randint(20, 300)] + rng.choices("abcdwxyz", k=60)) for t in left]
    exact = [sum((bag(a) & bag(b)).values()) / sum((bag(a) | bag(b)).values()) for a, b in zip(left, right)]
    guess = fingerprints.likeness(fingerprints.fingerprints(pa.array(left)), fingerprints.fingerprints(pa.array(right)))
    assert np.abs(guess - exact).mean() < 0.05 and abs((guess - exact).mean()) < 0.02


def test_long_texts_without_common_pairs_are_unlike():
    left, right = (" ".join(f"{side}{i}" for i in range(70_000)) for side in "ab")
    prints = fingerprints.fingerprints(pa.array([left, right, left + " " + right]))
    assert fingerprints.likeness(prints[:1], prints[1:2])[0] < 0.05
    assert abs(fingerprints.likeness(prints[:1], prints[2:])[0] - 0.5) < 0.15


def test_neighbours_and_edits(documents):
    rng = random.Random(6)
    texts = [None, "", "é", "one"] + [" ".join(rng.choices(["à", "b", "cc", "dd", "\n"], k=rng.randint(1, 60))) for _ in range(200)] + ["one"]
    docs = documents(texts, first=-50).withColumn("extra", F.lit(1)).withColumn("bucket", F.lit("b"))
    rows = {r.doc_id + 50: r for r in fingerprints.fingerprint_stability(docs.repartition(5)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        moved = len(text) // 4
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256((text[: len(text) - moved] + following[:moved]).encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[3].fingerprint == rows[len(texts) - 1].fingerprint and rows[0].near_next == 1
    assert fingerprints.fingerprint_stability(docs.limit(0)).count() == 0
    assert fingerprints.fingerprint_stability(docs.limit(1)).count() == 1
