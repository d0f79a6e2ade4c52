"""Periodic runs against a search that tries every period, on made-up word sequences."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from corpora import documents  # the fixture
from rare_events.llm import periodic_runs


def brute_force(words, least, exponent):
    found = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, exponent * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(5)
    for case in range(600):
        words = rng.choices(range(rng.randint(1, 4)), k=rng.randint(0, 50))
        if case % 3 == 0:
            words = (words[: rng.randint(1, 9)] * 12)[:50]
        for limits in ((6, 4), (4, 2)):
            runs = periodic_runs.find_runs(np.array(words, np.uint64), *limits)
            assert [tuple(r) for r in runs.tolist()] == brute_force(words, *limits)


def test_long_loops_take_few_steps():
    assert periodic_runs.find_runs(np.zeros(300_000, np.uint64), 6, 4).tolist() == [[0, 300_000, 1]]
    # Sequences of this kind have many squares and no cubes.
    thue_morse = np.array([bin(i).count("1") % 2 for i in range(4096)], np.uint64)
    assert len(periodic_runs.find_runs(thue_morse, 6, 4)) == 0


def test_texts_lose_repeated_periods(documents):
    rng = random.Random(7)
    texts = [None, "", " \n", "no no no no no no", "é" * 9, "a b\n" * 40 + "a c", "x " * 5, "x\x0b" * 6]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 80))) for _ in range(150)]
    texts += ["q r s t u v w " * 5000, "no no no no no no"]
    docs = documents(texts).withColumn("runs", F.lit("x")).withColumn("id", F.lit(0))
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs.repartition(3)).collect()}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(got) == len(report) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 35_000, 7)] if len(words) == 35_000 else brute_force(words, 6, 4)
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text == " ".join(w for j, w in enumerate(words) if j not in gone)
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (report[i].n_runs, report[i].start, report[i].length, report[i].period) == (len(runs), *top)
        assert report[i].runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
