"""Repeated line runs against a brute-force search over small made-up documents."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from corpora import documents  # the fixture
from rare_events.llm import line_runs


def brute_force(texts, least):
    seqs = {i: [(n, l) for n, l in enumerate((t or "").split("\n")) if l.split()] for i, t in enumerate(texts)}
    seen, removed = {}, {i: set() for i in seqs}
    for i, seq in seqs.items():
        for a in range(len(seq)):
            for b in range(a + 1, len(seq) + 1):
                run = tuple(l for _, l in seq[a:b])
                if sum(len(l.split()) for l in run) >= least:
                    if seen.setdefault(run, (i, a)) != (i, a):
                        removed[i].update(n for n, _ in seq[a:b])
    return removed


def test_runs_match_brute_force(documents):
    rng = random.Random(8)
    pool = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(25)] + ["", " "]
    runs = [rng.choices(pool, k=rng.randint(2, 7)) for _ in range(8)]
    texts = [None, "", "\n\n", "é " * 30, "é " * 30, "x\n" * 40]
    texts += ["\n".join(sum((rng.choice(runs) if rng.random() < 0.4 else [rng.choice(pool)] for _ in range(rng.randint(1, 9))), [])) for _ in range(60)]
    docs = documents(texts).withColumn("line", F.lit("x"))
    want = brute_force(texts, 10)
    for r in line_runs.drop_repeated_lines(docs, min_words=10).collect():
        assert set(r.removed) == want[r.doc_id], (r, texts[r.doc_id])
        assert r.text == (None if texts[r.doc_id] is None else "\n".join(l for n, l in enumerate(texts[r.doc_id].split("\n")) if n not in want[r.doc_id]))
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def test_repeated_ids_and_long_texts(documents):
    shared = "\n".join(f"{c} {c} {c} {c}" for c in "abcdefghijklmnopqr")
    # 100,000 lines that differ, around one shared run.
    long = "\n".join([*map(str, range(50_000)), shared, *map(str, range(50_000, 100_000))])
    docs = documents([shared, "x\ny", long]).unionByName(documents([shared])).unionByName(documents(["other\n" + shared, "x\ny"]))
    got = sorted((r.doc_id, r.text, len(r.removed)) for r in line_runs.drop_repeated_lines(docs).collect())
    assert len(got) == 6 and [r for r in got if r[0] == 1] == [(1, "x\ny", 0)] * 2
    # Three different documents hold the run, two of them with id 0: one keeps it, and equal rows agree.
    numbers = "\n".join(map(str, range(100_000)))
    kept = {(0, shared), (0, "other\n" + shared), (2, long)}
    lost = {(0, ""), (0, "other"), (2, numbers)}
    found = {(i, text) for i, text, _ in got if i != 1}
    assert len(found) == 3 and len(found & kept) == 1 and len(found & lost) == 2
    assert all(gone == (0 if (i, text) in kept else 18) for i, text, gone in got if i != 1)
