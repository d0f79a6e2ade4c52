"""Toxicity: disguised words with signs of two readings.  All texts and their labels are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa

from corpora import documents  # the fixture
from rare_events.llm import toxicity


def test_signs_with_two_readings_are_decided_by_the_corpus(spark, documents):
    rng = random.Random(3)
    plain = "city cinema circle cider civil violin iodine biology million own owner riot trial idea clay".split()
    texts = [" ".join(rng.choices(plain, k=30)) for _ in range(600)]
    docs = documents(texts)
    held_out = {r.doc_id for r in docs.where(toxicity.id_fold(toxicity.F.col("doc_id"), 3) == 1).select("doc_id").collect()}
    for i in range(0, 600, 2):
        texts[i] += " c1own" if i in held_out else " clown"
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(documents(texts), labels).where("held_out").collect()
    assert {r.doc_id for r in rows} == held_out
    assert all(r.predicted == 1 - r.doc_id % 2 for r in rows)


def letter_model(texts):
    runs, counts = np.unique(toxicity.letter_runs(pa.array(texts)), return_counts=True)
    return toxicity.LetterModel(runs, counts)


def test_every_disguise_is_restored():
    model = letter_model(["clown idiot stupid ass silly big billy assist " * 40])
    cases = {
        "a$$": "ass", "a55": "ass", "clown5": "clown", "b1!!y": "billy", '"1diot"': "idiot", "(st0pid)": "stopid", "!d1ot!!": "idiot",
        "i.d.i.o.t": "idiot", "i d i o t": "idiot", "idiooot": "idiot", "$illy,": "silly", "id-iot": "idiot",
    }
    for text, word in cases.items():
        found = [m[0] for m in toxicity.DISGUISED.finditer(text)]
        assert len(found) == 1 and toxicity.restore(found, model) == [word], text
    for text in ("clown", "stupid!", "a big, silly clown.", '"ass"', "2024", "good (big)", ""):
        assert not toxicity.DISGUISED.search(text), text


def best_reading(word, model):
    """The best of all readings, each scored letter by letter."""
    best = None
    options = [np.flatnonzero(toxicity.CHANNEL[ord(c)] > -np.inf) for c in word]
    for reading in itertools.product(*options):
        score, context = 0.0, toxicity.CONTEXTS - 1
        for sign, letter in zip(word, reading):
            score += toxicity.CHANNEL[ord(sign), letter]
            if letter != toxicity.EDGE:
                score += model.log_chance(np.array([context]), np.array([letter]))[0]
                context = (context * 27 + letter) % toxicity.CONTEXTS
        score += model.log_chance(np.array([context]), np.array([toxicity.EDGE]))[0]
        if best is None or score > best[0] + 1e-9:
            best = score, "".join(chr(97 + x) for x in reading if x != toxicity.EDGE)
    return best[1]


def test_decoder_agrees_with_all_readings():
    rng = random.Random(1)
    model = letter_model([" ".join("".join(rng.choices("ilotsaeb", k=rng.randint(2, 6))) for _ in range(3000))])
    found = ["".join(rng.choices("ilots1|05$.7", k=rng.randint(2, 7))) for _ in range(60)]
    found = [w for w in found if not any(a == b == c for a, b, c in zip(w, w[1:], w[2:]))]
    assert toxicity.restore(found, model) == [best_reading(w, model) for w in found]


def test_odd_rows(spark, documents):
    texts = [None, "", "\x00 \n", "é" * 50, "so st0pid " * 40_000] + ["you idiot", "good day"] * 60
    labels = spark.createDataFrame([(i, i % 2) for i in range(5, 125)] + [(5, None)], "doc_id long, toxic int")
    docs = documents(texts).withColumn("toxic", toxicity.F.lit("x")).withColumn("score", toxicity.F.lit(1))
    rows = toxicity.score_toxicity(docs.unionByName(docs.where("doc_id < 3")), labels).collect()
    assert len(rows) == len(texts) + 3 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id < 3}) == 1
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.5}
