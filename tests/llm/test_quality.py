"""The quality classifier: statistics against plain Python, held-out accuracy on made-up junk."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from corpora import documents  # the fixture
from rare_events.llm import quality


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(n)) + "."


def test_statistics_of_odd_texts():
    x = quality.statistics(pa.array(["a a B1!\n", "", None, "é"]))
    assert x.shape == (4, quality.STATISTICS) and not x[1].any() and (x[1] == x[2]).all()
    assert np.allclose(x[0][[0, 1, 3, 6, 7, 9]], [np.log(9), np.log(4), (1 / 3) ** 0.5, 0.125**0.5, 0.125**0.5, 0.125**0.5])


def test_held_out_accuracy(spark, documents):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(20, 200)) for _ in range(400)]
    bad = {i for i in range(400) if i % 4 == 0}
    texts = [t.upper().replace(" ", "!! ") if i in bad and i % 8 else " ".join([t[:9]] * 30) if i in bad else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(400)], "doc_id long, quality int")
    docs = documents(texts + [None, ""]).withColumn("x", F.lit(1)).withColumn("label", F.lit("?"))
    rows = quality.score_quality(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and 40 < len(held) < 120 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == (r.doc_id not in bad) for r in held]) > 0.95
    turned = labels.withColumn("quality", F.when(quality.id_fold(F.col("doc_id"), 5) == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    assert sorted(quality.score_quality(docs, turned).collect()) == sorted(rows)  # held-out labels play no part
    assert quality.drop_low_quality(docs, labels).columns == docs.columns
    assert {r.score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(docs.limit(0), labels).count() == 0
