"""The whole corpus pipeline on a small made-up corpus with bad texts, copies and near copies."""

from __future__ import annotations

import random

import corpus_pipeline
from corpora import DOCUMENT_TYPES


def test_pipeline_keeps_clean_documents_once(spark, out_dir):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(400)]
    good = [". ".join(" ".join(rng.choices(vocabulary, k=12)).capitalize() for _ in range(8)) + "." for _ in range(240)]
    bad = ["$$$ " * rng.randint(5, 60) + " ".join(rng.choices("0123456789#%", k=90)) for _ in range(120)]
    near = [good[i] + " Extra" for i in range(10)]
    texts = good + bad + good[:20] + near + [None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_TYPES).write.parquet(f"{out_dir}/documents.parquet")
    labels = [(i, int(i < 240), 0) for i in range(360)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{out_dir}/labels.parquet")

    docs = spark.read.parquet(f"{out_dir}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        sizes.append({r["doc_id"] for r in docs.collect()})
    judged, exact, distinct = sizes
    assert not judged & set(range(240, 360)) and len(judged & set(range(240))) > 230
    assert len(judged) - len(exact) >= 18
    # Of every group of near copies one stays, and nothing else goes.
    groups = [{i, 360 + i, 380 + i} for i in range(10)]
    assert all(len(distinct & g) == 1 for g in groups if exact & g)
    assert exact - set().union(*groups) == distinct - set().union(*groups)

    encoded = corpus_pipeline.run(spark, out_dir)
    assert {r["doc_id"] for r in encoded.select("doc_id").distinct().collect()} <= distinct
    assert encoded.count() > 0
