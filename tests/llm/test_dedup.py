"""Exact and near deduplication against plain Python over small made-up corpora."""

from __future__ import annotations

import hashlib
import os
import random
import re

from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from corpora import documents  # the fixture
from rare_events.llm import exact_dedup, near_dedup, queries


def test_exact_copies_match_sql(spark, odd):
    con = duck(odd)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(odd, 'documents.parquet')}')")
    assert_same_rows(queries.exact_copies(spark, odd), con, exact_dedup.EXACT_COPIES_SQL)


def test_exact_copies_of_a_hot_text(documents):
    docs = documents(["same"] * 300 + [f"text {i % 40}" for i in range(100)] + ["", None])
    rows = {r.doc_id: r for r in exact_dedup.exact_copies(docs, heavy_share=1 / 8).collect()}
    assert len(rows) == 402
    assert rows[0].group_size == 300 and rows[0].keep_id == 299 and [i for i in range(300) if rows[i].kept] == [299]
    assert rows[300].keep_id == 380 and rows[300].group_size == 3
    assert rows[400].keep_id == 401 and not rows[400].kept and rows[401].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_every_frequent_digest_is_found(spark):
    # 20 digests with 1% of the rows each, followed in every partition by digests that occur once
    name = F.when(F.col("id") % 2500 < 500, F.col("id") % 20).otherwise(F.col("id") + 100).cast("long").cast("string")
    rows = spark.range(0, 20_000, 1, 8).select(F.unhex(F.sha2(name, 256)).alias("digest"))
    found = {bytes(r.digest) for r in exact_dedup._frequent(rows, 1 / 256).collect()}
    assert {hashlib.sha256(str(i).encode()).digest() for i in range(20)} <= found


def test_exact_copies_of_odd_rows(spark, documents):
    docs = documents(["a", "a", "b"]).withColumn("digest", F.lit(1)).withColumn("row", F.lit(2))
    twice = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = exact_dedup.exact_copies(twice).collect()
    assert len(rows) == 7 and sorted(r.doc_id for r in rows if r.kept) == [1, 2]
    left = exact_dedup.drop_exact_copies(twice)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 2]
    assert exact_dedup.exact_copies(docs.limit(0)).count() == 0


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows):
    sets, parent = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and sets[y] and 100 * len(sets[x] & sets[y]) >= 75 * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                parent[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in frame.collect()}


def test_near_copies_match_brute_force(documents):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(4))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "É a b c d e"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 160))]
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    rng.shuffle(texts)
    docs = documents(texts, first=-20)
    assert found(near_dedup.near_copies(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_near_copies_of_given_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    assert found(queries.near_copies(spark, odd)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_near_copies_of_odd_rows(documents):
    docs = documents(["a b c d e f", "a b c d e f", "x"]).withColumn("node", F.lit(1)).withColumn("key", F.lit("k"))
    twice = docs.unionByName(docs).unionByName(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = near_dedup.near_copies(twice).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id is not None) == [(0, 0)] * 2 + [(1, 0)] * 2 + [(2, 2)] * 2
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, True)]
    assert near_dedup.drop_near_copies(docs).columns == docs.columns
    assert near_dedup.near_copies(docs.limit(0)).count() == 0
