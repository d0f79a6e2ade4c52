"""Manifests against trees built in plain Python, with few and many leaves, sparse ids and odd rows."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from corpora import DOCUMENT_TYPES
from rare_events.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes):
    """The root, and for each leaf the digests before and after it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i : i + 16], members[i : i + 16]) for i in range(0, len(nodes), 16)]
        for run, below in runs:
            for j, inside in enumerate(below):
                for i in inside:
                    paths[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
        nodes, members = [sha(*run) for run, _ in runs], [sum(below, []) for _, below in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[s]]) for s in names]
    root, upper = tree([t[0] for t in trees])
    return root, {r[0]: (leaf(r), t[0], p + u) for s, t, u in zip(names, trees, upper) for r, p in zip(groups[s], t[1])}


def prove(spark, rows):
    types = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, types).withColumns({"tree": F.lit(1), "place": F.lit("x"), "leaf": F.lit(0)})
    return merkle.prove(docs.repartition(3))


def test_manifest_equals_plain_trees(spark):
    rng = random.Random(3)
    ids = [rng.randint(-(2**63) + 1, 2**63 - 2) for _ in range(150)] + list(range(-40, 300)) + [2**63 - 1, -(2**63)]
    sources = [None, "", "a", "b", "é", "z"] + [f"lone{i}" for i in range(20)]
    rows = [(i, rng.choice(sources[:3]) if rng.random() < 0.8 else rng.choice(sources), None if i % 7 else "en", i % 5 or None, rng.choice([None, "", "Ü x"])) for i in ids]
    root, want = expected(rows)
    got = prove(spark, rows).withColumn("folded", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, [tuple(s) for s in r.path]) == want[r.doc_id]
        assert r.root == r.folded == root


def test_shared_and_null_ids_share_a_leaf(spark):
    rows = [(None, "a", "en", 1, "x"), (None, "a", "en", 1, "y"), (5, "a", "en", 1, "x"), (5, "a", "en", 1, "x"), (6, "b", None, None, None)]
    got = prove(spark, rows).withColumn("ok", merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert sorted(r.ok for r in got if r.doc_id is None) == [False, True]
    assert all(r.ok for r in got if r.doc_id is not None)
    assert prove(spark, [(1, None, None, None, None)]).first().path == []


def test_audit_finds_changed_rows(spark):
    docs = spark.createDataFrame([(i, f"Text {i}", "en", "web", 6) for i in range(40)], DOCUMENT_TYPES)
    changed = F.when(F.col("doc_id") % 9 == 0, merkle.leaf_digest([F.upper(f) if f == "text" else F.col(f) for f in merkle.FIELDS]))
    assert {r.doc_id for r in merkle.audit(docs, changed).collect() if not r.verified} == {0, 9, 18, 27, 36}
    assert merkle.audit(docs.limit(0), changed).count() == 0
