"""Random forests against a plain recursive one, at any depth and wherever nodes are split."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rare_events.operators import forest
from rare_events.operators.boosting import TrainingSet
from rare_events.operators.trees import TreeClassifier


def plain_tree(x, y, copies, weights, params, tree, path):
    """Leaf share of every row, from a search over all values of the features that a split may try."""
    n = np.bincount(y, copies, 2)
    share = n[1] * weights[1] / (n @ weights)
    out = np.full(len(y), share)
    if not n.all() or len(y) < 2 * params.min_samples_leaf:
        return out

    def purity(rows):
        w = np.bincount(y[rows], copies[rows], 2) * weights
        return (w @ w) / w.sum()

    order, step = forest._feature_order(params, tree, path, x.shape[1]), params.tried(x.shape[1])
    for start in range(0, len(order), step):
        best = None
        for feature in order[start : start + step]:
            for value in np.unique(x[:, feature])[:-1]:
                left = x[:, feature] <= value
                if min(left.sum(), (~left).sum()) >= params.min_samples_leaf:
                    score = purity(left) + purity(~left)
                    if best is None or score > best[0]:
                        best = score, left
        if best:
            for side, rows in enumerate((best[1], ~best[1])):
                out[rows] = plain_tree(x[rows], y[rows], copies[rows], weights, params, tree, forest._child(path, side))
            return out
    return out


def leaf_shares(model, x, tree):
    e = model.ensemble
    node = np.zeros(len(x), int)
    steps = 0
    while (e.feature[tree, node] >= 0).any():
        inner = e.feature[tree, node] >= 0
        left = x[np.arange(len(x)), np.maximum(e.feature[tree, node], 0)] <= e.threshold[tree, node]
        node = np.where(inner, np.where(left, e.left[tree, node], e.right[tree, node]), node)
        steps += 1
    return e.value[tree, node], steps


def test_forest_equals_plain_trees(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 40, (300, 5)).astype(float)
    y = (x[:, 0] * x[:, 1] % 7 < 2).astype(int)
    rows = spark.createDataFrame([(i, x[i].tolist(), int(y[i])) for i in range(300)], "_rid int, features array<double>, label int").repartition(3)
    params = forest.ForestParams(n_estimators=4, seed=9)
    whole = forest.fit_random_forest(TrainingSet(rows), params)
    parts = forest.fit_random_forest(TrainingSet(rows), params, task_rows=40)
    keys = np.array([r[0] for r in rows.orderBy("_rid").select(F.xxhash64("_rid")).collect()], np.int64).view(np.uint64)
    for tree in range(4):
        copies = forest._copies(keys, 9, tree)
        drawn = copies > 0
        n = np.bincount(y, copies, 2)
        want = plain_tree(x[drawn], y[drawn], copies[drawn], n.sum() / (2 * n), params, tree, 1)
        for model in (whole, parts):
            assert np.allclose(leaf_shares(model, x[drawn], tree)[0], want)
    probability = whole.predict(rows, "features").orderBy("_rid").toPandas().predicted_probability
    assert np.allclose(probability, np.mean([leaf_shares(parts, x, t)[0] for t in range(4)], axis=0))
    path = tempfile.mkdtemp(prefix="rare-events-forest-")
    parts.save(spark, path)
    assert np.allclose(TreeClassifier.load(spark, path).ensemble.margin_numpy(x), parts.ensemble.margin_numpy(x))


def test_trees_have_no_depth_limit(spark):
    # Made-up labels that alternate along one feature: each cut frees little.
    rows = [(i, [float(i)], (i // 2) % 2) for i in range(240)]
    df = spark.createDataFrame(rows, "_rid int, features array<double>, label int")
    model = forest.fit_random_forest(TrainingSet(df), forest.ForestParams(n_estimators=12, min_samples_leaf=1))
    x = np.arange(240.0)[:, None]
    assert max(leaf_shares(model, x, tree)[1] for tree in range(12)) > 30


def test_a_task_sums_a_node_once_and_drops_pure_ones():
    rng = np.random.default_rng(5)
    params = forest.ForestParams(n_estimators=1)
    x, y, key = rng.integers(0, 9, (4, 600)).astype(np.uint8), np.arange(600) % 2.0, rng.integers(0, 2**62, 600)
    y[x[0] > 4] = 0.0
    parts = [slice(i, i + 100) for i in range(0, 600, 100)]
    blocks = pd.DataFrame({
        "data": 0, "bins": [x[:, p].tobytes() for p in parts], "label": [y[p].tobytes() for p in parts],
        "weight": [np.ones(100).tobytes()] * 6, "key": [key[p].tobytes() for p in parts], "margins": b"",
    })
    root = forest._Tree(0, np.ones(2), open={0: (1, 600, 0)})
    assert len(pd.concat(forest._level_sums([root], params, 50)(iter([blocks])))) == 1
    # All rows right of this cut are of one class, so the node there is a leaf and none of them moves.
    left, right = (np.array([int(y[rows].size - y[rows].sum()), int(y[rows].sum()), int(rows.sum())]) for rows in (x[0] <= 4, x[0] > 4))
    order = list(forest._feature_order(params, 0, 1, 4))
    root.open[0] = (1, 600, order.index(0) // 2 * 2)
    forest._split_large(root, {"node": 0, "which": order.index(0) % 2, "cut": 4, "score": 1.0, "totals": left + right, "below": left}, params, 4)
    assert list(root.open) == [1]
    assert root.nodes[2] == [-1, 0, -1, -1, 0.0, float(right[0]), 0.0]
    sent = pd.concat(forest._rows_of_nodes([root], params)(iter([blocks])))
    assert sent["node"].tolist() == [1]
