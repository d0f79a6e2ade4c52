"""Permutation importance against a model whose answer is known, and crowded scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rare_events.operators import metrics as M
from rare_events.operators.trees import TreeEnsemble


def test_crowded_scores_spread_over_buckets(spark):
    rng = np.random.default_rng(5)
    scores = np.concatenate([10.0 ** rng.uniform(-9, -3, 3000), [0.0, 1.0, 0.5, 1e-300, 1 - 1e-16]])
    labels = (rng.random(len(scores)) < 0.2).astype(int)
    df = spark.createDataFrame([(1, int(y), float(s)) for y, s in zip(labels, scores)], "run_id int, true_label int, predicted_probability double")
    counts = M.score_counts(df)
    sizes = [r["count"] for r in counts.groupBy(M.score_bucket(F.col("score"))).count().collect()]
    assert len(sizes) > 1000 and max(sizes) < 20
    got = M.ranking_metrics(M.cumulative_counts(counts)).first()
    order = np.argsort(-scores, kind="stable")
    y = labels[order]
    precision = np.cumsum(y) / np.arange(1, len(y) + 1)
    assert got["pr_auc"] == pytest.approx((precision * y).sum() / y.sum(), rel=1e-9)
    ranks = scores.argsort().argsort() + 1
    p, n = y.sum(), len(y) - y.sum()
    assert got["roc_auc"] == pytest.approx((ranks[labels == 1].sum() - p * (p + 1) / 2) / (p * n), rel=1e-9)


def test_rows_reach_the_leaves_of_a_plain_walk():
    rng = np.random.default_rng(4)
    # Made-up trees: a long chain, which no table of a few levels holds, and a lone leaf.
    size = 41
    feature, left, right = np.full((2, size), -1), np.full((2, size), -1), np.full((2, size), -1)
    inner = np.arange(0, size - 1, 2)
    feature[0, inner], left[0, inner], right[0, inner] = rng.integers(0, 3, len(inner)), inner + 1, inner + 2
    threshold, value = rng.integers(0, 6, (2, size)).astype(float), rng.normal(size=(2, size))
    ensemble = TreeEnsemble(feature, threshold, left, right, value, np.ones((2, size)), np.zeros((2, size)), np.ones(2), n_features=4)
    x = rng.integers(0, 7, (500, 4)).astype(float)
    x[rng.random(x.shape) < 0.1] = np.nan

    def plain(row):
        node = 0
        while feature[0, node] >= 0:
            node = left[0, node] if row[feature[0, node]] <= threshold[0, node] else right[0, node]
        return value[0, node] + value[1, 0]

    assert np.array_equal(ensemble.margin_numpy(x), [plain(row) for row in x])
    assert ensemble.margin_numpy(x[:0]).shape == (0,)
