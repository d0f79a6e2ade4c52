"""Fitted models against independent NumPy solutions and their invariants."""

from __future__ import annotations

import itertools
import math
import tempfile
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rare_events.operators import anomaly, boosting, classifiers, trees
from rare_events.operators.boosting import SecondOrderParams, TrainingSet, fit_boosters, fit_second_order
from rare_events.operators.linear import fit_newton_logistic
from rare_events.plans import modelling as Mo
from rare_events.workers import ship_package


@pytest.fixture(scope="module")
def run(spark, sf001):
    ship_package(spark)
    return Mo.build_run(spark, sf001, boosting=SecondOrderParams(n_estimators=5))


def test_newton_matches_numpy(spark, run):
    train = run.train
    neg, pos = classifiers.class_counts(train)
    model = fit_newton_logistic(train, "features", "label", classifiers.balanced_weight(neg, pos), lam=1.0)
    pdf = train.select("features", "label").toPandas()
    x = np.hstack([np.stack(pdf.features.to_numpy()), np.ones((len(pdf), 1))])
    y = pdf.label.to_numpy(float)
    n = len(y)
    s = np.where(y == 1, n / (2 * pos), n / (2 * neg))
    pen = np.ones(x.shape[1])
    pen[-1] = 0
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        g = x.T @ (s * (p - y)) + pen * b
        h = (x * (s * p * (1 - p))[:, None]).T @ x + np.diag(pen)
        b = b - np.linalg.solve(h, g)
    got = np.array(model.coefficients + [model.intercept])
    assert np.allclose(got, b, rtol=1e-4, atol=1e-6)


def test_forest_scores(spark, run):
    scores = run.prepared.agg(F.min("anomaly_score"), F.max("anomaly_score")).first()
    assert 0 < scores[0] <= scores[1] <= 1
    dims = run.chain.features.width
    # Made-up rows for the test: one typical row and one far outlier.
    rows = spark.createDataFrame([([0.0] * dims,), ([50.0] * dims,)], "features array<double>")
    vals = [r[0] for r in rows.select(run.chain.forest.score_column(spark, F.col("features"))).collect()]
    assert vals[1] > vals[0]
    flipped = run.train.withColumn("label", 1 - F.col("label"))
    again = anomaly.fit_isolation_forest(flipped, "features", 300, 256, 42)
    x = np.stack(run.train.select("features").limit(20).toPandas().features.to_numpy())
    assert np.allclose(again.score_numpy(x), run.chain.forest.score_numpy(x))


def test_forest_scores_equal_a_walk_row_by_row(run, monkeypatch):
    forest = run.chain.forest
    x = np.stack(run.train.select("features").limit(25).toPandas().features.to_numpy())
    x[3, 0] = np.nan
    paths = np.zeros(len(x))
    for row, values in enumerate(np.nan_to_num(x)):
        for t in range(len(forest.feature)):
            node = 0
            while forest.feature[t, node] >= 0:
                side = forest.left if values[forest.feature[t, node]] <= forest.threshold[t, node] else forest.right
                node = side[t, node]
            paths[row] += forest.leaf_path[t, node]
    monkeypatch.setattr(anomaly, "ROWS_AT_ONCE", 10)
    assert np.allclose(forest.score_numpy(x), 2.0 ** (-paths / len(forest.feature) / anomaly.average_path_length([forest.m])[0]))


def _brute_shap(ens, x, t):
    f, thr, left, right = ens.feature[t], ens.threshold[t], ens.left[t], ens.right[t]
    value, cover = ens.value[t], ens.cover[t]
    used = sorted({int(v) for v in f if v >= 0})

    def expect(node, subset):
        if f[node] < 0:
            return value[node]
        if f[node] in subset:
            nxt = left[node] if x[f[node]] <= thr[node] else right[node]
            return expect(nxt, subset)
        l, r = left[node], right[node]
        return (cover[l] * expect(l, subset) + cover[r] * expect(r, subset)) / cover[node]

    phi = np.zeros(ens.n_features)
    m = len(used)
    for i in used:
        others = [j for j in used if j != i]
        for size in range(len(others) + 1):
            for subset in itertools.combinations(others, size):
                wgt = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += wgt * (expect(0, set(subset) | {i}) - expect(0, set(subset)))
    return phi


def test_tree_shap_is_exact(spark, run):
    ens = run.model("hybrid").ensemble
    x = np.stack(run.test.select("hybrid_features").limit(5).toPandas().hybrid_features.to_numpy())
    phi = ens.shap_numpy(x)
    assert np.allclose(phi.sum(axis=1) + ens.expected_value(), ens.margin_numpy(x), rtol=1e-6, atol=1e-9)
    single = trees.TreeEnsemble(ens.feature[:1], ens.threshold[:1], ens.left[:1], ens.right[:1], ens.value[:1],
                                ens.cover[:1], ens.gain[:1], np.array([1.0]), 1.0, ens.n_features)
    one = single.shap_numpy(x[:2])
    for row in range(2):
        assert np.allclose(one[row], _brute_shap(single, x[row], 0), atol=1e-9)
    imp = trees.gain_importance(ens)
    assert abs(imp.sum() - 1.0) < 1e-9 and (imp >= 0).all()


def test_every_booster_parameter_changes_the_scores(spark, run):
    base = SecondOrderParams(n_estimators=4, max_depth=3)
    changes = {"n_estimators": 5, "max_depth": 2, "learning_rate": 0.2, "subsample": 0.5, "colsample_bytree": 0.3,
               "reg_lambda": 9.0, "min_child_weight": 12.0}
    fits = [base, *(replace(base, **{name: value}) for name, value in changes.items())]
    models = fit_boosters([TrainingSet(run.train)], [(0, params) for params in fits])
    x = np.stack(run.train.select("features").toPandas().features.to_numpy())
    margins = [model.ensemble.margin_numpy(x) for model in models]
    for name, changed in zip(changes, margins[1:]):
        assert not np.allclose(changed, margins[0]), name
    for model in models:
        trees_ = model.ensemble
        reached = np.zeros(trees_.feature.shape, bool)
        for t, node in zip(*np.nonzero(trees_.feature >= 0)):
            reached[t, [trees_.left[t, node], trees_.right[t, node]]] = True
        assert (trees_.cover[reached] >= model.params.min_child_weight - 1e-9).all()


def _best_tree_margin(x, g, h, depth, params):
    """One tree grown by trying every cut of every feature."""
    def leaf():
        return np.full(len(g), -g.sum() / (h.sum() + params.reg_lambda) * params.learning_rate)

    def worth(rows):
        return g[rows].sum() ** 2 / (h[rows].sum() + params.reg_lambda)

    best, where = 1e-9, None
    for j in range(x.shape[1] if depth else 0):
        for cut in np.unique(x[:, j])[:-1]:
            left = x[:, j] <= cut
            if min(h[left].sum(), h[~left].sum()) < params.min_child_weight:
                continue
            gain = worth(left) + worth(~left) - worth(slice(None))
            if gain > best + 1e-12:
                best, where = gain, left
    if where is None:
        return leaf()
    out = np.empty(len(g))
    for rows in (where, ~where):
        out[rows] = _best_tree_margin(x[rows], g[rows], h[rows], depth - 1, params)
    return out


def test_booster_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(150, 4))
    x[:, 3] = x[:, 3] > 1.5
    y = (x[:, 0] * x[:, 1] + x[:, 3] > 0.4).astype(int)
    rows = spark.createDataFrame([(i, x[i].tolist(), int(y[i])) for i in range(150)], "_rid int, features array<double>, label int")
    # More trees than a block leaves to replay, so that its margins are written anew on the way.
    params = SecondOrderParams(n_estimators=18, max_depth=2, learning_rate=0.3, subsample=1.0, colsample_bytree=1.0)
    got = fit_second_order(rows.repartition(3), params=params, weight=F.col("label") + 1).ensemble.margin_numpy(x)
    margin = np.zeros(150)
    for _ in range(params.n_estimators):
        p = 1 / (1 + np.exp(-margin))
        margin += _best_tree_margin(x, (y + 1) * (p - y), (y + 1) * p * (1 - p), 2, params)
    assert np.allclose(got, margin, atol=1e-8)


def test_boosters_grow_alike_in_tasks_and_in_passes(spark, run):
    fits = [(0, SecondOrderParams(n_estimators=4, max_depth=4)), (1, SecondOrderParams(n_estimators=3, max_depth=2, seed=1))]
    sets = [run.training_set("features"), run.training_set("hybrid_features")]
    for whole, passed in zip(fit_boosters(sets, fits), fit_boosters(sets, fits, task_bytes=0)):
        assert (whole.ensemble.feature == passed.ensemble.feature).all()
        assert np.allclose(whole.ensemble.threshold, passed.ensemble.threshold)
        assert np.allclose(whole.ensemble.value, passed.ensemble.value)


def test_passes_grow_the_same_trees_however_histograms_are_summed(spark, run):
    source = run.training_set("hybrid_features")
    limits = boosting.bin_limits(source.rows, source.features)
    sizes = [[len(cuts) + 1 for cuts in limits]]
    blocks = boosting.packed_blocks(0, source, limits).repartition(3).localCheckpoint()
    grown = []
    # All levels by shuffles, the upper ones without, and all without.
    for gathered_bytes in (0, 16 * 3 * sum(sizes[0]), boosting.GATHERED_BYTES):
        fits = [boosting._Fit(0, 0, 0, len(limits), SecondOrderParams(n_estimators=7, max_depth=4), boosting._Tree(4))]
        grown.append(boosting._fit_in_passes(blocks, fits, sizes, gathered_bytes)[0][0])
    for other in grown[1:]:
        assert all(np.array_equal(grown[0][name], other[name]) for name in ("tree", "node", "split", "feature", "cut"))
        assert np.allclose(grown[0]["value"], other["value"])


def test_small_sets_grow_in_tasks_however_many_there_are(spark, monkeypatch):
    rows = spark.range(400).select(F.col("id").alias("_rid"), F.array(F.col("id") % 17, F.col("id") % 5).cast("array<double>").alias("features"),
                                   (F.col("id") % 17 > 12).cast("int").alias("label"))
    monkeypatch.delattr(boosting, "_fit_in_passes")
    params = SecondOrderParams(n_estimators=2, max_depth=2)
    # A row takes 26 bytes: one set fits the limit, three together do not.
    models = fit_boosters([TrainingSet(rows)] * 3, [(i, params) for i in (0, 1, 2, 2)], task_bytes=400 * 26)
    assert all(np.array_equal(model.ensemble.value, models[0].ensemble.value) for model in models)


@pytest.mark.parametrize("least", [0.0, 1.0, 4.0])
def test_a_booster_is_the_same_by_plain_sums_and_by_differences(least):
    rng = np.random.default_rng(7)
    sizes, n = [256] * 4 + [2, 2, 5], 900
    bins = np.stack([rng.integers(0, size, n) for size in sizes]).astype(np.uint8)
    bins[5] = 1 - bins[4]  # both give the same cut
    label = (bins[0] + rng.integers(0, 99, n) > 250).astype(float)
    row = SimpleNamespace(data=0, bins=bins.tobytes(), label=label.tobytes(), weight=(1 + 9 * label).tobytes(), key=rng.integers(0, 2**62, n).tobytes(), margins=b"")
    grown = []
    for few_rows in (0, n):
        fit = boosting._Fit(0, 0, 0, len(sizes), SecondOrderParams(n_estimators=25, min_child_weight=least), boosting._Tree(5))
        boosting._grow(fit, [boosting.Block(row)], sizes, few_rows)
        grown.append(boosting._nodes(fit.grown))
    assert np.array_equal(*grown)


def test_a_node_of_one_class_is_summed_exactly_for_one_column_only():
    rng = np.random.default_rng(3)
    sizes, n = [256, 256, 40, 2], 5000
    bins = np.stack([rng.integers(0, size, n) for size in sizes]).astype(np.uint8)
    slopes = boosting._slopes(np.zeros(n), np.zeros(n), np.full(n, 0.1))
    sums = boosting._sums(bins, np.zeros(n, np.int64), 1, slopes, sizes, np.arange(4))
    assert boosting._contenders(sums, SecondOrderParams()).sum() == 1


def test_joint_histograms_hold_those_of_every_column():
    rng = np.random.default_rng(5)
    sizes = [2, 256, 3, 2, 24, 7, 2]
    bins = np.stack([rng.integers(0, size, 3000) for size in sizes]).astype(np.uint8)
    node, slopes = rng.integers(0, 4, 3000), (rng.normal(size=3000), rng.random(3000))
    groups = boosting._bundles(sizes, np.arange(len(sizes)))
    assert len(groups) < len(sizes) and sorted(sum(groups, [])) == list(range(len(sizes)))
    joint = np.zeros((2, len(groups), 4 * boosting.BINS))
    boosting._joint_histograms(bins, node * boosting.BINS, slopes, sizes, groups, joint)
    for number, group in enumerate(groups):
        for column, sums in boosting._of_columns(joint[:, number].reshape(2, 4, -1), sizes, group):
            for side, slope in enumerate(slopes):
                assert np.allclose(sums[side].ravel(), np.bincount(node * boosting.BINS + bins[column], slope, 4 * boosting.BINS))


def test_a_booster_is_grown_only_when_it_is_asked_for(run):
    alone = replace(run, _models={}, chain=replace(run.chain))
    model = alone.model("ablation")
    assert "hybrid" not in alone._models
    assert np.array_equal(model.ensemble.value, run.model("ablation").ensemble.value)
