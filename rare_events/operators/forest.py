"""Random forests of any depth (Breiman, 2001), with classes balanced inside every tree's sample.

A row's copies in a tree's bootstrap sample follow a Poisson law and are drawn from
the row's key, so no sample is ever stored.  Classes weigh ``n / (2 x class rows)``
within that sample.  Each split takes the best Gini cut among the square root of the
feature count, and looks at further features only while none of those can be cut.

Features are cut into at most 256 bins and packed as for the boosters.  Nodes with
more than ``task_rows`` rows are split by histograms summed over all tasks, one level
of all trees a pass; a task sends one histogram a node, and only the best cuts reach
the driver.  As soon as a node is smaller, its rows go to one task, which grows the
rest of the tree there, to any depth; rows of nodes of one class stay where they are.
Counts are whole numbers, so a forest is the same wherever its nodes were split.

The model holds a node for every few training rows of a noisy table, as unlimited
depth implies; ``min_samples_leaf`` bounds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import functions as F

from rare_events.operators.boosting import BINS, TrainingSet, bin_limits, packed_blocks, row_draws, Block
from rare_events.operators.trees import TreeClassifier, TreeEnsemble
from rare_events.session import checkpoint_dir
from rare_events.workers import ship_package

TASK_ROWS = 200_000
COPIES = np.cumsum([np.exp(-1.0) / f for f in (1, 1, 2, 6, 24, 120, 720, 5040, 40320, 362880, 3628800)])
KINDS = 2 * (len(COPIES) + 1)
CUT_SCHEMA = "tree int, node long, which int, cut int, score double, totals array<long>, below array<long>"
NODE = np.dtype([("feature", "i4"), ("cut", "i4"), ("left", "i8"), ("right", "i8"), ("value", "f8"), ("cover", "f8"), ("gain", "f8")])


@dataclass(frozen=True)
class ForestParams:
    n_estimators: int = 300
    min_samples_leaf: int = 2
    max_features: int | None = None  # None: the square root of the feature count
    seed: int = 42

    def tried(self, width: int) -> int:
        return self.max_features or max(1, int(np.sqrt(width)))


def _copies(key: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is in the sample of a tree."""
    draws, copies = row_draws(key, seed, tree), np.zeros(len(key), np.uint8)
    for limit in COPIES:
        copies += draws >= limit
    return copies


def _kinds(label: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """A number for each row that stands for its copies and its label."""
    return 2 * copies + label.astype(np.uint8)


def _class_copies(kinds: np.ndarray) -> np.ndarray:
    """How many copies of either class the rows stand for."""
    rows = np.bincount(kinds, minlength=KINDS).reshape(-1, 2)
    return np.arange(len(rows)) @ rows


def _child(path: int, side: int) -> int:
    """A name for each place in a tree, from which its features are drawn."""
    return (path * 0x9E3779B97F4A7C15 + 2 * side + 1) % 2**64


def _feature_order(params: ForestParams, tree: int, path: int, width: int) -> np.ndarray:
    return np.random.default_rng([params.seed & 0xFFFFFFFF, tree, path]).permutation(width)


def _purity(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of squared class weights over their total; larger is purer."""
    a, b = counts[0] * weights[0], counts[1] * weights[1]
    return np.divide(a * a + b * b, a + b, out=np.zeros(a.shape), where=a + b > 0)


def _best_cut(sums: np.ndarray, weights: np.ndarray, least: int) -> tuple[int, int, float] | None:
    """Histogram, bin and purity of the best cut in ``sums`` (both classes' copies, and rows; x histograms x bins)."""
    left = np.cumsum(sums, axis=2)
    right = left[:, :, -1:] - left
    score = np.where((left[2] >= least) & (right[2] >= least), _purity(left, weights) + _purity(right, weights), -1.0)
    best = int(score.argmax())
    if score.flat[best] < 0:
        return None
    return best // BINS, best % BINS, float(score.flat[best])


def _histograms(bins: np.ndarray, features: np.ndarray, rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Both classes' copies, and rows, by feature and bin; ``kinds`` are those of ``rows``."""
    sums = np.zeros((3, len(features), BINS), np.int64)
    first = kinds * np.uint16(BINS)
    for i, feature in enumerate(features):
        # Counting each kind of row at once is cheaper than adding up copies for every class.
        counts = np.bincount(first + bins[feature].take(rows), minlength=KINDS * BINS).reshape(-1, 2 * BINS)
        sums[:2, i] = (np.arange(len(counts)) @ counts).reshape(2, BINS)
        sums[2, i] = counts.sum(axis=0).reshape(2, BINS).sum(axis=0)
    return sums


def _leaf(totals: np.ndarray, weights: np.ndarray) -> list:
    """A node without a split, from its copies of either class."""
    cover = float(totals @ weights)
    return [-1, 0, -1, -1, totals[1] * weights[1] / cover if cover else 0.0, cover, 0.0]


def _grow_from(bins: np.ndarray, kinds: np.ndarray, weights: np.ndarray, params: ForestParams, tree: int, path: int) -> np.ndarray:
    """All nodes below and including one whose rows are at hand, the node itself first."""
    width, nodes = len(bins), []
    waiting = [(np.arange(len(kinds)), path, None)]
    while waiting:
        rows, path, parent = waiting.pop()
        if parent is not None:
            at, side = parent
            nodes[at][side] = len(nodes)
        inside = kinds.take(rows)
        totals = _class_copies(inside)
        node = _leaf(totals, weights)
        nodes.append(node)
        if not totals.all() or len(rows) < 2 * params.min_samples_leaf:
            continue
        order, found = _feature_order(params, tree, path, width), None
        step = params.tried(width)
        for start in range(0, width, step):
            tried = order[start : start + step]
            found = _best_cut(_histograms(bins, tried, rows, inside), weights, params.min_samples_leaf)
            if found:
                break
        if not found:
            continue
        node[0], node[1], node[6] = int(tried[found[0]]), found[1], found[2] - float(_purity(totals, weights))
        left = bins[node[0]].take(rows) <= found[1]
        at = len(nodes) - 1
        waiting += [(rows[~left], _child(path, 1), (at, 3)), (rows[left], _child(path, 0), (at, 2))]
    return np.array([tuple(node) for node in nodes], NODE)


@dataclass
class _Tree:
    """The upper part of a tree; ``open`` maps nodes still to be split to their place, rows and features tried."""

    number: int
    weights: np.ndarray
    nodes: list[list] = field(default_factory=lambda: [[-1, 0, -1, -1, 0.0, 0.0, 0.0]])
    open: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def open_rows(self, bins: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every open node that some of ``rows`` reach, with these."""
        waiting = [(0, rows)]
        while waiting:
            at, rows = waiting.pop()
            feature, cut, left, right = self.nodes[at][:4]
            if len(rows) and at in self.open:
                yield at, rows
            elif len(rows) and feature >= 0:
                below = bins[feature].take(rows) <= cut
                waiting += [(right, rows[~below]), (left, rows[below])]


def _rows_at_hand(batches: Iterator[pd.DataFrame]) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Bins, labels and keys of all blocks of a task."""
    blocks = [Block(row) for batch in batches for row in batch.itertuples(index=False)]
    if not blocks:
        return None
    return np.concatenate([b.bins for b in blocks], axis=1), *(np.concatenate([getattr(b, name) for b in blocks]) for name in ("label", "key"))


def _class_counts(params: ForestParams):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (at_hand := _rows_at_hand(batches)) is None:
            return
        _, label, key = at_hand
        sums = np.zeros((params.n_estimators, 3), np.int64)
        for tree in range(params.n_estimators):
            copies = _copies(key, params.seed, tree)
            sums[tree] = *_class_copies(_kinds(label, copies)), np.count_nonzero(copies)
        yield pd.DataFrame({"tree": np.arange(params.n_estimators), "zeros": sums[:, 0], "ones": sums[:, 1], "n": sums[:, 2]})
    return run


def _level_sums(trees: list[_Tree], params: ForestParams, task_rows: int):
    """Histograms of the features that each large node tries next, one for all rows of a task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (at_hand := _rows_at_hand(batches)) is None:
            return
        bins, label, key = at_hand
        for tree in trees:
            copies, out = _copies(key, params.seed, tree.number), []
            kinds = _kinds(label, copies)
            for node, rows in tree.open_rows(bins, np.flatnonzero(copies)):
                path, n, tried = tree.open[node]
                if n > task_rows:
                    features = _next_features(params, tree.number, path, len(bins), tried)
                    out.append((tree.number, node, _histograms(bins, features, rows, kinds.take(rows)).astype(np.int32).tobytes()))
            if out:
                yield pd.DataFrame(out, columns=["tree", "node", "sums"])
    return run


def _next_features(params: ForestParams, tree: int, path: int, width: int, tried: int) -> np.ndarray:
    return _feature_order(params, tree, path, width)[tried : tried + params.tried(width)]


def _node_cuts(trees: dict[int, _Tree], params: ForestParams):
    """The best cut of a large node, with the copies of either class and the rows in all and left of it."""
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        tree = int(batch["tree"].iloc[0])
        sums = sum(np.frombuffer(s, np.int32).astype(np.int64) for s in batch["sums"]).reshape(3, -1, BINS)
        which, cut, score = _best_cut(sums, trees[tree].weights, params.min_samples_leaf) or (-1, 0, 0.0)
        totals, left = sums[:, 0].sum(axis=1), sums[:, which, : cut + 1].sum(axis=1)
        return pd.DataFrame([(tree, int(batch["node"].iloc[0]), which, cut, score, totals, left)], columns=["tree", "node", "which", "cut", "score", "totals", "below"])
    return run


def _rows_of_nodes(trees: list[_Tree], params: ForestParams):
    """The rows of every open node, packed by task."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if (at_hand := _rows_at_hand(batches)) is None:
            return
        bins, label, key = at_hand
        for tree in trees:
            copies = _copies(key, params.seed, tree.number)
            kinds = _kinds(label, copies)
            out = [(tree.number, node, bins.take(rows, axis=1).tobytes(), kinds.take(rows).tobytes())
                   for node, rows in tree.open_rows(bins, np.flatnonzero(copies))]
            if out:
                yield pd.DataFrame(out, columns=["tree", "node", "bins", "kinds"])
    return run


def _finish(trees: dict[int, _Tree], params: ForestParams):
    def run(batch: pd.DataFrame) -> pd.DataFrame:
        number, node = int(batch["tree"].iloc[0]), int(batch["node"].iloc[0])
        kinds = [np.frombuffer(b, np.uint8) for b in batch["kinds"]]
        bins = np.concatenate([np.frombuffer(b, np.uint8).reshape(-1, len(k)) for b, k in zip(batch["bins"], kinds)], axis=1)
        tree = trees[number]
        nodes = _grow_from(bins, np.concatenate(kinds), tree.weights, params, number, tree.open[node][0])
        return pd.DataFrame({"tree": [number], "node": [node], "nodes": [nodes.tobytes()]})
    return run


def _split_large(tree: _Tree, found, params: ForestParams, width: int) -> None:
    """Split a node by its best cut, or move on to its next features."""
    path, rows, tried = tree.open.pop(found["node"])
    order = _next_features(params, tree.number, path, width, tried)
    totals, left = np.array(found["totals"]), np.array(found["below"])
    node = tree.nodes[found["node"]]
    node[:] = _leaf(totals[:2], tree.weights)
    if not totals[:2].all():
        return
    if found["which"] >= 0:
        node[0], node[1], node[6] = int(order[found["which"]]), found["cut"], found["score"] - float(_purity(totals[:2], tree.weights))
        for side, counts in enumerate((left, totals - left)):
            node[2 + side] = len(tree.nodes)
            if counts[:2].all():
                tree.open[len(tree.nodes)] = (_child(path, side), int(counts[2]), 0)
            tree.nodes.append(_leaf(counts[:2], tree.weights))
    elif tried + len(order) < width:
        tree.open[found["node"]] = (path, rows, tried + len(order))


def fit_random_forest(source: TrainingSet, params: ForestParams = ForestParams(), task_rows: int = TASK_ROWS) -> TreeClassifier:
    """Fit ``params.n_estimators`` trees; the probability is the mean of their leaves' class shares."""
    spark = source.rows.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    limits = bin_limits(source.rows, source.features)
    width = len(limits)
    blocks = packed_blocks(0, source, limits).hint("rebalance").checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    counts = blocks.mapInPandas(_class_counts(params), "tree int, zeros long, ones long, n long").groupBy("tree").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "n")])
    trees = {}
    for r in counts.collect():
        weights = np.array([(r["zeros"] + r["ones"]) / (2 * c) if c else 0.0 for c in (r["zeros"], r["ones"])])
        trees[r["tree"]] = _Tree(r["tree"], weights, open={0: (1, r["n"], 0)} if r["n"] else {})
    while large := [t for t in trees.values() if any(n > task_rows for _, n, _ in t.open.values())]:
        sums = blocks.mapInPandas(_level_sums(large, params, task_rows), "tree int, node long, sums binary")
        cuts = sums.groupBy("tree", "node").applyInPandas(_node_cuts({t.number: t for t in large}, params), CUT_SCHEMA)
        # In a fixed order, so that nodes get the same places in every run.
        for found in sorted(cuts.collect(), key=lambda r: (r["tree"], r["node"])):
            _split_large(trees[found["tree"]], found, params, width)

    # A fixed number of partitions keeps the trees apart, however small their rows are.
    parts = max(2 * spark.sparkContext.defaultParallelism, sum(n for t in trees.values() for _, n, _ in t.open.values()) // task_rows)
    rows = blocks.mapInPandas(_rows_of_nodes(list(trees.values()), params), "tree int, node long, bins binary, kinds binary")
    grown = rows.repartition(parts, "tree", "node").groupBy("tree", "node").applyInPandas(_finish(trees, params), "tree int, node long, nodes binary").collect()
    blocks.unpersist()
    return TreeClassifier(_ensemble(trees, grown, limits), "BalancedRandomForest", False)


def _ensemble(trees: dict[int, _Tree], grown: list, limits: list[np.ndarray]) -> TreeEnsemble:
    """One node table from the upper parts and what was grown below them."""
    parts = {number: [np.array([tuple(node) for node in tree.nodes], NODE)] for number, tree in trees.items()}
    for r in sorted(grown, key=lambda r: (r["tree"], r["node"])):
        upper = parts[r["tree"]]
        nodes = np.frombuffer(r["nodes"], NODE).copy()
        # The first node takes its place in the upper part; the others follow what is there.
        shift = sum(map(len, upper)) - 1
        for side in ("left", "right"):
            nodes[side][nodes[side] > 0] += shift
        upper[0][r["node"]] = nodes[0]
        upper.append(nodes[1:])
    whole = [np.concatenate(parts[number]) for number in sorted(parts)]
    nodes = np.concatenate(whole)
    tree = np.repeat(np.arange(len(whole)), [len(w) for w in whole])
    edges = np.zeros((len(limits), BINS))
    for feature, values in enumerate(limits):
        edges[feature, : len(values)] = values
    columns = {name: nodes[name] for name in ("feature", "left", "right", "value", "cover", "gain")}
    columns["threshold"] = np.where(nodes["feature"] >= 0, edges[nodes["feature"], nodes["cut"]], 0.0)
    return TreeEnsemble.from_nodes(tree, np.concatenate([np.arange(len(w)) for w in whole]), columns, len(limits), 1.0 / len(whole))
