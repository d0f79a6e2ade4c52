"""Second-order boosted trees with regularised leaves (Chen and Guestrin, 2016).

For the margin ``m`` of a row of weight ``w`` and label ``y``::

    p = sigmoid(m);  g = w (p - y);  h = max(w p (1 - p), 1e-16)

A split maximises ``GL^2/(HL+lambda) + GR^2/(HR+lambda) - G^2/(H+lambda)`` among those that
leave at least ``min_child_weight`` of ``h`` on both sides; a leaf is worth
``-G / (H + lambda) * learning_rate``.

Features are cut into at most 256 bins once, and rows are packed into binary
blocks of one byte per value.  What follows depends on what limits the fit:

* Many rows: one pass over the blocks grows one level of *every* booster being
  fitted.  Each task sums gradient histograms for its rows.  While those of all tasks
  are small (``GATHERED_BYTES``), the driver adds them up, and of two siblings only the
  one with fewer rows is summed: the other one is what remains of their parent.  Larger
  ones, of many boosters or deep trees, are brought together by a shuffle on (booster,
  feature), and only the best cut of each open node reaches the driver.  A block carries
  the rows' margins.  Every ``REPLAYED_TREES`` trees are added to them, so that later
  passes need not walk these again, and every ``LINEAGE_WRITES`` such updates go to the
  checkpoint folder, which cuts their lineage.
* Few rows, as in a search or a study with dozens of boosters: thousands of passes
  would cost far more than the sums in them.  Once the packed blocks of a training
  set are known to be small (``TASK_BYTES``), every booster on it receives a copy and
  grows as a whole in a task of its own, all side by side.

Both grow the same trees from the same draws.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rare_events.operators.trees import TreeClassifier, TreeEnsemble
from rare_events.session import checkpoint_dir
from rare_events.workers import ship_package

HESSIAN_FLOOR = 1e-16
LEAST_GAIN = 1e-9
BINS = 256
LINEAGE_WRITES = 16
ROUNDING = 1e-6
FEW_ROWS = 30_000
TASK_BYTES = 64 << 20
MASKED_NODES = 128
GATHERED_BYTES = 64 << 20
REPLAYED_TREES = 3
REMAINDER = 1e-12

BLOCK_SCHEMA = "data int, bins binary, label binary, weight binary, key binary, margins binary"
CUT_COLUMNS = ("fit", "feature", "node", "cut", "gain", "gl", "hl", "g", "h")
NODE = np.dtype([("tree", "i4"), ("node", "i4"), ("split", "?"), ("feature", "i2"), ("cut", "u1"), ("h", "f8"), ("gain", "f8"), ("value", "f8")])


@dataclass(frozen=True)
class SecondOrderParams:
    n_estimators: int = 350
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.9
    colsample_bytree: float = 0.9
    reg_lambda: float = 1.0
    min_child_weight: float = 1.0
    seed: int = 42


@dataclass
class SecondOrderModel(TreeClassifier):
    """The fitted rounds; margin = sum of leaf values."""

    params: SecondOrderParams = SecondOrderParams()
    fit_seconds: float = 0.0


@dataclass
class TrainingSet:
    """Rows to fit on: a feature array, a 0/1 label, an optional weight and a key that seeds row draws."""

    rows: DataFrame
    features: str = "features"
    label: str = "label"
    weight: Column | None = None
    key: str = "_rid"


class _Tree:
    """A tree of full depth: the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    A node without a split sends every row left, so a walk always takes ``depth`` steps.
    """

    def __init__(self, depth: int):
        size = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature = np.zeros(size, np.int16)
        self.cut = np.full(size, BINS - 1, np.uint8)
        self.split = np.zeros(size, bool)
        self.g, self.h, self.gain, self.value = (np.zeros(size) for _ in range(4))

    def close(self, reg_lambda: float, learning_rate: float) -> None:
        total = self.h + reg_lambda
        self.value = np.divide(-self.g * learning_rate, total, out=np.zeros_like(total), where=total > 0)
        for level in range(self.depth):
            node = np.arange(2**level - 1, 2 ** (level + 1) - 1)
            ends = node[~self.split[node]]
            self.value[2 * ends + 1] = self.value[ends]

    def walk(self, bins: np.ndarray, steps: int) -> np.ndarray:
        """The place of every row among the nodes of level ``steps``, counted from the left."""
        place = np.zeros(bins.shape[1], np.min_scalar_type(2**steps - 1))
        for level in range(steps):
            first = 2**level - 1
            inner = np.flatnonzero(self.split[first : 2 * first + 1])
            if len(inner) <= MASKED_NODES:
                # Comparing whole columns of bytes beats looking up a split for every row.
                right = np.zeros(len(place), bool)
                for at in inner:
                    right |= (bins[self.feature[first + at]] > self.cut[first + at]) & (place == at)
            else:
                node = first + place.astype(np.int64)
                right = bins[self.feature[node], np.arange(len(place))] > self.cut[node]
            place <<= 1
            place |= right
        return place

    def values(self, bins: np.ndarray) -> np.ndarray:
        """What the tree adds to the margin of every row."""
        return self.value[2**self.depth - 1 :].take(self.walk(bins, self.depth))


class _Cuts(NamedTuple):
    """The best cut of each open node: its number among them, and the sums left of the cut and in all."""

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    gl: np.ndarray
    hl: np.ndarray
    g: np.ndarray
    h: np.ndarray


@dataclass
class _Fit:
    """A booster being grown; ``slot`` is its row in the margins of its set's blocks."""

    number: int
    data: int
    slot: int
    width: int
    params: SecondOrderParams
    tree: _Tree
    level: int = 0
    open: np.ndarray = field(default_factory=lambda: np.zeros(1, np.int64))
    recent: list[_Tree] = field(default_factory=list)
    grown: list[_Tree] = field(default_factory=list)
    seconds: float = 0.0
    above: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    sums: dict[int, np.ndarray] = field(default_factory=dict)

    @property
    def done(self) -> bool:
        return len(self.grown) >= self.params.n_estimators

    def columns(self) -> np.ndarray:
        """The features this round may split on."""
        if self.params.colsample_bytree >= 1.0:
            return np.arange(self.width)
        take = max(1, int(self.params.colsample_bytree * self.width))
        rng = np.random.default_rng([int(self.params.seed) & 0xFFFFFFFF, 7919, len(self.grown)])
        return np.sort(rng.choice(self.width, size=take, replace=False))

    def open_nodes(self) -> np.ndarray:
        """The number among the open nodes of every place in the level, or -1."""
        numbers = np.full(2**self.level, -1, np.int64)
        numbers[self.open - (2**self.level - 1)] = np.arange(len(self.open))
        return numbers

    def fewer_rows(self, some: np.ndarray) -> np.ndarray:
        """Which of every two open siblings seems to have fewer rows, judging by the bins of some rows."""
        node = self.open_nodes()[self.tree.walk(some, self.level)]
        rows = np.bincount(node + 1, minlength=len(self.open) + 1)[1:]
        return 2 * np.arange(len(self.open) // 2) + rows.reshape(-1, 2).argmin(axis=1)

    def pass_state(self, summed: np.ndarray | None = None) -> "_Pass":
        """The next pass, over all open nodes or only those numbered ``summed``."""
        wanted, nodes = self.open, self.open_nodes()
        if summed is not None:
            numbers = np.full(len(self.open) + 1, -1)
            numbers[summed] = np.arange(len(summed))
            wanted, nodes = self.open[summed], numbers[nodes]
        return _Pass(self.number, self.data, self.slot, self.recent, self.tree, self.level, wanted, nodes, self.columns(), len(self.grown), self.params)

    def with_siblings(self, feature: int, part: np.ndarray, summed: np.ndarray) -> np.ndarray:
        """The histograms of all open nodes: a sibling of a ``summed`` one holds what remains of their parent."""
        parent = self.sums[feature][:, :, : part.shape[2]][:, np.searchsorted(self.above, (self.open[::2] - 1) // 2)]
        rest, both = parent - part, np.empty((2, len(self.open), part.shape[2]))
        # What rounding leaves of an empty bin must not pass for rows.
        rest[1][rest[1] <= REMAINDER * parent[1]] = 0.0
        both[:, summed], both[:, summed ^ 1] = part, rest
        return both

    def advance(self, best: _Cuts) -> None:
        """Split the open nodes by their best cuts and move on to the next level or tree."""
        tree, node = self.tree, self.open[best.node]
        tree.g[node], tree.h[node] = best.g, best.h
        good = best.gain > LEAST_GAIN
        _, feature, cut, gain, gl, hl, g, h = (values[good] for values in best)
        node = node[good]
        tree.split[node], tree.feature[node], tree.cut[node], tree.gain[node] = True, feature, cut, gain
        tree.g[2 * node + 1], tree.h[2 * node + 1] = gl, hl
        tree.g[2 * node + 2], tree.h[2 * node + 2] = g - gl, h - hl
        self.level += 1
        self.above = self.open
        self.open = np.stack([2 * node + 1, 2 * node + 2], axis=1).ravel()
        if len(node) and self.level < self.params.max_depth:
            return
        tree.close(self.params.reg_lambda, self.params.learning_rate)
        self.grown.append(tree)
        self.recent.append(tree)
        self.tree, self.level, self.open, self.sums = _Tree(self.params.max_depth), 0, np.zeros(1, np.int64), {}


@dataclass
class _Pass:
    """What a task needs to know of one booster to sum its next histograms."""

    number: int
    data: int
    slot: int
    recent: list[_Tree]
    tree: _Tree
    level: int
    open: np.ndarray
    nodes: np.ndarray
    columns: np.ndarray
    round_no: int
    params: SecondOrderParams


class Block:
    """Views of one packed block: ``bins`` is features x rows, ``margins`` boosters x rows."""

    def __init__(self, row):
        self.data = int(row.data)
        self.label = np.frombuffer(row.label, np.float64)
        self.weight = np.frombuffer(row.weight, np.float64)
        self.key = np.frombuffer(row.key, np.uint64)
        n = len(self.label)
        self.bins = np.frombuffer(row.bins, np.uint8).reshape(-1, n)
        self.margins = np.frombuffer(row.margins, np.float64).reshape(-1, n)

    def margin(self, slot: int, recent: list[_Tree]) -> np.ndarray:
        margin = self.margins[slot].copy() if len(self.margins) else np.zeros(len(self.label))
        for tree in recent:
            margin += tree.values(self.bins)
        return margin


def row_draws(key: np.ndarray, seed: int, round_no: int) -> np.ndarray:
    """A uniform draw in [0, 1) for every key, by the splitmix64 mixer."""
    salt = np.random.SeedSequence([int(seed) & 0xFFFFFFFF, round_no]).generate_state(1, np.uint64)[0]
    z = key + salt
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    z = z ^ (z >> np.uint64(31))
    return (z >> np.uint64(11)).astype(np.float64) / 2.0**53


def _slopes(margin: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1.0 / (1.0 + np.exp(-margin))
    return weight * (p - label), np.maximum(weight * p * (1.0 - p), HESSIAN_FLOOR)


def _scan(sums: np.ndarray, params: SecondOrderParams) -> tuple[np.ndarray, ...]:
    """The best cut of every histogram in ``sums`` (2 x histograms x bins): cut, gain, gl, hl, g, h."""
    left = np.cumsum(sums, axis=2)
    g, h = left[:, :, -1:]
    gl, hl = left[:, :, :-1]
    gr, hr = g - gl, h - hl
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gl**2 / (hl + params.reg_lambda) + gr**2 / (hr + params.reg_lambda) - g**2 / (h + params.reg_lambda)
    least = max(params.min_child_weight, HESSIAN_FLOOR)
    gain = np.where((hl >= least) & (hr >= least), gain, 0.0)
    cut = gain.argmax(axis=1)
    at = np.arange(len(cut))
    return cut, gain[at, cut], gl[at, cut], hl[at, cut], g[:, 0], h[:, 0]


def bin_limits(rows: DataFrame, features: str) -> list[np.ndarray]:
    """Up to 255 ascending limits for each feature, from approximate quantiles; bin ``b`` ends at limit ``b``."""
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    values = rows.select(F.posexplode(features).alias("i", "v"))
    limits = values.groupBy("i").agg(F.percentile_approx("v", shares, 10_000).alias("limits")).collect()
    return [np.unique(r["limits"]) for r in sorted(limits, key=lambda r: r["i"])]


def packed_blocks(data: int, source: TrainingSet, limits: list[np.ndarray]) -> DataFrame:
    """The rows of one training set as blocks, without margins as long as all are 0."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            x = np.stack(batch["x"].to_numpy()).T
            bins = np.stack([np.searchsorted(cuts, values) for cuts, values in zip(limits, x)]).astype(np.uint8)
            yield pd.DataFrame({
                "data": [data],
                "bins": [bins.tobytes()],
                "label": [batch["y"].to_numpy(np.float64).tobytes()],
                "weight": [batch["w"].to_numpy(np.float64).tobytes()],
                "key": [batch["k"].to_numpy(np.int64).tobytes()],
                "margins": [b""],
            })

    weight = source.weight if source.weight is not None else F.lit(1.0)
    return source.rows.select(
        F.col(source.features).alias("x"),
        F.col(source.label).cast("double").alias("y"),
        weight.cast("double").alias("w"),
        F.xxhash64(source.key).alias("k"),
    ).mapInPandas(pack, BLOCK_SCHEMA)


def _bundles(sizes: list[int], columns: np.ndarray) -> list[list[int]]:
    """``columns`` in groups whose joint values fit one byte, such as eight yes-or-no columns."""
    groups, joint = [], BINS
    for column in sorted(columns, key=lambda c: sizes[c]):
        if joint * sizes[column] > BINS:
            groups.append([])
            joint = 1
        groups[-1].append(int(column))
        joint *= sizes[column]
    return groups


def _joint_histograms(bins: np.ndarray, start: np.ndarray, slopes: tuple[np.ndarray, ...], sizes: list[int], groups: list[list[int]],
                      sums: np.ndarray) -> None:
    """Add all rows' slopes to ``sums`` (2 x groups x nodes * bins); ``start`` is the first cell of a row's node."""
    for number, group in enumerate(groups):
        code, joint = bins[group[0]], sizes[group[0]]
        for column in group[1:]:
            code = code + bins[column] * np.uint8(joint)
            joint *= sizes[column]
        cells = start + code
        for side, slope in enumerate(slopes):
            sums[side, number] += np.bincount(cells, slope, sums.shape[2])


def _of_columns(joint: np.ndarray, sizes: list[int], group: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """The histogram of every column of a group (2 x nodes x bins) from their joint one."""
    if len(group) == 1:
        yield group[0], joint
        return
    below, cells = 1, int(np.prod([sizes[column] for column in group]))
    for column in group:
        sums = np.zeros(joint.shape)
        split = joint[:, :, :cells].reshape(*joint.shape[:2], -1, sizes[column], below)
        sums[:, :, : sizes[column]] = split.sum(axis=(2, 4))
        below *= sizes[column]
        yield column, sums


def _histograms(passes: list[_Pass], sizes: list[list[int]]):
    """Sum each booster's gradients by (feature, open node, bin) over the blocks of a task.

    ``sizes`` holds the number of bins of every feature of every training set.
    """
    widest = max(map(len, sizes))

    def run(blocks: Iterator[Block]) -> Iterator[tuple[int, tuple]]:
        groups = {fit.number: _bundles(sizes[fit.data], fit.columns) for fit in passes}
        sums: dict[int, np.ndarray] = {}
        for block in blocks:
            for fit in (fit for fit in passes if fit.data == block.data):
                if fit.number not in sums:
                    sums[fit.number] = np.zeros((2, len(groups[fit.number]), len(fit.open) * BINS))
                node = fit.nodes[fit.tree.walk(block.bins, fit.level)]
                used = node >= 0
                if fit.params.subsample < 1.0:
                    used &= row_draws(block.key, fit.params.seed, fit.round_no) < fit.params.subsample
                slopes, bins = _slopes(block.margin(fit.slot, fit.recent), block.label, block.weight), block.bins
                if 2 * np.count_nonzero(used) < len(used):
                    rows = np.flatnonzero(used)
                    node, bins, slopes = node[rows], bins[:, rows], tuple(slope[rows] for slope in slopes)
                else:
                    # Rows left out add nothing, which is cheaper than taking them out of every column.
                    node, slopes = np.maximum(node, 0), tuple(slope * used for slope in slopes)
                _joint_histograms(bins, node * BINS, slopes, sizes[fit.data], groups[fit.number], sums[fit.number])
        for fit in (fit for fit in passes if fit.number in sums):
            for joint, group in zip(sums[fit.number].swapaxes(0, 1), groups[fit.number]):
                for feature, part in _of_columns(joint.reshape(2, -1, BINS), sizes[fit.data], group):
                    yield fit.number * widest + feature, (fit.number, feature, part[:, :, : sizes[fit.data][feature]].copy())

    return run


def _totals(histograms: Iterator[tuple[int, tuple]]) -> dict[tuple[int, int], np.ndarray]:
    """The sum of all histograms of each (booster, feature), with two bins at least."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for _, (fit, feature, part) in histograms:
        if (fit, feature) not in sums:
            sums[fit, feature] = np.zeros((2, part.shape[1], max(2, part.shape[2])))
        sums[fit, feature][:, :, : part.shape[2]] += part
    return sums


def _best_cuts(sums: dict[tuple[int, int], np.ndarray], params: dict[int, SecondOrderParams]) -> Iterator[tuple[np.ndarray, ...]]:
    """The best cut of every open node on each (booster, feature)."""
    for (fit, feature), total in sums.items():
        best = _scan(total, params[fit])
        node = np.arange(len(best[0]))
        yield np.full(len(node), fit), np.full(len(node), feature), node, *best


def _with_margins(passes: list[_Pass]):
    """Blocks whose margins include every tree grown so far."""

    def run(block: Block) -> Block:
        slots = 1 + max((fit.slot for fit in passes if fit.data == block.data), default=-1)
        margins = np.zeros((slots, len(block.label)))
        for fit in passes:
            if fit.data == block.data:
                margins[fit.slot] = block.margin(fit.slot, fit.recent)
        block.margins = margins
        return block

    return run


def _nodes(trees: list[_Tree]) -> np.ndarray:
    """The nodes that exist in ``trees``, by tree and place."""
    parts = []
    for number, tree in enumerate(trees):
        inner = np.flatnonzero(tree.split)
        node = np.sort(np.concatenate([[0], 2 * inner + 1, 2 * inner + 2])).astype(np.int64)
        part = np.zeros(len(node), NODE)
        part["tree"], part["node"] = number, node
        for name in ("split", "feature", "cut", "h", "gain", "value"):
            part[name] = getattr(tree, name)[node]
        parts.append(part)
    return np.concatenate(parts)


def _ensemble(nodes: np.ndarray, limits: list[np.ndarray]) -> TreeEnsemble:
    """Trees with thresholds in feature units, from the nodes of all trees."""
    tree, node, split = nodes["tree"].astype(np.int64), nodes["node"].astype(np.int64), nodes["split"]
    first = np.searchsorted(tree, np.arange(tree[-1] + 1))
    place = np.arange(len(tree)) - first[tree]
    span = int(node.max()) * 2 + 3
    left = np.searchsorted(tree * span + node, tree * span + 2 * node + 1) - first[tree]
    edges = np.zeros((len(limits), BINS))
    for feature, values in enumerate(limits):
        edges[feature, : len(values)] = values
    columns = {
        "feature": np.where(split, nodes["feature"], -1), "threshold": np.where(split, edges[nodes["feature"], nodes["cut"]], 0.0),
        "left": np.where(split, left, -1), "right": np.where(split, left + 1, -1),
        "value": nodes["value"], "cover": nodes["h"], "gain": nodes["gain"],
    }
    return TreeEnsemble.from_nodes(tree, place, columns, len(limits))


def _sums(bins: np.ndarray, node: np.ndarray, nodes: int, slopes: tuple[np.ndarray, ...], sizes: list[int], columns: np.ndarray) -> np.ndarray:
    """Slopes by drawn column, node and bin (2 x columns x nodes x bins) of rows at hand."""
    groups = _bundles(sizes, columns)
    joint = np.zeros((2, len(groups), nodes * BINS))
    _joint_histograms(bins, node * BINS, slopes, sizes, groups, joint)
    sums = np.empty((2, len(columns), nodes, BINS))
    for number, group in enumerate(groups):
        for column, part in _of_columns(joint[:, number].reshape(2, nodes, BINS), sizes, group):
            sums[:, np.searchsorted(columns, column)] = part
    return sums


def _contenders(sums: np.ndarray, params: SecondOrderParams) -> np.ndarray:
    """Which columns may hold the best cut of a node (columns x nodes), as far as sums with rounding errors can tell."""
    left = np.cumsum(sums, axis=3)
    (g, h), (gl, hl) = left[..., -1:], left[..., :-1]
    gr, hr = g - gl, h - hl
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = gl**2 / (hl + params.reg_lambda) + gr**2 / (hr + params.reg_lambda) - g**2 / (h + params.reg_lambda)
    lighter = np.minimum(hl, hr)
    allowed = lighter >= params.min_child_weight - ROUNDING
    surely = np.where(lighter >= params.min_child_weight + ROUNDING, gain, 0.0).max(axis=(0, 2))
    close = np.where(allowed, gain, 0.0).max(axis=2) >= surely - ROUNDING * (1.0 + surely)
    # Columns whose cuts are all ruled out or surely make things worse are alike: each gains exactly 0, so the first one stands for them.
    barren = ~(allowed & ~(gain < -ROUNDING)).any(axis=2) & ~allowed.all(axis=2)
    return close & (~barren | (np.cumsum(barren, axis=0) == 1))


def _exact_cuts(drawn: np.ndarray, node: np.ndarray, slopes: tuple[np.ndarray, ...], columns: np.ndarray, contenders: np.ndarray,
                params: SecondOrderParams) -> _Cuts:
    """The best cut of every node among its contenders, from sums over all its rows."""
    nodes = contenders.shape[1]
    turn = np.cumsum(contenders, axis=0)
    rows, best = np.flatnonzero(node >= 0), None
    for number in range(1, int(turn[-1].max()) + 1):
        has = turn[-1] >= number
        column = (turn >= number).argmax(axis=0)
        if not has.all():
            rows = rows[has[node[rows]]]
        of = node[rows]
        cells = of * BINS + drawn[columns[column][of], rows]
        sums = np.stack([np.bincount(cells, slope[rows], nodes * BINS) for slope in slopes]).reshape(2, nodes, BINS)
        found = (columns[column], *_scan(sums, params))
        if best is None:
            best = [values.copy() for values in found]
            continue
        better = has & (found[2] > best[2])
        for old, new in zip(best, found):
            old[better] = new[better]
    return _Cuts(np.arange(nodes), *best)


def _plain_cuts(drawn: np.ndarray, node: np.ndarray, nodes: int, slopes: tuple[np.ndarray, ...], columns: np.ndarray, params: SecondOrderParams) -> _Cuts:
    """The best cut of every node, from sums over all its rows for every column."""
    live = np.flatnonzero(node >= 0)
    start, of_rows = node[live] * BINS, [slope[live] for slope in slopes]
    sums = np.zeros((2, len(columns), nodes * BINS))
    for i, column in enumerate(columns):
        cells = start + drawn[column, live]
        for side, slope in enumerate(of_rows):
            sums[side, i] = np.bincount(cells, slope, sums.shape[2])
    found = [values.reshape(len(columns), -1) for values in _scan(sums.reshape(2, -1, BINS), params)]
    at, best = np.arange(nodes), found[1].argmax(axis=0)
    return _Cuts(at, columns[best], *(values[best, at] for values in found))


def _grow(fit: _Fit, blocks: list[Block], sizes: list[int], few_rows: int = FEW_ROWS) -> None:
    """Grow a whole booster on rows that are all at hand.

    With more than ``few_rows``, only the child with fewer rows is summed for every column; the other one is what remains of
    their parent.  That is off by rounding errors, so cuts that come close are compared exactly.
    """
    bins = np.concatenate([b.bins for b in blocks], axis=1)
    label, weight, key = (np.concatenate([getattr(b, name) for b in blocks]) for name in ("label", "weight", "key"))
    margin = np.zeros(len(label))
    while not fit.done:
        params, columns, round_no = fit.params, fit.columns(), len(fit.grown)
        used = np.arange(len(key)) if params.subsample >= 1.0 else np.flatnonzero(row_draws(key, params.seed, round_no) < params.subsample)
        slopes = tuple(slope[used] for slope in _slopes(margin, label, weight))
        drawn = bins.take(used, axis=1)
        node = np.zeros(len(used), np.int64)
        while len(used) <= few_rows and len(fit.grown) == round_no:
            node = fit.open_nodes()[fit.tree.walk(drawn, fit.level)]
            fit.advance(_plain_cuts(drawn, node, len(fit.open), slopes, columns, params))
        if len(fit.grown) > round_no:
            margin += fit.recent.pop().values(bins)
            continue
        sums = _sums(drawn, node, 1, slopes, sizes, columns)
        while True:
            above = fit.open
            fit.advance(_exact_cuts(drawn, node, slopes, columns, _contenders(sums, params), params))
            if len(fit.grown) > round_no:
                break
            node = fit.open_nodes()[fit.tree.walk(drawn, fit.level)]
            pair = np.arange(len(fit.open) // 2)
            fewer = 2 * pair + np.bincount(node + 1, minlength=len(fit.open) + 1)[1:].reshape(-1, 2).argmin(axis=1)
            summed = np.full(len(fit.open) + 1, -1)
            summed[fewer] = pair
            rows = np.flatnonzero(summed[node] >= 0)
            part = _sums(drawn.take(rows, axis=1), summed[node[rows]], len(pair), tuple(slope[rows] for slope in slopes), sizes, columns)
            parents = np.searchsorted(above, (fit.open[::2] - 1) // 2)
            both = np.empty((2, len(columns), len(fit.open), BINS))
            both[:, :, fewer], both[:, :, fewer ^ 1] = part, sums[:, :, parents] - part
            sums = both
        margin += fit.recent.pop().values(bins)


def _whole_boosters(fits: dict[int, _Fit], sizes: list[list[int]]):
    """Grow each booster whose number and blocks a task receives."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks: dict[int, dict[int, Block]] = {}
        for batch in batches:
            for row in batch.itertuples(index=False):
                blocks.setdefault(row.fit, {})[row.place] = Block(row)
        for number, mine in blocks.items():
            started = time.monotonic()
            fit = fits[number]
            # In a fixed order, as sums of the same rows in another order may differ in their last digits.
            _grow(fit, [mine[place] for place in sorted(mine, reverse=True)], sizes[fit.data])
            yield pd.DataFrame({"fit": [number], "nodes": [_nodes(fit.grown).tobytes()], "seconds": [time.monotonic() - started]})

    return run


def _fit_in_tasks(blocks: DataFrame, fits: list[_Fit], sizes: list[list[int]]) -> dict[int, tuple[np.ndarray, float]]:
    """Nodes and seconds of every booster, each grown in a partition of its own."""
    spark = blocks.sparkSession
    # The longest first, so that none is left running alone at the end.
    order = sorted(fits, key=lambda f: -f.params.n_estimators * f.params.max_depth)
    tasks = spark.createDataFrame([(f.number, f.data, task) for task, f in enumerate(order)], "fit int, data int, task int")
    blocks = blocks.withColumn("place", F.monotonically_increasing_id())
    dealt = blocks.join(F.broadcast(tasks), "data").repartitionById(len(order), "task")
    grown = dealt.mapInPandas(_whole_boosters({f.number: f for f in fits}, sizes), "fit int, nodes binary, seconds double")
    return {r["fit"]: (np.frombuffer(r["nodes"], NODE), r["seconds"]) for r in grown.collect()}


def _fit_in_passes(blocks: DataFrame, fits: list[_Fit], sizes: list[list[int]], gathered_bytes: int = GATHERED_BYTES) -> dict[int, tuple[np.ndarray, float]]:
    """Nodes and seconds of every booster, all grown together, a level a pass."""
    started = time.monotonic()
    # Thousands of short passes: as an RDD, none of them has to be planned anew.
    rows = blocks.rdd.map(Block).persist(StorageLevel.MEMORY_AND_DISK)
    parts = max(1, blocks.sparkSession.sparkContext.defaultParallelism)
    writes, some = 0, {data: rows.filter(lambda block, data=data: block.data == data).first().bins for data in {fit.data for fit in fits}}
    while active := [fit for fit in fits if not fit.done]:
        outdated = None
        # Boosters of different depth finish their trees at different times; one write serves them all.
        if sum(len(fit.recent) for fit in active) >= REPLAYED_TREES * len(active):
            outdated, rows = rows, rows.map(_with_margins([fit.pass_state() for fit in active])).persist(StorageLevel.MEMORY_AND_DISK)
            writes += 1
            if writes % LINEAGE_WRITES == 0:
                rows.checkpoint()
            for fit in active:
                fit.recent = []
        params = {fit.number: fit.params for fit in active}
        summed = {fit.number: fit.fewer_rows(some[fit.data]) if fit.sums else None for fit in active}
        passes = [fit.pass_state(summed[fit.number]) for fit in active]
        if 16 * rows.getNumPartitions() * sum(len(fit.open) * sum(sizes[fit.data]) for fit in passes) <= gathered_bytes:
            totals = _totals(rows.mapPartitions(_histograms(passes, sizes)).collect())
            for fit in active:
                mine = {feature: part for (number, feature), part in totals.items() if number == fit.number}
                if fit.sums:
                    mine = {feature: fit.with_siblings(feature, part, summed[fit.number]) for feature, part in mine.items()}
                fit.sums = mine
            found = list(_best_cuts({(fit.number, feature): part for fit in active for feature, part in fit.sums.items()}, params))
        else:
            for fit in active:
                fit.sums = {}
            histograms = rows.mapPartitions(_histograms([fit.pass_state() for fit in active], sizes)).partitionBy(parts, int)
            found = histograms.mapPartitions(lambda part, params=params: _best_cuts(_totals(part), params)).collect()
        if outdated is not None:
            outdated.unpersist()
        cuts = pd.DataFrame(dict(zip(CUT_COLUMNS, (np.concatenate(c) for c in zip(*found)))))
        cuts = cuts.sort_values(["fit", "node", "gain", "feature"], ascending=[True, True, False, True]).drop_duplicates(["fit", "node"])
        for fit in active:
            mine = cuts[cuts["fit"] == fit.number]
            fit.advance(_Cuts(*(mine[name].to_numpy() for name in _Cuts._fields)))
            fit.seconds = time.monotonic() - started
    rows.unpersist()
    return {fit.number: (_nodes(fit.grown), fit.seconds) for fit in fits}


def fit_boosters(sets: list[TrainingSet], fits: list[tuple[int, SecondOrderParams]], task_bytes: int = TASK_BYTES) -> list[SecondOrderModel]:
    """Grow one booster for each ``(index into sets, parameters)``, all of them together."""
    spark = sets[0].rows.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    limits = [bin_limits(s.rows, s.features) for s in sets]
    taken = [0] * len(sets)
    growing = []
    for number, (data, params) in enumerate(fits):
        growing.append(_Fit(number, data, taken[data], len(limits[data]), params, _Tree(params.max_depth)))
        taken[data] += 1
    packed = [packed_blocks(i, s, limits[i]) for i, s in enumerate(sets)]
    # Rebalancing gives the passes partitions of an even, sensible size, whatever the input's were.
    blocks = reduce(DataFrame.unionByName, packed).hint("rebalance").checkpoint(eager=True)
    size = sum(F.octet_length(c) for c in ("bins", "label", "weight", "key"))
    sizes = {r["data"]: r["size"] for r in blocks.groupBy("data").agg(F.sum(size).alias("size")).collect()}
    if len(sizes) < len(sets):
        raise ValueError("no rows to fit on")
    small = [data for data in sizes if sizes[data] <= task_bytes]
    large = [data for data in sizes if sizes[data] > task_bytes]
    bins, grown = [[len(cuts) + 1 for cuts in of_set] for of_set in limits], {}
    if small:
        grown |= _fit_in_tasks(blocks.where(F.col("data").isin(small)), [f for f in growing if f.data in small], bins)
    if large:
        grown |= _fit_in_passes(blocks.where(F.col("data").isin(large)), [f for f in growing if f.data in large], bins)
    return [
        SecondOrderModel(_ensemble(grown[fit.number][0], limits[fit.data]), "SecondOrderBooster", True, fit.params, grown[fit.number][1])
        for fit in growing
    ]


def fit_second_order(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: Column | None = None,
    params: SecondOrderParams = SecondOrderParams(),
    key: str = "_rid",
) -> SecondOrderModel:
    """Fit ``params.n_estimators`` regularised second-order rounds on ``train``."""
    return fit_boosters([TrainingSet(train, features, label, weight, key)], [(0, params)])[0]
