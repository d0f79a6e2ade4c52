"""Tree ensembles as node tables, and the vectorised tree kernels that use them.

An ensemble is a table with one row per node: feature, threshold (rows
``<= threshold`` go left), children, leaf value, cover (the node's weighted
training count) and gain.  It is saved as Parquet and kept as per-tree NumPy
arrays, which are broadcast to the Python workers that score or explain rows
batch by batch.

TreeSHAP follows Lundberg, Erion and Lee (2018), path-dependent variant.  The
recursion visits the same nodes for every row - only which child is "hot"
differs - so the path weights are kept as arrays over all rows of a batch
and each tree is explained for the whole batch in one recursion.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMPARED_LEVELS = 5


@dataclass
class TreeEnsemble:
    """Dense node arrays of ``trees`` trees; margin = ``scale * sum_t weight_t * leaf_t(x)``."""

    feature: np.ndarray  # (trees, nodes) int, -1 for leaves
    threshold: np.ndarray  # (trees, nodes)
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray  # leaf values (prediction of every node)
    cover: np.ndarray  # weighted training count per node
    gain: np.ndarray
    weights: np.ndarray  # (trees,)
    scale: float = 1.0
    n_features: int = 0

    @staticmethod
    def from_nodes(tree: np.ndarray, node: np.ndarray, columns: dict[str, np.ndarray], n_features: int, scale: float = 1.0) -> "TreeEnsemble":
        """Arrays from one value per node; ``tree`` and ``node`` number them from 0, roots first."""
        shape = (int(tree.max()) + 1, int(node.max()) + 1)
        filled = {}
        for name, values in columns.items():
            whole = name in ("feature", "left", "right")
            filled[name] = np.full(shape, -1, np.int64) if whole else np.zeros(shape)
            filled[name][tree, node] = values
        return TreeEnsemble(**filled, weights=np.ones(shape[0]), scale=scale, n_features=n_features)

    @property
    def trees(self) -> int:
        return self.feature.shape[0]

    @cached_property
    def ranked(self) -> tuple[list[np.ndarray], np.ndarray]:
        """The ascending thresholds of every feature, and the rank of each node's threshold among them."""
        inner = self.feature >= 0
        feature, threshold = self.feature[inner], self.threshold[inner]
        order = np.argsort(feature, kind="stable")
        bounds = np.searchsorted(feature[order], np.arange(int(self.feature.max()) + 2))
        limits, ranks = [], np.zeros(len(order), np.int64)
        for low, high in zip(bounds[:-1], bounds[1:]):
            of_feature = order[low:high]
            values, ranks[of_feature] = np.unique(threshold[of_feature], return_inverse=True)
            limits.append(values)
        rank = np.zeros(self.feature.shape, np.min_scalar_type(max(map(len, limits), default=0)))
        rank[inner] = ranks
        return limits, rank

    def leaves(self, t: int, columns: np.ndarray) -> np.ndarray:
        """The leaf of tree ``t`` that every row reaches; ``columns`` (features x rows) holds ranks among the thresholds."""
        feature, threshold, left, right = self.feature[t], self.ranked[1][t], self.left[t], self.right[t]
        # Near the root, comparing whole columns beats looking up a split for every row.
        place, level = np.zeros(columns.shape[1], np.uint8), {0: 0}
        for _ in range(COMPARED_LEVELS):
            inner = {at: node for at, node in level.items() if feature[node] >= 0}
            if not inner:
                break
            goes_left = np.zeros(len(place), bool)
            for at, node in level.items():
                here = place == at
                goes_left |= here & (columns[feature[node]] <= threshold[node]) if at in inner else here
            place = 2 * place + ~goes_left
            level = {2 * at: left[node] if at in inner else node for at, node in level.items()} | {2 * at + 1: right[node] for at, node in inner.items()}
        reached = np.zeros(max(level) + 1, np.int64)
        reached[list(level)] = list(level.values())
        node = reached[place]
        rows = np.flatnonzero(feature[node] >= 0)
        while len(rows):
            at = node[rows]
            at = np.where(columns[feature[at], rows] <= threshold[at], left[at], right[at])
            node[rows] = at
            rows = rows[feature[at] >= 0]
        return node

    def margin_numpy(self, x: np.ndarray) -> np.ndarray:
        limits, rank = self.ranked
        # Ranks compare as the values do (NaN goes right), at a byte or two each.
        columns = np.array([np.searchsorted(values, x[:, i]) for i, values in enumerate(limits)], rank.dtype).reshape(len(limits), len(x))
        total = np.zeros(len(x))
        for t in range(self.trees):
            total += self.weights[t] * self.value[t][self.leaves(t, columns)]
        return self.scale * total

    def expected_value(self) -> float:
        total = 0.0
        for t in range(self.trees):
            leaves = self.feature[t] < 0
            used = self.cover[t] > 0
            mask = leaves & used
            total += self.weights[t] * float(np.sum(self.cover[t][mask] * self.value[t][mask]) / self.cover[t][0])
        return self.scale * total

    def shap_numpy(self, x: np.ndarray) -> np.ndarray:
        """Path-dependent TreeSHAP values (rows x features) of the margin."""
        rows, nf = x.shape[0], self.n_features or x.shape[1]
        phi = np.zeros((rows, nf))
        for t in range(self.trees):
            _tree_shap(x, self.feature[t], self.threshold[t], self.left[t], self.right[t], self.value[t],
                       self.cover[t], phi, self.scale * self.weights[t])
        return phi


def _extend(ds, zs, os_, ws, pz, po, pi):
    """Append a path element; ``ws`` holds per-row weight arrays."""
    depth = len(ws)
    ds = ds + [pi]
    zs = zs + [pz]
    os_ = os_ + [po]
    rows = po.shape[0]
    ws = [w.copy() for w in ws] + [np.ones(rows) if depth == 0 else np.zeros(rows)]
    for i in range(depth - 1, -1, -1):
        ws[i + 1] = ws[i + 1] + po * ws[i] * (i + 1) / (depth + 1)
        ws[i] = pz * ws[i] * (depth - i) / (depth + 1)
    return ds, zs, os_, ws


def _unwind(ds, zs, os_, ws, i):
    depth = len(ws) - 1
    n = ws[depth].copy()
    o = os_[i]
    z = zs[i]
    new_w = [w.copy() for w in ws[:depth]]
    nonzero = o != 0
    safe_o = np.where(nonzero, o, 1.0)
    for j in range(depth - 1, -1, -1):
        t = new_w[j].copy()
        w_one = n * (depth + 1) / ((j + 1) * safe_o)
        w_zero = (t * (depth + 1)) / (z * (depth - j)) if z != 0 else np.zeros_like(t)
        new_w[j] = np.where(nonzero, w_one, w_zero)
        n = np.where(nonzero, t - new_w[j] * z * (depth - j) / (depth + 1), n)
    nd = ds[:i] + ds[i + 1 :]
    nz = zs[:i] + zs[i + 1 :]
    no = os_[:i] + os_[i + 1 :]
    return nd, nz, no, new_w


def _unwound_sum(ws, zs, os_, i):
    """Sum of the path weights after unwinding element ``i`` (without building the path)."""
    depth = len(ws) - 1
    o = os_[i]
    z = zs[i]
    nonzero = o != 0
    safe_o = np.where(nonzero, o, 1.0)
    n = ws[depth].copy()
    total_one = np.zeros_like(n)
    total_zero = np.zeros_like(n)
    for j in range(depth - 1, -1, -1):
        tmp = n / ((j + 1) * safe_o)
        total_one += tmp
        n = ws[j] - tmp * z * (depth - j)
        if z != 0:
            total_zero += (ws[j] / z) / ((depth - j) / (depth + 1))
    return np.where(nonzero, total_one * (depth + 1), total_zero)


def _tree_shap(x, feature, threshold, left, right, value, cover, phi, scale):
    rows = x.shape[0]

    def recurse(node, ds, zs, os_, ws, pz, po, pi):
        ds, zs, os_, ws = _extend(ds, zs, os_, ws, pz, po, pi)
        f = feature[node]
        if f < 0:
            v = value[node] * scale
            for i in range(1, len(ws)):
                w = _unwound_sum(ws, zs, os_, i)
                phi[:, ds[i]] += w * (os_[i] - zs[i]) * v
            return
        goes_left = (x[:, f] <= threshold[node]).astype(float)
        iz, io = 1.0, np.ones(rows)
        if f in ds[1:]:
            k = ds.index(f, 1)
            iz, io = zs[k], os_[k]
            ds, zs, os_, ws = _unwind(ds, zs, os_, ws, k)
        l, r = left[node], right[node]
        c = cover[node]
        if c <= 0:
            return
        recurse(l, ds, zs, os_, ws, iz * cover[l] / c, io * goes_left, f)
        recurse(r, ds, zs, os_, ws, iz * cover[r] / c, io * (1.0 - goes_left), f)

    recurse(0, [], [], [], [], 1.0, np.ones(rows), -1)


def gain_importance(ensemble: TreeEnsemble) -> np.ndarray:
    """Mean gain per split of each feature, normalised to sum 1 (unused features 0)."""
    nf = ensemble.n_features
    total = np.zeros(nf)
    count = np.zeros(nf)
    inner = ensemble.feature >= 0
    feats = ensemble.feature[inner]
    gains = ensemble.gain[inner]
    np.add.at(total, feats, gains)
    np.add.at(count, feats, 1.0)
    mean = np.divide(total, count, out=np.zeros(nf), where=count > 0)
    s = mean.sum()
    return mean / s if s > 0 else mean


# ---------------------------------------------------------------- Spark-side kernels


def margin_column(spark: SparkSession, ensemble: TreeEnsemble, features: Column) -> Column:
    """Log-odds margin of an ``array<double>`` feature column (pandas UDF over broadcast arrays)."""
    shared = spark.sparkContext.broadcast(ensemble)

    @F.pandas_udf(T.DoubleType())
    def margin(batch: pd.Series) -> pd.Series:
        if len(batch) == 0:
            return pd.Series([], dtype=float)
        x = np.stack(batch.to_numpy()).astype(float)
        return pd.Series(shared.value.margin_numpy(x))

    return margin(features)


NODE_COLUMNS = ("feature", "threshold", "left", "right", "value", "cover", "gain")


@dataclass
class TreeClassifier:
    """A binary classifier of trees: the margin is a log-odds value, or else the probability itself."""

    ensemble: TreeEnsemble
    name: str
    log_odds: bool

    def margin_column(self, spark: SparkSession, features: Column) -> Column:
        return margin_column(spark, self.ensemble, features)

    def probability_column(self, spark: SparkSession, features: Column) -> Column:
        margin = self.margin_column(spark, features)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)) if self.log_odds else margin

    def predict(self, df: DataFrame, features: str) -> DataFrame:
        """Append ``predicted_probability`` (positive class) and ``predicted_label`` (probability > 0.5)."""
        out = df.withColumn("predicted_probability", self.probability_column(df.sparkSession, F.col(features)))
        return out.withColumn("predicted_label", (F.col("predicted_probability") > F.lit(0.5)).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        e = self.ensemble
        tree, node = np.nonzero((e.feature >= 0) | (e.cover > 0))
        nodes = pd.DataFrame({"tree": tree, "node": node, **{c: getattr(e, c)[tree, node] for c in NODE_COLUMNS}})
        spark.createDataFrame(nodes).write.mode("overwrite").parquet(f"{path}/nodes")
        facts = (self.name, self.log_odds, float(e.scale), int(e.n_features))
        spark.createDataFrame([facts], "name string, log_odds boolean, scale double, n_features int").write.mode("overwrite").json(f"{path}/classifier")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "TreeClassifier":
        facts = spark.read.schema("name string, log_odds boolean, scale double, n_features int").json(f"{path}/classifier").first()
        nodes = spark.read.parquet(f"{path}/nodes").toArrow().to_pandas()
        columns = {c: nodes[c].to_numpy() for c in NODE_COLUMNS}
        ensemble = TreeEnsemble.from_nodes(nodes["tree"].to_numpy(), nodes["node"].to_numpy(), columns, facts["n_features"], facts["scale"])
        return TreeClassifier(ensemble, facts["name"], facts["log_odds"])




def shap_rows(spark: SparkSession, ensemble: TreeEnsemble, df: DataFrame, features: str = "features",
              key: str = "txn_id") -> DataFrame:
    """Long ``key, feature_index, shap_value, feature_value`` for every row and feature.

    ``mapInPandas`` explains each Arrow batch with one vectorised recursion
    per tree; no shuffle.
    """
    shared = spark.sparkContext.broadcast(ensemble)

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[features].to_numpy()).astype(float)
            phi = shared.value.shap_numpy(x)
            rows, nf = phi.shape
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), nf),
                    "feature_index": np.tile(np.arange(nf, dtype=np.int32), rows),
                    "shap_value": phi.ravel(),
                    "feature_value": x.ravel(),
                }
            )

    return df.select(F.col(key).cast("long").alias(key), features).mapInPandas(explain, f"{key} long, feature_index int, shap_value double, feature_value double")
