"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting touches only ``trees x m`` sampled rows (``m = min(256, n)``):

1. a pool of at most ``trees x m`` training rows is drawn (all rows when the
   training set is smaller) - every tree's sample is a uniform ``m``-subset
   of the pool and hence of the training rows;
2. each pool row is offered to every tree with a seeded draw; a draw cut-off
   keeps about ``m + 10 sqrt(m)`` candidates per tree before the shuffle, and
   a per-tree ``row_number() <= m`` keeps the ``m`` lowest draws (if a tree
   ever had fewer candidates, the cut-off is lifted and the step rerun);
3. ``groupBy(tree_id).applyInPandas`` grows one tree per group of ``m`` rows
   and returns its nodes - a table of at most ``trees x (2m - 1)`` rows.

Scoring is the part that grows with the data: the node table is broadcast
and a pandas UDF walks every tree for a whole Arrow batch at once, with no
shuffle.  Score ``2 ** (-E[h] / c(m))``, ``h`` the leaf depth plus
``c(leaf size)``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rare_events.functions.hashing import unit_draw
from rare_events.operators.quantiles import exact_quantile
from rare_events.operators.splitting import capped_sample

EULER_GAMMA = 0.5772156649
ROWS_AT_ONCE = 2048

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("leaf_path", T.DoubleType()),
    ]
)


def average_path_length(n) -> np.ndarray:
    """``c(n)``: mean path length of an unsuccessful search in a binary search tree of ``n`` keys."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    return out


def grow_isolation_tree(x: np.ndarray, max_depth: int, rng: np.random.Generator) -> list[tuple]:
    """Nodes ``(node_id, feature, threshold, left, right, leaf_path)`` of one isolation tree.

    Each split picks, uniformly, a feature that varies in the node and a
    uniform cut between its minimum and maximum; rows ``<= cut`` go left.
    Leaves stop at ``max_depth``, at one row, or when no feature varies.
    """
    nodes: list[tuple] = []
    stack = [(np.arange(x.shape[0]), 0, 0)]
    next_id = 1
    out: dict[int, tuple] = {}
    while stack:
        idx, depth, node_id = stack.pop()
        k = idx.shape[0]
        if depth >= max_depth or k <= 1:
            out[node_id] = (node_id, -1, 0.0, -1, -1, depth + float(average_path_length([k])[0]))
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            out[node_id] = (node_id, -1, 0.0, -1, -1, depth + float(average_path_length([k])[0]))
            continue
        f = int(varying[rng.integers(varying.size)])
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] <= cut
        left_id, right_id = next_id, next_id + 1
        next_id += 2
        out[node_id] = (node_id, f, cut, left_id, right_id, 0.0)
        stack.append((idx[~go_left], depth + 1, right_id))
        stack.append((idx[go_left], depth + 1, left_id))
    nodes = [out[i] for i in sorted(out)]
    return nodes


def _tree_grower(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        order = np.argsort(pdf["_h"].to_numpy(), kind="stable")
        x = np.stack(pdf["features"].to_numpy()[order]).astype(float)
        x = np.where(np.isnan(x), 0.0, x)
        rng = np.random.default_rng([int(seed) & 0xFFFFFFFF, tree_id])
        nodes = grow_isolation_tree(x, max_depth, rng)
        frame = pd.DataFrame(nodes, columns=["node_id", "feature", "threshold", "left", "right", "leaf_path"])
        frame.insert(0, "tree_id", tree_id)
        return frame.astype({"tree_id": "int32", "node_id": "int32", "feature": "int32", "left": "int32", "right": "int32"})

    return grow


def _tree_samples(pool: DataFrame, trees: int, m: int, pool_size: int, seed: int, cutoff: bool) -> DataFrame:
    """``tree_id, _rid, _h``: the ``m`` lowest-draw pool rows of every tree."""
    offers = pool.select("_rid", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree_id"))
    offers = offers.withColumn("_h", unit_draw(seed, "forest-sample", F.col("tree_id"), F.col("_rid")))
    if cutoff and pool_size > m:
        keep = min(1.0, (m + 10.0 * math.sqrt(m) + 10.0) / pool_size)
        offers = offers.where(F.col("_h") < F.lit(keep))
    w = Window.partitionBy("tree_id").orderBy("_h", "_rid")
    return offers.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m).drop("_r")


def fit_isolation_forest(
    train: DataFrame,
    features: str = "features",
    trees: int = 300,
    max_samples: int = 256,
    seed: int = 42,
    key: str = "_rid",
    n: int | None = None,
) -> "IsolationForestModel":
    """Fit the forest on the rows of ``train`` (labels are never read)."""
    spark = train.sparkSession
    rows = train.select(F.col(key).alias("_rid"), F.col(features).alias("features"))
    n = n if n is not None else rows.count()
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    m = min(max_samples, n)
    max_depth = int(math.ceil(math.log2(max(m, 2))))
    pool_size = min(n, trees * m)
    pool = capped_sample(rows, pool_size, seed, key="_rid").persist(StorageLevel.MEMORY_AND_DISK)
    picks = _tree_samples(pool.select("_rid"), trees, m, pool_size, seed, cutoff=True).persist(StorageLevel.MEMORY_AND_DISK)
    if picks.count() < trees * m:
        picks.unpersist()
        picks = _tree_samples(pool.select("_rid"), trees, m, pool_size, seed, cutoff=False)
    sample = picks.join(pool, on="_rid", how="inner").select("tree_id", "_h", "features")
    nodes = sample.groupBy("tree_id").applyInPandas(_tree_grower(seed, max_depth), NODE_SCHEMA)
    node_rows = nodes.collect()
    picks.unpersist()
    pool.unpersist()
    return IsolationForestModel.from_rows(spark, node_rows, m, trees)


class IsolationForestModel:
    """Node arrays of a fitted forest plus the sample size ``m`` behind ``c(m)``."""

    def __init__(self, feature, threshold, left, right, leaf_path, m: int, max_depth: int):
        self.feature = feature
        self.threshold = threshold
        self.left = left
        self.right = right
        self.leaf_path = leaf_path
        self.m = int(m)
        self.max_depth = int(max_depth)

    @staticmethod
    def from_rows(spark: SparkSession, rows, m: int, trees: int) -> "IsolationForestModel":
        frame = pd.DataFrame([r.asDict() for r in rows])
        width = int(frame["node_id"].max()) + 1 if len(frame) else 1
        shape = (trees, width)
        feature = np.full(shape, -1, dtype=np.int32)
        threshold = np.zeros(shape)
        left = np.full(shape, -1, dtype=np.int32)
        right = np.full(shape, -1, dtype=np.int32)
        leaf_path = np.zeros(shape)
        t, nd = frame["tree_id"].to_numpy(), frame["node_id"].to_numpy()
        feature[t, nd] = frame["feature"].to_numpy()
        threshold[t, nd] = frame["threshold"].to_numpy()
        left[t, nd] = frame["left"].to_numpy()
        right[t, nd] = frame["right"].to_numpy()
        leaf_path[t, nd] = frame["leaf_path"].to_numpy()
        max_depth = int(math.ceil(math.log2(max(m, 2))))
        return IsolationForestModel(feature, threshold, left, right, leaf_path, m, max_depth)

    def node_frame(self, spark: SparkSession) -> DataFrame:
        rows = []
        trees, width = self.feature.shape
        for t in range(trees):
            for nd in range(width):
                if self.feature[t, nd] >= 0 or self.leaf_path[t, nd] > 0 or nd == 0:
                    rows.append(
                        (t, nd, int(self.feature[t, nd]), float(self.threshold[t, nd]), int(self.left[t, nd]),
                         int(self.right[t, nd]), float(self.leaf_path[t, nd]))
                    )
        return spark.createDataFrame(rows, NODE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.node_frame(spark).withColumn("m", F.lit(self.m)).coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "IsolationForestModel":
        frame = spark.read.parquet(path)
        rows = frame.collect()
        m = int(rows[0]["m"])
        trees = int(max(r["tree_id"] for r in rows)) + 1
        return IsolationForestModel.from_rows(spark, rows, m, trees)

    def score_numpy(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores of the rows of ``x`` (NaN read as 0)."""
        trees, width = self.feature.shape
        leaf = self.feature < 0
        # Leaves lead back to themselves, so that every row takes the same number of steps.
        feature, threshold = np.where(leaf, 0, self.feature).astype(np.intp), self.threshold
        itself = np.arange(width)
        children = np.stack([np.where(leaf, itself, self.left), np.where(leaf, itself, self.right)], axis=2).reshape(trees, -1)
        total = np.zeros(len(x))
        for start in range(0, len(x), ROWS_AT_ONCE):
            part = x[start : start + ROWS_AT_ONCE]
            values, first = np.where(np.isnan(part), 0.0, part).ravel(), np.arange(len(part)) * x.shape[1]
            for t in range(trees):
                node = np.zeros(len(part), np.intp)
                for _ in range(self.max_depth):
                    right = values.take(first + feature[t].take(node)) > threshold[t].take(node)
                    node = children[t].take(2 * node + right)
                total[start : start + ROWS_AT_ONCE] += self.leaf_path[t].take(node)
        mean_path = total / trees
        return np.power(2.0, -mean_path / float(average_path_length([self.m])[0] or 1.0))

    def score_column(self, spark: SparkSession, features: Column) -> Column:
        """Column expression: the anomaly score of an ``array<double>`` feature column."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf(T.DoubleType())
        def score(batch: pd.Series) -> pd.Series:
            model = shared.value
            if len(batch) == 0:
                return pd.Series([], dtype=float)
            x = np.stack(batch.to_numpy()).astype(float)
            return pd.Series(model.score_numpy(x))

        return score(features)


def score_threshold(scored_train: DataFrame, contamination: float | str, score: str = "anomaly_score") -> float | None:
    """The flag threshold: 0.5 for ``"auto"``, else the train ``1 - q`` quantile (linear interpolation)."""
    if contamination == "auto":
        return 0.5
    q = float(contamination)
    if not 0 < q <= 0.5:
        raise ValueError("contamination must be 'auto' or lie in (0, 0.5]")
    return float(exact_quantile(scored_train, [], F.col(score), 1.0 - q).first()[0])
