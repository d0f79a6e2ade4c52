"""From a model's probabilities to observed fraud rates, by isotonic regression.

Class weights make raw probabilities too high.  The calibrated value is the
never-falling function of the probability that is closest to the labels in squared
error.  Pooling adjacent violators gives it, in any order: buckets of close scores are
pooled side by side first, and only the pools that remain meet per run.  These are
few, since their rates rise strictly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rare_events.operators import metrics as M
from rare_events.plans.logged_runs import distinct_scores
from rare_events.workers import ship_package


def pooled(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """The pool of each value, named by its first one, so that ``positives / rows`` rises from pool to pool."""
    pools: list[list[int]] = []
    for i, (n, p) in enumerate(zip(rows.tolist(), positives.tolist())):
        pools.append([i, n, p])
        while len(pools) > 1 and pools[-2][2] * pools[-1][1] >= pools[-1][2] * pools[-2][1]:
            _, n, p = pools.pop()
            pools[-1][1] += n
            pools[-1][2] += p
    starts = np.array([pool[0] for pool in pools])
    return starts[np.searchsorted(starts, np.arange(len(rows)), "right") - 1]


def _pool_bucket(batch: pd.DataFrame) -> pd.DataFrame:
    batch = batch.sort_values("score")
    first = pooled(batch["rows"].to_numpy(), batch["positives"].to_numpy())
    return batch.assign(pool=batch["score"].to_numpy()[first]).drop(columns="bucket")


def _pool_run(batch: pd.DataFrame) -> pd.DataFrame:
    batch = batch.sort_values("pool")
    first = pooled(batch["rows"].to_numpy(), batch["positives"].to_numpy())
    sums = batch.groupby(first)[["positives", "rows"]].transform("sum")
    return pd.DataFrame({"run_id": batch["run_id"], "pool": batch["pool"], "calibrated": sums["positives"] / sums["rows"]})


def calibrate(counts: DataFrame) -> DataFrame:
    """Add ``calibrated`` to ``run_id, score, rows, positives``, one row per run and score."""
    ship_package(counts.sparkSession)
    schema = "run_id long, score double, rows long, positives long, pool double"
    buckets = counts.select("run_id", "score", "rows", "positives", M.score_bucket(F.col("score")).alias("bucket"))
    values = buckets.groupBy("run_id", "bucket").applyInPandas(_pool_bucket, schema)
    pools = values.groupBy("run_id", "pool").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    return values.join(pools.groupBy("run_id").applyInPandas(_pool_run, "run_id long, pool double, calibrated double"), ["run_id", "pool"]).drop("pool")


def probability_calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's distinct test probabilities with their rows, frauds and calibrated probability."""
    counts = M.score_counts(distinct_scores(spark, data_dir))
    found = calibrate(counts.select("run_id", "score", (F.col("pos") + F.col("neg")).alias("rows"), F.col("pos").alias("positives")))
    return found.select("run_id", F.col("score").alias("predicted_probability"), "rows", "positives", F.col("calibrated").alias("calibrated_probability"))
