"""Weighted, L2-regularised logistic regression solved by Newton's method.

Objective (intercept not penalised)::

    0.5 * lam * |w|^2 + sum_i s_i * logloss(y_i, sigmoid(w . x_i + b))

Each Newton step is one pass over the rows: every partition builds its
share of the gradient and Hessian with NumPy (``mapInPandas``), the shares are
summed by a grouped aggregate over entry index (one row per entry and
partition in the shuffle), and the driver solves the small
``(d + 1) x (d + 1)`` system.  Newton converges quadratically, so a handful
of passes reach the optimum to machine precision; a backtracking line
search on the objective keeps every step descending.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTIAL_SCHEMA = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", T.DoubleType())])


def _partial_sums(beta: np.ndarray, lam: float, with_hessian: bool):
    d1 = beta.shape[0]

    def partials(batches):
        grad = np.zeros(d1)
        hess = np.zeros((d1, d1)) if with_hessian else None
        obj = 0.0
        seen = False
        for pdf in batches:
            if len(pdf) == 0:
                continue
            seen = True
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            x = np.hstack([x, np.ones((x.shape[0], 1))])
            y = pdf["y"].to_numpy(dtype=float)
            s = pdf["s"].to_numpy(dtype=float)
            z = x @ beta
            p = 1.0 / (1.0 + np.exp(-z))
            # log(1 + exp(z)) - y z, computed stably
            obj += float(np.sum(s * (np.logaddexp(0.0, z) - y * z)))
            grad += x.T @ (s * (p - y))
            if with_hessian:
                q = s * p * (1.0 - p)
                hess += (x * q[:, None]).T @ x
        if not seen:
            return
        vals = [obj, *grad.tolist()]
        if with_hessian:
            vals += hess.ravel().tolist()
        yield pd.DataFrame({"i": np.arange(len(vals), dtype=np.int32), "v": np.asarray(vals, dtype=float)})

    return partials


def _pass(frame: DataFrame, beta: np.ndarray, lam: float, with_hessian: bool):
    d1 = beta.shape[0]
    parts = frame.mapInPandas(_partial_sums(beta, lam, with_hessian), PARTIAL_SCHEMA)
    sums = {int(r["i"]): float(r["s"]) for r in parts.groupBy("i").agg(F.sum("v").alias("s")).collect()}
    vals = np.array([sums.get(i, 0.0) for i in range(1 + d1 + (d1 * d1 if with_hessian else 0))])
    penalty = np.ones(d1)
    penalty[-1] = 0.0
    obj = vals[0] + 0.5 * lam * float(np.sum(penalty * beta * beta))
    grad = vals[1 : 1 + d1] + lam * penalty * beta
    hess = None
    if with_hessian:
        hess = vals[1 + d1 :].reshape(d1, d1) + lam * np.diag(penalty)
    return obj, grad, hess


@dataclass
class LinearModel:
    """Coefficients and intercept of a fitted logistic regression."""

    coefficients: list[float]
    intercept: float
    iterations: int = 0

    def margin(self, features: Column) -> Column:
        """``b + w . x`` of an ``array<double>`` column, as a JVM expression."""
        w = F.array(*[F.lit(float(c)) for c in self.coefficients])
        prod = F.zip_with(features, w, lambda a, b: a * b)
        return F.aggregate(prod, F.lit(float(self.intercept)), lambda acc, v: acc + v)

    def probability(self, features: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def transform(self, df: DataFrame, features: str = "features") -> DataFrame:
        p = self.probability(F.col(features))
        return df.withColumns({"predicted_probability": p, "predicted_label": (p > F.lit(0.5)).cast("int")})

    def to_json(self) -> str:
        return json.dumps({"coefficients": self.coefficients, "intercept": self.intercept, "iterations": self.iterations})

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        return LinearModel(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LinearModel":
        return LinearModel.from_json(spark.read.text(path).first()["value"])


def fit_newton_logistic(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: Column | None = None,
    lam: float = 1.0,
    max_iter: int = 2000,
    tol: float = 1e-12,
) -> LinearModel:
    """Minimise the weighted, L2-penalised log loss by damped Newton steps."""
    frame = df.select(
        F.col(features).alias("x"),
        F.col(label).cast("double").alias("y"),
        (weight if weight is not None else F.lit(1.0)).cast("double").alias("s"),
    ).cache()
    first = frame.select(F.size("x")).first()
    d = int(first[0]) if first else 0
    beta = np.zeros(d + 1)
    obj, grad, hess = _pass(frame, beta, lam, True)
    it = 0
    for it in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        t = 1.0
        while True:
            cand = beta - t * step
            c_obj, c_grad, c_hess = _pass(frame, cand, lam, True)
            if c_obj <= obj + 1e-4 * t * float(grad @ (-step)) or t < 1e-8:
                break
            t *= 0.5
        moved = float(np.max(np.abs(t * step)))
        beta, old_obj, obj, grad, hess = cand, obj, c_obj, c_grad, c_hess
        if moved < 1e-10 or abs(old_obj - obj) <= tol * max(1.0, abs(obj)):
            break
    frame.unpersist()
    return LinearModel([float(v) for v in beta[:-1]], float(beta[-1]), it)
