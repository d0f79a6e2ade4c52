"""Exact quantiles of large groups, without holding a group in one buffer.

A sketch first brackets the wanted quantile of every group.  Values outside the
bracket are then only counted, map-side, and the few inside it are ranked by a
running count.  The sketch errs by at most ``n / ACCURACY`` ranks; the bracket
leaves four times that on each side, so the wanted ranks are always inside it or
next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000
MARGIN = 4 / ACCURACY


def exact_quantile(rows: DataFrame, keys: list[str], value: Column, q: float, few_keys: bool = False) -> DataFrame:
    """``keys, quantile``: the ``q`` quantile of the non-null values of each group.

    Interpolates linearly between the two nearest values, so 0.5 gives the usual
    median.  Groups without any value are absent.  ``few_keys`` promises a bounded
    number of groups (such as one per column) and joins their brackets by broadcast.
    """
    ks = keys or ["_all"]
    values = rows.withColumn("_v", value.cast("double")).where(F.col("_v").isNotNull())
    values = values.select(*keys, "_v") if keys else values.select(F.lit(0).alias("_all"), "_v")
    edges = F.percentile_approx("_v", [max(q - MARGIN, 0.0), min(q + MARGIN, 1.0)], ACCURACY)
    brackets = values.groupBy(*ks).agg(F.count(F.lit(1)).alias("_n"), edges.alias("_edges"))
    if few_keys or not keys:
        brackets = F.broadcast(brackets)
    v, low, high = F.col("_v"), F.col("_edges")[0], F.col("_edges")[1]
    side = F.when(v < low, -1).when(v > high, 1).otherwise(0)
    points = (
        values.join(brackets, ks)
        .select(*ks, "_n", "_v", side.alias("_side"))
        .groupBy(*ks, "_n", "_side", F.when(F.col("_side") == 0, v).alias("_inside"))
        .agg(F.count(F.lit(1)).alias("_count"), F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    )
    upto = Window.partitionBy(*ks).orderBy("_side", "_inside").rowsBetween(Window.unboundedPreceding, 0)
    # Of the values below the bracket only the largest can be wanted, of those above it the smallest.
    ranked = points.select(
        *ks, "_n", F.sum("_count").over(upto).alias("_upto"), F.when(F.col("_side") < 0, F.col("_max")).otherwise(F.col("_min")).alias("_v")
    )
    position = (F.col("_n") - 1) * F.lit(float(q))
    below, above = F.floor(position), F.ceil(position)
    picked = ranked.groupBy(*ks, "_n").agg(
        F.min(F.when(F.col("_upto") > below, v)).alias("_below"), F.min(F.when(F.col("_upto") > above, v)).alias("_above")
    )
    share = position - below
    quantile = F.when(F.col("_below") == F.col("_above"), F.col("_below")).otherwise(
        F.col("_below") * (1 - share) + F.col("_above") * share
    )
    return picked.select(*keys, quantile.alias("quantile"))
