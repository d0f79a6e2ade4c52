"""What a card did before each payment: counts, gaps, amounts and merchants.

A card's history is every distinct payment with a strictly smaller ``Time``.  Busy
cards are split by day: what earlier days add up to is one row per card and day, and
only the payments of one day are ordered together, so no card is one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rare_events.plans.preparation import DEDUP_TRANSACTIONS_SQL, deduplicated

DAY = 86400

CARD_HISTORY_FEATURES_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS r, * FROM ({DEDUP_TRANSACTIONS_SQL})),
h AS (
  SELECT a.r, count(b.r) AS n, count(b.r) FILTER (WHERE b.Time >= a.Time - 86400) AS n24, max(b.Time) AS last,
    avg(b.Amount) AS mean, coalesce(bool_or(b.merchant_id = a.merchant_id), false) AS known
  FROM d a LEFT JOIN d b ON a.card_id = b.card_id AND b.Time < a.Time GROUP BY a.r)
SELECT txn_id, card_id, Time,
  CASE WHEN Time IS NOT NULL THEN n END AS history_count, CASE WHEN Time IS NOT NULL THEN n24 END AS count_24h,
  Time - last AS seconds_since_last, mean AS card_mean_amount,
  Amount / CASE WHEN mean = 0 THEN 1 ELSE mean END AS amount_to_card_mean, CASE WHEN Time IS NOT NULL THEN NOT known END AS new_merchant
FROM d JOIN h USING (r)
"""


def _before(moments: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Running ``n, amount, amounts, last`` of all earlier rows within ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("n", "amount", "amounts")}
    return moments.withColumns({**sums, "last_before": F.max("last").over(earlier)})


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payment with six features of its card's past; null without a ``Time``."""
    rows = deduplicated(spark, data_dir).select("txn_id", "card_id", "merchant_id", "Time", "Amount")
    timed = rows.where("Time is not null").withColumn("day", F.floor(F.col("Time") / DAY))
    # Payments of the same moment don't see each other, so each moment is one row.
    moments = timed.groupBy("card_id", "day", "Time").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("Amount", F.lit(0.0))).alias("amount"), F.count("Amount").alias("amounts"), F.max("Time").alias("last"))
    days = moments.groupBy("card_id", "day").agg(*[F.sum(c).alias(c) for c in ("n", "amount", "amounts")], F.max("last").alias("last"))
    days = _before(days, ["card_id"], "day").select("card_id", "day", *[F.col(f"{c}_before").alias(f"{c}_days") for c in ("n", "amount", "amounts", "last")])
    # The last 24 hours reach into the day before, whose moments are therefore counted with both days.
    both = moments.select("card_id", "Time", "n", "day", F.explode(F.array(F.col("day"), F.col("day") + 1)).alias("seen_on"))
    recent = F.expr(f"sum(n) over (partition by card_id, seen_on order by Time range between {DAY}D preceding and current row) - n")
    recent = both.withColumn("count_24h", recent).where("seen_on = day").select("card_id", "Time", "count_24h")
    past = _before(moments, ["card_id", "day"], "Time").join(days, ["card_id", "day"]).join(recent, ["card_id", "Time"])
    amounts = F.col("amounts_before") + F.col("amounts_days")
    past = past.select(
        "card_id", "Time", (F.col("n_before") + F.col("n_days")).alias("history_count"), "count_24h",
        (F.col("Time") - F.coalesce("last_before", "last_days")).alias("seconds_since_last"),
        F.when(amounts > 0, (F.col("amount_before") + F.col("amount_days")) / amounts).alias("card_mean_amount"))
    first = timed.groupBy("card_id", "merchant_id").agg(F.min("Time").alias("first_time"))
    joined = rows.join(past, ["card_id", "Time"], "left").join(first, ["card_id", "merchant_id"], "left")
    mean = F.when(F.col("card_mean_amount") == 0, 1.0).otherwise(F.col("card_mean_amount"))
    return joined.select(
        "txn_id", "card_id", "Time", "history_count", "count_24h", "seconds_since_last", "card_mean_amount",
        (F.col("Amount") / mean).alias("amount_to_card_mean"),
        F.when(F.col("Time").isNotNull(), F.coalesce(F.col("Time") == F.col("first_time"), F.lit(True))).alias("new_merchant"))
