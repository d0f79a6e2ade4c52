"""How far each feature's values on a day have moved from those of all earlier days.

Numbers are compared by the largest gap between their two cumulative shares, text by half
the sum of all gaps between shares.  Models fitted on earlier days deserve a retraining
when these grow.

The gap of numbers needs, for every value of a day, how many earlier values lie at or below
it.  Copying each value to all later days would grow with the square of the days.  Instead
days are halved again and again: in each pair of halves the values of the earlier half are
counted for the later one, so a value takes part once per halving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rare_events.plans.preparation import DEDUP_TRANSACTIONS_SQL, deduplicated
from rare_events.session import stored
from rare_events.sources.tables import V_COLUMNS

DAY = 86400
NUMBERS = (*V_COLUMNS, "Amount", "card_present")
TEXTS = ("channel", "merchant_category")

_NUMBERS_SQL = " UNION ALL ".join(f"SELECT on_day, '{c}' AS feature, {c}::DOUBLE AS x, NULL::VARCHAR AS s FROM t" for c in NUMBERS)
_TEXTS_SQL = " UNION ALL ".join(f"SELECT on_day, '{c}', NULL, {c} FROM t" for c in TEXTS)
FEATURE_DRIFT_BY_DAY_SQL = f"""
WITH t AS (SELECT floor(Time / {DAY})::INTEGER AS on_day, * FROM ({DEDUP_TRANSACTIONS_SQL}) WHERE Time IS NOT NULL),
l AS ({_NUMBERS_SQL} UNION ALL {_TEXTS_SQL}),
p AS (SELECT day, feature, x, s, count(*) FILTER (on_day = day) AS here, count(*) FILTER (on_day < day) AS past
      FROM l JOIN (SELECT DISTINCT on_day AS day FROM t) ON on_day <= day GROUP BY ALL),
n AS (SELECT day, feature, sum(here) AS here_rows, sum(past) AS past_rows,
        coalesce(sum(here) FILTER (x IS NOT NULL OR s IS NOT NULL), 0) AS here_filled,
        coalesce(sum(past) FILTER (x IS NOT NULL OR s IS NOT NULL), 0) AS past_filled FROM p GROUP BY ALL),
g AS (SELECT day, feature, s, abs(here / here_filled - past / past_filled) AS gap,
        abs(sum(here) OVER w / here_filled - sum(past) OVER w / past_filled) AS running_gap
      FROM p JOIN n USING (day, feature) WHERE (x IS NOT NULL OR s IS NOT NULL) AND here_filled > 0 AND past_filled > 0
      WINDOW w AS (PARTITION BY day, feature ORDER BY x)),
d AS (SELECT day, feature, CASE WHEN count(s) > 0 THEN sum(gap) / 2 ELSE max(running_gap) END AS drift FROM g GROUP BY ALL)
SELECT day, feature, 1 - here_filled / here_rows AS null_share, 1 - past_filled / past_rows AS earlier_null_share, drift
FROM n LEFT JOIN d USING (day, feature) WHERE past_rows > 0
"""


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feature and day that has earlier rows: shares of nulls, and ``drift`` from 0 to 1.

    ``drift`` is null when the day or all earlier days have no value.  Rows without ``Time`` are left out.
    """
    rows = deduplicated(spark, data_dir).where("Time is not null").withColumn("day", F.floor(F.col("Time") / DAY).cast("int"))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text")) for c in NUMBERS]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in TEXTS]
    counts = rows.select("day", F.inline(F.array(*values))).groupBy("day", "feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    # Ranges of values, in order, so that running counts need no task that holds a whole feature.
    counts = counts.repartitionByRange("feature", "number", "text").withColumn("range", F.spark_partition_id())
    counts = stored(spark, counts, "value-counts")

    filled = F.sum(F.when(F.col("number").isNotNull() | F.col("text").isNotNull(), F.col("n")).otherwise(0))
    earlier = Window.partitionBy("feature").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("feature", "day").agg(F.sum("n").alias("rows"), filled.alias("filled")).withColumns(
        {"past_rows": F.sum("rows").over(earlier), "past_filled": F.sum("filled").over(earlier)}
    ).where("past_rows > 0")
    moved = _text_drift(counts, totals).unionByName(_number_drift(counts, totals))
    return totals.join(moved, ["feature", "day"], "left").select(
        "day", "feature", (1 - F.col("filled") / F.col("rows")).alias("null_share"),
        (1 - F.col("past_filled") / F.col("past_rows")).alias("earlier_null_share"), "drift")


def _text_drift(counts: DataFrame, totals: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("feature", "text").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    past = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    seen = counts.where("text is not null").withColumn("past", past).join(totals.where("past_filled > 0"), ["feature", "day"])
    # Shares sum to 1 on both sides, so what the day's values gain is half of all gaps.
    gain = F.greatest(F.col("n") / F.col("filled") - F.col("past") / F.col("past_filled"), F.lit(0.0))
    return seen.groupBy("feature", "day").agg(F.sum(gain).alias("drift"))


def _number_drift(counts: DataFrame, totals: DataFrame) -> DataFrame:
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    halvings = (last - first).bit_length() if first is not None else 0
    # Level 0 counts a day's values for the day itself, level i those of one half of 2^i days for the other.
    place = F.col("day") - F.lit(first or 0)
    later = F.expr("shiftright(place, greatest(level - 1, 0)) % 2 = 1")
    # Dealt by range before they are copied for each level; all that follows stays in the range.
    dealt = counts.where("number is not null").repartition("range").select(
        "feature", "day", "number", "range", "n", place.alias("place"), F.explode(F.sequence(F.lit(0), F.lit(halvings))).alias("level")
    ).select(
        "feature", "day", "number", "range", "level", F.expr("shiftright(place, level)").alias("span"),
        F.when((F.col("level") == 0) | ~later, F.col("n")).otherwise(0).alias("given"), ((F.col("level") == 0) | later).alias("asks"))
    span = ["feature", "level", "span"]
    lower = Window.partitionBy(*span).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*span, "range").agg(F.sum("given").alias("given")).select(
        *span, "range", F.coalesce(F.sum("given").over(lower), F.lit(0)).alias("offset"))
    upto = Window.partitionBy(*span, "range").orderBy("number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = dealt.withColumns({
        "upto": F.sum("given").over(upto), "equal": F.sum("given").over(Window.partitionBy(*span, "range", "number"))
    }).where("asks").join(F.broadcast(offsets), [*span, "range"])  # a row per range and span of days
    at, below = F.col("offset") + F.col("upto"), F.col("offset") + F.col("upto") - F.col("equal")
    here = F.col("level") == 0
    met = running.groupBy("range", "feature", "day", "number").agg(
        F.sum(F.when(here, at)).alias("at"), F.sum(F.when(here, below)).alias("below"),
        F.sum(F.when(~here, at)).alias("past_at"), F.sum(F.when(~here, below)).alias("past_below"),
    ).join(F.broadcast(totals.where("past_filled > 0")), ["feature", "day"])
    # Between two values of the day only the earlier share grows, so the widest gap is at a value or just below one.
    gaps = [F.abs(F.col(c) / F.col("filled") - F.col(f"past_{c}") / F.col("past_filled")) for c in ("at", "below")]
    return met.groupBy("feature", "day").agg(F.max(F.greatest(*gaps)).alias("drift"))
