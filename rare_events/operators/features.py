"""Derived features and preprocessing, fitted on training rows only.

Fitting is a handful of global aggregates over the training rows (medians;
means and deviations of the filled values; category counts) whose results
are small - one value per column, one row per category - and become
literals of a single ``select`` that builds the feature vector.  Applying a
fitted model is therefore a narrow projection: no join, no shuffle, inside
whole-stage codegen.

Numeric block: every numeric column (integer, floating, decimal, boolean),
filled with its train median and standardised by the train mean and
population deviation (1 where that is 0); columns without any train value are
dropped.  Categorical block: each column's NULLs filled with its train mode
(ties to the smallest value), then one 0/1 slot per train category in
code-point order; unseen values encode as all zeros.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rare_events.functions.columns import hour_of_day, log1p_amount
from rare_events.operators.cleaning import role_of
from rare_events.operators.quantiles import exact_quantile

ENGINEERED_AMOUNT = ["amount_log", "amount_to_median"]
ENGINEERED_TIME = ["hour", "amount_hour_mean", "amount_to_hour_mean"]


# ---------------------------------------------------------------- column roles


def engineered_columns(columns: list[str], amount: str = "Amount", time: str = "Time") -> list[str]:
    """Engineered columns that apply to a table with these (already dropped) columns."""
    if amount not in columns:
        return []
    out = list(ENGINEERED_AMOUNT)
    if time in columns:
        out += ENGINEERED_TIME
    return out


def feature_roles(
    schema: T.StructType, drop: list[str] | tuple[str, ...], amount: str = "Amount", time: str = "Time"
) -> list[tuple[str, str]]:
    """``(column, role)`` of every feature column, in position order.

    Dropped names that do not exist are ignored.  Engineered columns come
    last: ``amount_log``, ``amount_to_median`` and, with a time column,
    ``hour``, ``amount_hour_mean``, ``amount_to_hour_mean``; all numeric.
    """
    kept = [f for f in schema.fields if f.name not in set(drop)]
    roles = [(f.name, role_of(f.dataType)) for f in kept]
    roles += [(name, "numeric") for name in engineered_columns([f.name for f in kept], amount, time)]
    return roles


# ---------------------------------------------------------------- amount and hour


@dataclass
class AmountTimeStats:
    """Train statistics behind the engineered amount and hour columns."""

    amount_median: float = 1.0
    amount_mean: float = 0.0
    median_divisor: float = 1.0
    hour_means: dict[int, float | None] = field(default_factory=dict)
    amount: str = "Amount"
    time: str | None = "Time"


def amount_stats_frame(train: DataFrame, amount: str = "Amount") -> DataFrame:
    """One row: ``amount_median`` (1.0 if all NULL), ``amount_mean`` (0.0 if all NULL), ``median_divisor``."""
    a = F.col(amount)
    middle = exact_quantile(train, [], a, 0.5)
    # Both sides are single rows; the left join keeps the means of a column without values.
    stats = train.agg(F.avg(a).alias("mu")).join(F.broadcast(middle.withColumnRenamed("quantile", "m")), F.lit(True), "left")
    median = F.coalesce(F.col("m"), F.lit(1.0))
    return stats.select(
        median.alias("amount_median"),
        F.coalesce(F.col("mu"), F.lit(0.0)).alias("amount_mean"),
        F.when(median == 0, F.lit(1.0)).otherwise(median).alias("median_divisor"),
    )


def hour_means_frame(train: DataFrame, amount: str = "Amount", time: str = "Time") -> DataFrame:
    """Mean train amount per hour of day; rows without a time have no hour."""
    hour = hour_of_day(F.col(time))
    return (
        train.where(F.col(time).isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.avg(F.col(amount)).alias("mean_amount"))
    )


def fit_amount_time(train: DataFrame, amount: str = "Amount", time: str = "Time") -> AmountTimeStats | None:
    if amount not in train.columns:
        return None
    row = amount_stats_frame(train, amount).first()
    stats = AmountTimeStats(
        amount_median=float(row["amount_median"]),
        amount_mean=float(row["amount_mean"]),
        median_divisor=float(row["median_divisor"]),
        amount=amount,
        time=time if time in train.columns else None,
    )
    if stats.time is not None:
        stats.hour_means = {
            int(r["hour"]): (None if r["mean_amount"] is None else float(r["mean_amount"]))
            for r in hour_means_frame(train, amount, time).collect()
        }
    return stats


def amount_time_exprs(stats: AmountTimeStats) -> dict[str, Column]:
    """The engineered columns as expressions over the raw row (fitted values are literals)."""
    a = F.col(stats.amount)
    out = {
        "amount_log": log1p_amount(a),
        "amount_to_median": a / F.lit(stats.median_divisor),
    }
    if stats.time is not None:
        hour = hour_of_day(F.col(stats.time))
        known = {h: m for h, m in stats.hour_means.items() if m is not None}
        if known:
            lookup = F.create_map(*[x for h, m in sorted(known.items()) for x in (F.lit(h), F.lit(float(m)))])
            mean = F.coalesce(lookup[hour], F.lit(stats.amount_mean))
        else:
            mean = F.lit(stats.amount_mean)
        out["hour"] = hour
        out["amount_hour_mean"] = mean
        out["amount_to_hour_mean"] = a / F.when(mean == 0, F.lit(1.0)).otherwise(mean)
    return out


# ---------------------------------------------------------------- numeric and categorical fits


def numeric_value(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    dtype = df.schema[name].dataType
    return c.cast("double") if not isinstance(dtype, T.DoubleType) else c


def medians_frame(train: DataFrame, columns: list[str], exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """``column, median`` of the non-null values of each column (NULL when it has none).

    ``exact`` takes the mean of the two middle values for an even count;
    otherwise ``percentile_approx`` with rank error ``n / accuracy``, which
    always returns a value of the column.
    """
    if exact:
        names = train.sparkSession.createDataFrame([(c,) for c in columns], "column string")
        middles = exact_quantile(_by_column(train, columns), ["column"], F.col("value"), 0.5, few_keys=True)
        return names.join(middles, "column", "left").withColumnRenamed("quantile", "median")
    aggs = [F.percentile_approx(numeric_value(train, c), 0.5, accuracy).alias(c) for c in columns]
    return _by_column(train.agg(*aggs), columns).withColumnRenamed("value", "median")


def _by_column(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value``: one row for each row and numeric column."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs)))


def scaler_frame(train: DataFrame, medians: dict[str, float]) -> DataFrame:
    """``column, mean, scale`` of the median-filled values; scale is the population deviation or 1."""
    names = list(medians)
    aggs = []
    for c in names:
        filled = F.coalesce(numeric_value(train, c), F.lit(medians[c]))
        aggs += [F.avg(filled).alias(f"{c}__mean"), F.stddev_pop(filled).alias(f"{c}__std")]
    wide = train.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"{c}__mean").alias("mean"),
                        F.when(F.col(f"{c}__std") == 0, F.lit(1.0)).otherwise(F.col(f"{c}__std")).alias("scale"),
                    )
                    for c in names
                ]
            )
        )
    )


def category_counts(train: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, count`` for every non-null category of each column (exact text)."""
    if not columns:
        spark = train.sparkSession
        return spark.createDataFrame([], "column string, value string, count bigint")
    long = train.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    ).where(F.col("value").isNotNull())
    return long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def modes_frame(counts: DataFrame, columns: list[str]) -> DataFrame:
    """``column, mode, count``: most frequent value, ties to the smallest (code-point order)."""
    spark = counts.sparkSession
    top = counts.groupBy("column").agg(F.max("count").alias("top"))
    tied = counts.join(top, "column").where(F.col("count") == F.col("top"))
    chosen = tied.groupBy("column").agg(F.min("value").alias("mode"), F.first("top").alias("count"))
    all_cols = spark.createDataFrame([(c,) for c in columns], "column string")
    return all_cols.join(chosen, "column", "left").select(
        "column", "mode", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def vocabulary_frame(counts: DataFrame) -> DataFrame:
    """``column, value, slot, feature_name`` of every train category (slot in code-point order)."""
    from pyspark.sql import Window

    w = Window.partitionBy("column").orderBy("value")
    return counts.select(
        "column",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("slot"),
        F.concat(F.lit("cat__"), F.col("column"), F.lit("_"), F.col("value")).alias("feature_name"),
    )


# ---------------------------------------------------------------- the fitted model


@dataclass
class NumericSpec:
    name: str
    median: float
    mean: float
    scale: float


@dataclass
class CategoricalSpec:
    name: str
    mode: str | None
    values: list[str]


@dataclass
class FeatureModel:
    """Fitted preprocessing: engineered columns, numeric block, categorical block."""

    amount: AmountTimeStats | None
    numeric: list[NumericSpec]
    categorical: list[CategoricalSpec]
    base_columns: list[str]
    dropped_numeric: list[str] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{s.name}" for s in self.numeric]
        for s in self.categorical:
            names += [f"cat__{s.name}_{v}" for v in s.values]
        return names

    @property
    def width(self) -> int:
        return len(self.feature_names)

    def with_engineered(self, df: DataFrame) -> DataFrame:
        """Append the engineered amount and hour columns."""
        if self.amount is None:
            return df
        exprs = amount_time_exprs(self.amount)
        return df.withColumns(exprs)

    def feature_exprs(self, df: DataFrame) -> list[Column]:
        out: list[Column] = []
        for s in self.numeric:
            x = F.coalesce(numeric_value(df, s.name), F.lit(s.median))
            out.append((x - F.lit(s.mean)) / F.lit(s.scale))
        for s in self.categorical:
            c = F.col(s.name).cast("string")
            filled = F.coalesce(c, F.lit(s.mode)) if s.mode is not None else c
            for v in s.values:
                out.append(F.when(filled == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        return out

    def transform(self, df: DataFrame, output: str = "features", vector: str | None = None) -> DataFrame:
        """Append ``output`` (array<double>) and, if named, an ML ``vector`` column."""
        eng = self.with_engineered(df)
        arr = F.array(*self.feature_exprs(eng)) if self.width else F.array().cast("array<double>")
        out = eng.withColumn(output, arr)
        if vector:
            out = out.withColumn(vector, array_to_vector(F.col(output)))
        return out

    # ------------------------------------------------------------ persistence

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "FeatureModel":
        d = json.loads(text)
        amount = None
        if d["amount"] is not None:
            a = d["amount"]
            a["hour_means"] = {int(k): v for k, v in a["hour_means"].items()}
            amount = AmountTimeStats(**a)
        return FeatureModel(
            amount=amount,
            numeric=[NumericSpec(**s) for s in d["numeric"]],
            categorical=[CategoricalSpec(**s) for s in d["categorical"]],
            base_columns=d["base_columns"],
            dropped_numeric=d.get("dropped_numeric", []),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "value string").coalesce(1).write.mode("overwrite").text(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FeatureModel":
        return FeatureModel.from_json(spark.read.text(path).first()["value"])


def fit_features(
    train: DataFrame,
    drop: list[str] | tuple[str, ...],
    amount: str = "Amount",
    time: str = "Time",
    exact_medians: bool = True,
    exclude: tuple[str, ...] = ("_rid", "label", "split", "fold"),
) -> FeatureModel:
    """Fit the whole preprocessing on ``train`` (rows of the training split only).

    Feature columns are all columns except ``drop`` (target, id, chosen
    columns) and ``exclude`` (bookkeeping columns added by the jobs).
    """
    base = [c for c in train.columns if c not in set(drop) and c not in set(exclude)]
    roles = feature_roles(train.select(*base).schema, [], amount, time)
    stats = fit_amount_time(train.select(*base), amount, time)
    model = FeatureModel(amount=stats, numeric=[], categorical=[], base_columns=base)
    eng = model.with_engineered(train)
    numeric = [c for c, r in roles if r == "numeric"]
    categorical = [c for c, r in roles if r == "categorical"]
    medians = {r["column"]: r["median"] for r in medians_frame(eng, numeric, exact_medians).collect()} if numeric else {}
    kept = [c for c in numeric if medians.get(c) is not None]
    model.dropped_numeric = [c for c in numeric if medians.get(c) is None]
    scales = {r["column"]: (r["mean"], r["scale"]) for r in scaler_frame(eng, {c: medians[c] for c in kept}).collect()} if kept else {}
    model.numeric = [NumericSpec(c, float(medians[c]), float(scales[c][0]), float(scales[c][1])) for c in kept]
    counts = category_counts(eng, categorical).cache()
    vocab: dict[str, list[str]] = {c: [] for c in categorical}
    for r in counts.select("column", "value").collect():
        vocab[r["column"]].append(r["value"])
    modes = {r["column"]: r["mode"] for r in modes_frame(counts, categorical).collect()} if categorical else {}
    counts.unpersist()
    model.categorical = [CategoricalSpec(c, modes.get(c), sorted(vocab[c])) for c in categorical]
    return model


def fit_array_scaler(df: DataFrame, column: str) -> tuple[list[float], list[float]]:
    """Per-element mean and population deviation (1 where it is 0) of an array column."""
    long = df.select(F.posexplode(F.col(column)).alias("i", "v"))
    stats = {r["i"]: (r["m"], r["s"]) for r in long.groupBy("i").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()}
    n = len(stats)
    means = [float(stats[i][0]) for i in range(n)]
    scales = [float(stats[i][1]) if stats[i][1] else 1.0 for i in range(n)]
    return means, scales


def scale_array(column: Column, means: list[float], scales: list[float]) -> Column:
    """``(x - mean) / scale`` element by element, as a JVM expression."""
    mu = F.array(*[F.lit(m) for m in means])
    sd = F.array(*[F.lit(s) for s in scales])
    centred = F.zip_with(column, mu, lambda a, b: a - b)
    return F.zip_with(centred, sd, lambda a, b: a / b)
