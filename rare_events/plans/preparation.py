"""Preparation jobs: load, label, dedup, profile, split, and fit features.

The chain is the one every training job uses:

``card_transactions`` -> NaN and missing markers to NULL -> exact repeats
removed (all columns) -> label coerced -> content key ``_rid`` -> stratified
split -> statistics fitted on the train rows only -> one projection that
builds the feature vector for both parts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rare_events.config import RunConfig
from rare_events.functions.labels import with_label
from rare_events.operators import cleaning, features, splitting
from rare_events.session import new_output_dir, stored
from rare_events.sources.sinks import write_json_document
from rare_events.sources.tables import V_COLUMNS, load_transactions as _load

DEFAULT = RunConfig()
# Columns removed from the features of the preparation reports.
REPORT_DROP = ("txn_id", "card_id", "merchant_id", "descriptor")


# ---------------------------------------------------------------- shared steps


def deduplicated(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Cleaned transactions with exact repeats removed."""
    return cleaning.dedup_rows(_load(spark, data_dir, config.target))


def labelled(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Deduplicated rows with ``label`` and the content key ``_rid``."""
    rows = deduplicated(spark, data_dir, config)
    return with_label(cleaning.with_row_key(rows), config.target)


def split_rows(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Labelled rows with the seeded stratified ``split``, stored for the passes that follow."""
    rows = labelled(spark, data_dir, config).persist(StorageLevel.MEMORY_AND_DISK)
    split = stored(spark, splitting.stratified_split(rows, "label", config.test_size, config.seed), "split")
    rows.unpersist()
    return split


def feature_drop(config: RunConfig) -> tuple[str, ...]:
    return config.feature_drop


# ---------------------------------------------------------------- load, label, dedup

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_MARK = "CASE WHEN {c} IN ({markers}) THEN NULL ELSE {c} END AS {c}"


def _clean_select_sql() -> str:
    from rare_events.sources.tables import MISSING_MARKERS

    markers = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)
    parts = ["txn_id", "card_id", "merchant_id", _NAN.format(c="Time")]
    parts += [_NAN.format(c=c) for c in V_COLUMNS]
    parts += [_NAN.format(c="Amount")]
    parts += [_MARK.format(c=c, markers=markers) for c in ("channel", "merchant_category")]
    parts += ["card_present", _MARK.format(c="descriptor", markers=markers), _MARK.format(c="Class", markers=markers)]
    return "SELECT " + ", ".join(parts) + " FROM card_transactions"


CLEAN_TRANSACTIONS_SQL = _clean_select_sql()
LOAD_TRANSACTIONS_SQL = CLEAN_TRANSACTIONS_SQL
DEDUP_TRANSACTIONS_SQL = f"SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS_SQL})"

_LABEL_CASE = r"""CASE
    WHEN lower(regexp_replace(Class, '^\s+|\s+$', '', 'g')) IN ('1', 'true', 'yes', 'fraud', 'fraudulent') THEN 1
    WHEN lower(regexp_replace(Class, '^\s+|\s+$', '', 'g')) IN ('0', 'false', 'no', 'non-fraud', 'legit') THEN 0
  END"""


def load_transactions(spark: SparkSession, data_dir: str, target: str = "Class") -> DataFrame:
    """Raw transactions with the file's own columns; NaN and missing-marker text become NULL."""
    return _load(spark, data_dir, target)


COERCE_FRAUD_LABEL_SQL = f"SELECT txn_id, {_LABEL_CASE}::INTEGER AS label FROM ({CLEAN_TRANSACTIONS_SQL})"


def coerce_fraud_label(spark: SparkSession, data_dir: str, target: str = "Class") -> DataFrame:
    """``txn_id, label`` for every input row; the job fails on an unmapped or NULL label."""
    rows = _load(spark, data_dir, target)
    return with_label(rows, target).select("txn_id", "label")


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct raw row (every column compared, NULL equal to NULL)."""
    return deduplicated(spark, data_dir)


DUPLICATE_ROW_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS rows, (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS_SQL}))))::BIGINT AS duplicate_rows
FROM card_transactions
"""


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows and how many of them repeat an earlier row in every column."""
    return cleaning.duplicate_count(_load(spark, data_dir))


# ---------------------------------------------------------------- profile and roles


def feature_column_roles(spark: SparkSession, data_dir: str, drop: tuple[str, ...] = REPORT_DROP) -> DataFrame:
    """Feature columns after dropping the target and ``drop``, with role and position."""
    schema = _load(spark, data_dir).schema
    roles = features.feature_roles(schema, ["Class", *drop])
    return spark.createDataFrame(
        [(c, r, i) for i, (c, r) in enumerate(roles)], "column string, role string, position int"
    )


DATASET_PROFILE_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}), d AS (SELECT DISTINCT * FROM c)
SELECT (SELECT count(*) FROM d)::BIGINT AS rows, 38::BIGINT AS columns,
  (SELECT avg({_LABEL_CASE}) FROM d)::DOUBLE AS positive_class_rate,
  (SELECT sum({{nulls}}) FROM d)::BIGINT AS missing_values_total,
  ((SELECT count(*) FROM c) - (SELECT count(*) FROM d))::BIGINT AS duplicate_rows_removed
"""


def _profile_sql() -> str:
    from rare_events.sources.tables import TRANSACTIONS_SCHEMA

    nulls = " + ".join(f'("{f.name}" IS NULL)::INTEGER' for f in TRANSACTIONS_SCHEMA.fields)
    return DATASET_PROFILE_SQL.replace("{nulls}", nulls)


DATASET_PROFILE_SQL = _profile_sql()


def dataset_profile(spark: SparkSession, data_dir: str, target: str = "Class") -> DataFrame:
    """Rows, columns, positive rate, missing cells and repeats removed, after dedup."""
    return cleaning.profile(_load(spark, data_dir, target), target)


def dataset_summary(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Profile, engineered feature list, per-split sizes and rates, processed feature count."""
    raw = _load(spark, data_dir, config.target)
    prof = cleaning.profile(raw, config.target)
    split = split_rows(spark, data_dir, config)
    drop = feature_drop(config)
    roles = features.feature_roles(raw.schema, drop, config.amount_column, config.time_column)
    feature_columns = [c for c, _ in roles]
    model = features.fit_features(split.where(F.col("split") == "train"), drop, config.amount_column, config.time_column)
    sizes = split.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.avg(F.when(F.col("split") == "train", F.col("label").cast("double"))).alias("train_positive_rate"),
        F.avg(F.when(F.col("split") == "test", F.col("label").cast("double"))).alias("test_positive_rate"),
    ).first()
    return prof.select(
        "rows",
        "columns",
        F.array(*[F.lit(c) for c in feature_columns]).alias("feature_columns"),
        "positive_class_rate",
        "missing_values_total",
        "duplicate_rows_removed",
        F.lit(int(sizes["train_rows"])).cast("bigint").alias("train_rows"),
        F.lit(int(sizes["test_rows"])).cast("bigint").alias("test_rows"),
        F.lit(sizes["train_positive_rate"]).cast("double").alias("train_positive_rate"),
        F.lit(sizes["test_positive_rate"]).cast("double").alias("test_positive_rate"),
        F.lit(model.width).cast("bigint").alias("processed_feature_count"),
    )


def dataset_summary_json(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT, output_dir: str | None = None
) -> DataFrame:
    """The dataset summary of a training run, written as one JSON document."""
    table = dataset_summary(spark, data_dir, config)
    out = output_dir or new_output_dir(spark, "dataset_summary")
    write_json_document(table, f"{out}/dataset_summary")
    return table


# ---------------------------------------------------------------- split, folds, samples


def stratified_split(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """``txn_id, label, split`` of the seeded 80/20 stratified split."""
    return split_rows(spark, data_dir, config).select("txn_id", "label", "split")


SPLIT_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS_SQL})),
l AS (SELECT {_LABEL_CASE} AS label FROM d),
c AS (SELECT label, count(*) AS k FROM l GROUP BY label),
n AS (SELECT sum(k) AS n, ceil(0.2 * sum(k)) AS t FROM c),
q AS (SELECT c.label, c.k, floor(n.t * c.k / n.n) AS base, (n.t * c.k) % n.n AS rem, n.t, n.n FROM c, n),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, label) AS o,
        t - sum(base) OVER () AS left_over FROM q),
f AS (SELECT label, k, base + CASE WHEN o <= left_over THEN 1 ELSE 0 END AS test_k FROM r)
SELECT 'test' AS split, sum(test_k)::BIGINT AS rows, (sum(test_k * label) / sum(test_k))::DOUBLE AS positive_rate FROM f
UNION ALL
SELECT 'train', sum(k - test_k)::BIGINT, (sum((k - test_k) * label) / sum(k - test_k))::DOUBLE FROM f
"""


def split_summary(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Rows and positive rate of the train and test parts."""
    split = split_rows(spark, data_dir, config)
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("label").cast("double")).alias("positive_rate")
    )


def stratified_folds(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT, folds: int = 3) -> DataFrame:
    """``txn_id, label, fold`` for the training rows, 3 shuffled class-balanced folds."""
    train = split_rows(spark, data_dir, config).where(F.col("split") == "train")
    return splitting.stratified_folds(train, "label", folds, config.seed).select("txn_id", "label", "fold")


def capped_sample(spark: SparkSession, data_dir: str, k: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly ``min(k, n)`` deduplicated rows drawn uniformly without replacement."""
    rows = stored(spark, labelled(spark, data_dir).select("txn_id", "label", "_rid"), "labels")
    return splitting.capped_sample(rows, k, seed).select("txn_id", "label")


# ---------------------------------------------------------------- fitted statistics

_DEDUP_CTE = f"WITH d AS (SELECT DISTINCT * FROM ({CLEAN_TRANSACTIONS_SQL}))"

AMOUNT_TRAIN_STATS_SQL = f"""
{_DEDUP_CTE}
SELECT coalesce(median(Amount), 1.0)::DOUBLE AS amount_median, coalesce(avg(Amount), 0.0)::DOUBLE AS amount_mean,
  CASE WHEN coalesce(median(Amount), 1.0) = 0 THEN 1.0 ELSE coalesce(median(Amount), 1.0) END::DOUBLE AS median_divisor
FROM d
"""


def amount_train_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean of Amount over the training rows (here: all deduplicated rows)."""
    return features.amount_stats_frame(stored(spark, deduplicated(spark, data_dir).select("Amount"), "amounts"))


HOUR_MEAN_AMOUNT_SQL = f"""
{_DEDUP_CTE}
SELECT (((floor(Time / 3600) % 24) + 24) % 24)::INTEGER AS hour, avg(Amount)::DOUBLE AS mean_amount
FROM d WHERE Time IS NOT NULL GROUP BY 1
"""


def hour_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean training amount per hour of day."""
    return features.hour_means_frame(deduplicated(spark, data_dir))


def amount_time_features(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """The five engineered amount and hour columns, fitted on train rows, for both parts."""
    split = split_rows(spark, data_dir, config)
    stats = features.fit_amount_time(split.where(F.col("split") == "train"), config.amount_column, config.time_column)
    out = split.withColumns(features.amount_time_exprs(stats))
    return out.select("txn_id", "split", *features.ENGINEERED_AMOUNT, *features.ENGINEERED_TIME)


def _all_rows_features(spark: SparkSession, data_dir: str, drop=REPORT_DROP) -> tuple[DataFrame, list[str], list[str]]:
    """Deduplicated rows with engineered columns fitted on all of them, and the column roles."""
    rows = stored(spark, deduplicated(spark, data_dir), "distinct")
    stats = features.fit_amount_time(rows)
    eng = rows.withColumns(features.amount_time_exprs(stats))
    roles = features.feature_roles(rows.schema, ["Class", *drop])
    numeric = [c for c, r in roles if r == "numeric"]
    categorical = [c for c, r in roles if r == "categorical"]
    return eng, numeric, categorical


def _engineered_sql() -> str:
    """DuckDB statement of the deduplicated rows with engineered columns fitted on all rows."""
    return f"""
{_DEDUP_CTE},
st AS (SELECT coalesce(median(Amount), 1.0) AS med, coalesce(avg(Amount), 0.0) AS mu FROM d),
hm AS (SELECT (((floor(Time / 3600) % 24) + 24) % 24)::INTEGER AS hour, avg(Amount) AS m
       FROM d WHERE Time IS NOT NULL GROUP BY 1),
e0 AS (
  SELECT d.*, CASE WHEN Amount > -1 THEN ln(1 + Amount) END AS amount_log,
    Amount / (CASE WHEN st.med = 0 THEN 1.0 ELSE st.med END) AS amount_to_median,
    (((floor(Time / 3600) % 24) + 24) % 24)::INTEGER AS hour, st.mu
  FROM d, st),
e AS (
  SELECT e0.*, coalesce(hm.m, e0.mu) AS amount_hour_mean,
    Amount / (CASE WHEN coalesce(hm.m, e0.mu) = 0 THEN 1.0 ELSE coalesce(hm.m, e0.mu) END) AS amount_to_hour_mean
  FROM e0 LEFT JOIN hm ON e0.hour = hm.hour)"""


NUMERIC_FEATURES = ["Time", *V_COLUMNS, "Amount", "card_present", *features.ENGINEERED_AMOUNT, *features.ENGINEERED_TIME]


def _median_sql(fn: str = "median") -> str:
    cols = ", ".join(f'{fn}("{c}"::DOUBLE) AS "{c}"' for c in NUMERIC_FEATURES)
    names = ", ".join(f'"{c}"' for c in NUMERIC_FEATURES)
    return f"""{_engineered_sql()},
w AS (SELECT {cols} FROM e)
SELECT f AS "column", v::DOUBLE AS median FROM w UNPIVOT INCLUDE NULLS (v FOR f IN ({names}))"""


MEDIAN_IMPUTE_FIT_SQL = _median_sql()


def median_impute_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric feature column over the training rows."""
    eng, numeric, _ = _all_rows_features(spark, data_dir)
    return features.medians_frame(eng, numeric, exact=True)


def approx_median_impute_fit(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate medians (rank error at most n / accuracy) for inputs too large for exact ones."""
    eng, numeric, _ = _all_rows_features(spark, data_dir)
    return features.medians_frame(eng, numeric, exact=False, accuracy=accuracy)


def _scaler_sql() -> str:
    med = ", ".join(f'median("{c}"::DOUBLE) AS "m_{c}"' for c in NUMERIC_FEATURES)
    parts = []
    for c in NUMERIC_FEATURES:
        filled = f'coalesce("{c}"::DOUBLE, "m_{c}")'
        parts.append(
            f"""SELECT '{c}' AS "column", avg({filled})::DOUBLE AS mean,
  CASE WHEN stddev_pop({filled}) = 0 THEN 1.0 ELSE stddev_pop({filled}) END::DOUBLE AS scale
FROM e, md WHERE "m_{c}" IS NOT NULL"""
        )
    body = "\nUNION ALL\n".join(parts)
    return f"""{_engineered_sql()},
md AS (SELECT {med} FROM e)
SELECT * FROM ({body}) WHERE mean IS NOT NULL"""


STANDARD_SCALER_FIT_SQL = _scaler_sql()


def standard_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation (or 1) of every median-filled numeric feature."""
    eng, numeric, _ = _all_rows_features(spark, data_dir)
    medians = {r["column"]: r["median"] for r in features.medians_frame(eng, numeric).collect()}
    kept = {c: m for c, m in medians.items() if m is not None}
    return features.scaler_frame(eng, kept)


CATEGORICAL_MODE_FIT_SQL = f"""
{_DEDUP_CTE},
u AS (SELECT 'channel' AS "column", channel AS value FROM d UNION ALL SELECT 'merchant_category', merchant_category FROM d),
c AS (SELECT "column", value, count(*) AS n FROM u WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value COLLATE "C") AS o FROM c),
cols AS (SELECT * FROM (VALUES ('channel'), ('merchant_category')) t("column"))
SELECT cols."column", r.value AS mode, coalesce(r.n, 0)::BIGINT AS count
FROM cols LEFT JOIN r ON r."column" = cols."column" AND r.o = 1
"""


def categorical_mode_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value (ties to the smallest) and its count, per categorical feature."""
    eng, _, categorical = _all_rows_features(spark, data_dir)
    return features.modes_frame(features.category_counts(eng, categorical), categorical)


ONE_HOT_VOCABULARY_SQL = f"""
{_DEDUP_CTE},
u AS (SELECT 'channel' AS "column", channel AS value FROM d UNION ALL SELECT 'merchant_category', merchant_category FROM d),
v AS (SELECT DISTINCT "column", value FROM u WHERE value IS NOT NULL)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value COLLATE "C") - 1)::INTEGER AS slot,
  'cat__' || "column" || '_' || value AS feature_name
FROM v
"""


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training category with its one-hot slot and processed feature name."""
    eng, _, categorical = _all_rows_features(spark, data_dir)
    return features.vocabulary_frame(features.category_counts(eng, categorical))


CLASS_WEIGHTS_SQL = f"""
{_DEDUP_CTE},
l AS (SELECT {_LABEL_CASE} AS label FROM d),
c AS (SELECT label, count(*) AS k FROM l GROUP BY label),
t AS (SELECT sum(k) AS n, sum(k) FILTER (WHERE label = 0) AS neg, sum(k) FILTER (WHERE label = 1) AS pos FROM c)
SELECT label::INTEGER AS label, k::BIGINT AS rows, (n / (2.0 * k))::DOUBLE AS balanced_weight,
  CASE WHEN label = 0 THEN 1.0 ELSE neg / greatest(pos, 1) END::DOUBLE AS boosting_weight
FROM c, t
"""


def class_weight_frame(rows: DataFrame, label: str = "label") -> DataFrame:
    """``label, rows, balanced_weight, boosting_weight`` for labels 0 and 1.

    The per-class counts (two numbers) come back from one grouped count;
    the weights are literals derived from them.
    """
    counts = {int(r[0]): int(r[1]) for r in rows.groupBy(label).count().collect()}
    neg, pos = counts.get(0, 0), counts.get(1, 0)
    n = neg + pos
    out = []
    for lab, k in ((0, neg), (1, pos)):
        balanced = n / (2.0 * k) if k else None
        boosting = 1.0 if lab == 0 else neg / max(pos, 1)
        out.append((lab, k, balanced, boosting))
    schema = "label int, rows bigint, balanced_weight double, boosting_weight double"
    return rows.sparkSession.createDataFrame(out, schema)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights for the linear model and the positive weight for boosting."""
    return class_weight_frame(labelled(spark, data_dir))


# ---------------------------------------------------------------- processed vectors


def fitted_split(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT):
    """The split rows and the preprocessing fitted on their train part."""
    split = split_rows(spark, data_dir, config)
    model = features.fit_features(
        split.where(F.col("split") == "train"), feature_drop(config), config.amount_column, config.time_column
    )
    return split, model


def preprocess_features(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """``txn_id, split, features, feature_names``: the processed vector of every deduplicated row."""
    split, model = fitted_split(spark, data_dir, config)
    out = model.transform(split)
    return out.select(
        "txn_id", "split", "features", F.array(*[F.lit(n) for n in model.feature_names]).alias("feature_names")
    )
