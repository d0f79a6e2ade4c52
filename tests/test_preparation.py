"""Preparation jobs: DuckDB comparisons and the laws of splits, folds and features."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from rare_events.plans import preparation as P

CASES = [
    ("load_transactions", P.load_transactions, P.LOAD_TRANSACTIONS_SQL),
    ("coerce_fraud_label", P.coerce_fraud_label, P.COERCE_FRAUD_LABEL_SQL),
    ("dedup_transactions", P.dedup_transactions, P.DEDUP_TRANSACTIONS_SQL),
    ("duplicate_row_count", P.duplicate_row_count, P.DUPLICATE_ROW_COUNT_SQL),
    ("dataset_profile", P.dataset_profile, P.DATASET_PROFILE_SQL),
    ("split_summary", P.split_summary, P.SPLIT_SUMMARY_SQL),
    ("amount_train_stats", P.amount_train_stats, P.AMOUNT_TRAIN_STATS_SQL),
    ("hour_mean_amount", P.hour_mean_amount, P.HOUR_MEAN_AMOUNT_SQL),
    ("median_impute_fit", P.median_impute_fit, P.MEDIAN_IMPUTE_FIT_SQL),
    ("standard_scaler_fit", P.standard_scaler_fit, P.STANDARD_SCALER_FIT_SQL),
    ("categorical_mode_fit", P.categorical_mode_fit, P.CATEGORICAL_MODE_FIT_SQL),
    ("one_hot_vocabulary", P.one_hot_vocabulary, P.ONE_HOT_VOCABULARY_SQL),
    ("class_weights", P.class_weights, P.CLASS_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_feature_column_roles(spark, sf001):
    rows = {r["column"]: (r["role"], r["position"]) for r in P.feature_column_roles(spark, sf001).collect()}
    assert "Class" not in rows and "txn_id" not in rows and "descriptor" not in rows
    assert rows["card_present"][0] == "numeric" and rows["hour"][0] == "numeric"
    assert rows["channel"][0] == "categorical" and rows["merchant_category"][0] == "categorical"
    assert sorted(p for _, p in rows.values()) == list(range(len(rows)))
    names = [c for c, _ in sorted(rows.items(), key=lambda kv: kv[1][1])]
    assert names[-5:] == ["amount_log", "amount_to_median", "hour", "amount_hour_mean", "amount_to_hour_mean"]


def test_split_quotas_and_determinism(spark, odd):
    split = P.stratified_split(spark, odd)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n = sum(counts.values())
    t = math.ceil(0.2 * n)
    assert counts[(0, "test")] + counts[(1, "test")] == t
    for c in (0, 1):
        nc = counts[(c, "test")] + counts[(c, "train")]
        assert counts[(c, "test")] in (math.floor(t * nc / n), math.floor(t * nc / n) + 1)
    again = P.stratified_split(spark, odd)
    a = sorted(map(tuple, split.select("txn_id", "label", "split").collect()))
    b = sorted(map(tuple, again.select("txn_id", "label", "split").collect()))
    assert a == b


def test_split_independent_of_partitioning(spark, sf001):
    from rare_events.operators import splitting

    rows = P.labelled(spark, sf001)
    one = splitting.stratified_split(rows.repartition(1), "label", 0.2, 42)
    many = splitting.stratified_split(rows.repartition(7, "txn_id"), "label", 0.2, 42)
    key = ["_rid", "split"]
    assert sorted(map(tuple, one.select(*key).collect())) == sorted(map(tuple, many.select(*key).collect()))
    other = splitting.stratified_split(rows, "label", 0.2, 7)
    assert sorted(map(tuple, one.select(*key).collect())) != sorted(map(tuple, other.select(*key).collect()))


def test_split_rejects_tiny_class(spark):
    from rare_events.operators import splitting

    rows = spark.createDataFrame([(i, 1 if i == 0 else 0) for i in range(10)], "_rid long, label int")
    with pytest.raises(ValueError):
        splitting.stratified_split(rows, "label")


def test_folds_balanced(spark, sf001):
    folds = P.stratified_folds(spark, sf001)
    per = {(r["label"], r["fold"]): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    for c in (0, 1):
        sizes = [per.get((c, f), 0) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1
    totals = [sum(per.get((c, f), 0) for c in (0, 1)) for f in range(3)]
    assert max(totals) - min(totals) <= 1
    train = P.split_rows(spark, sf001).where(F.col("split") == "train").count()
    assert folds.count() == train


def test_capped_sample(spark, sf001):
    a = P.capped_sample(spark, sf001, k=100)
    assert a.count() == 100
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, P.capped_sample(spark, sf001, k=100).collect()))
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, P.capped_sample(spark, sf001, k=100, seed=1).collect()))
    n = P.labelled(spark, sf001).count()
    assert P.capped_sample(spark, sf001, k=n + 10).count() == n


def test_preprocess_laws(spark, sf001):
    from rare_events.operators import features

    split, model = P.fitted_split(spark, sf001)
    out = model.transform(split)
    width = model.width
    train = out.where(F.col("split") == "train")
    n_num = len(model.numeric)
    means = train.select(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(n_num)]
    ).first()
    assert all(abs(v) < 1e-9 for v in means)
    one_hot = out.select(F.aggregate(F.slice("features", n_num + 1, width - n_num), F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert one_hot.agg(F.max("s")).first()[0] <= len(model.categorical)
    # Changing test rows changes no fitted value.
    changed = split.withColumn("Amount", F.when(F.col("split") == "test", F.lit(1e9)).otherwise(F.col("Amount")))
    refit = features.fit_features(changed.where(F.col("split") == "train"), P.feature_drop(P.DEFAULT))
    assert refit.to_json() == model.to_json()


def test_amount_time_features(spark, sf001):
    out = P.amount_time_features(spark, sf001)
    row = out.agg(F.min("hour"), F.max("hour")).first()
    assert 0 <= row[0] and row[1] <= 23
    assert out.count() == P.labelled(spark, sf001).count()


def test_approx_median_rank(spark, sf001):
    approx = {r["column"]: r["median"] for r in P.approx_median_impute_fit(spark, sf001).collect()}
    rows, numeric, _ = P._all_rows_features(spark, sf001)
    for c in ["V1", "Amount", "Time"]:
        vals = sorted(v[0] for v in rows.select(F.col(c).cast("double")).where(F.col(c).isNotNull()).collect())
        n = len(vals)
        assert approx[c] in vals
        lo = sum(1 for v in vals if v < approx[c])
        hi = sum(1 for v in vals if v <= approx[c])
        assert lo - 0.001 * n <= n / 2 <= hi + 0.001 * n
