"""Daily feature drift against a plain comparison of every day in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from rare_events.plans.drift import FEATURE_DRIFT_BY_DAY_SQL, feature_drift_by_day


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_drift_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(feature_drift_by_day(spark, data_dir), duck(data_dir), FEATURE_DRIFT_BY_DAY_SQL)


def test_values_are_shuffled_before_they_are_copied_for_each_level(spark, sf0001, capsys):
    feature_drift_by_day(spark, sf0001).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert exchanges and not any("level#" in line and "range#" in line.split("hashpartitioning(")[1].split(")")[0] for line in exchanges)


def test_many_days_with_gaps(spark, sf0001, out_dir):
    rows = spark.read.parquet(f"{sf0001}/card_transactions.parquet")
    # Made-up times for the test: 23 days with gaps between them, and days on which a feature is missing.
    times = F.when(F.col("Time").isNotNull(), (F.col("txn_id") % 23) * 3 * 86400.0 + 86400.0)
    missing = F.when(F.col("txn_id") % 23 > 1, F.col("V2"))
    rows.withColumns({"Time": times, "V2": missing}).write.parquet(f"{out_dir}/card_transactions.parquet")
    expected = duck(sf0001)
    expected.execute(f"CREATE OR REPLACE VIEW card_transactions AS SELECT * FROM read_parquet('{out_dir}/card_transactions.parquet/*.parquet')")
    assert_same_rows(feature_drift_by_day(spark, out_dir), expected, FEATURE_DRIFT_BY_DAY_SQL)
