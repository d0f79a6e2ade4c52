"""Card history against a plain self-join in DuckDB, odd rows included."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from rare_events.plans.card_history import CARD_HISTORY_FEATURES_SQL, card_history_features


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_history_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(card_history_features(spark, data_dir), duck(data_dir), CARD_HISTORY_FEATURES_SQL)


def test_moments_across_days(spark, out_dir):
    # Made-up payments around midnight, with ties, refunds that cancel out, and a missing time.
    rows = [(1, 7, 1, 86399.0, 5.0), (2, 7, 2, 86400.0, -5.0), (3, 7, 1, 86400.0, None), (4, 7, 2, 172799.0, 8.0), (5, 7, 3, 172800.0, 1.0), (6, 7, 9, None, 1.0)]
    table = spark.createDataFrame(rows, "txn_id long, card_id long, merchant_id long, Time double, Amount double").selectExpr("*", "'0' AS Class")
    table.write.parquet(f"{out_dir}/card_transactions.parquet")
    got = {r["txn_id"]: tuple(r)[3:] for r in card_history_features(spark, out_dir).collect()}
    assert got[1] == (0, 0, None, None, None, True)
    assert got[2] == (1, 1, 1.0, 5.0, -1.0, True) and got[3] == (1, 1, 1.0, 5.0, None, False)
    assert got[4] == (3, 3, 86399.0, 0.0, 8.0, False)
    assert got[5] == (4, 3, 1.0, 8.0 / 3, 3.0 / 8, True)
    assert got[6] == (None,) * 6
