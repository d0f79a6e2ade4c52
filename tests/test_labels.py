"""Label coercion and target checks fail loudly."""

from __future__ import annotations

import pytest

from rare_events.functions.labels import with_label
from rare_events.sources.tables import load_transactions


def test_unmapped_label_fails_a_count(spark):
    df = spark.createDataFrame([("yes",), ("perhaps",)], "Class string")
    with pytest.raises(Exception, match="perhaps"):
        with_label(df).count()
    assert with_label(spark.createDataFrame([(" Yes",), ("legit",)], "Class string")).count() == 2


def test_missing_target_is_named(spark, out_dir):
    spark.createDataFrame([(1,)], "txn_id long").write.parquet(f"{out_dir}/card_transactions.parquet")
    with pytest.raises(KeyError, match="Class"):
        load_transactions(spark, out_dir)
