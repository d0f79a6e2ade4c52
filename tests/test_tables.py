"""Reading transactions: CSV import, other columns, and a missing target."""

from __future__ import annotations

import pytest

from conftest import rows_of_spark
from rare_events.plans import preparation as P
from rare_events.sources.tables import import_csv, load_transactions, read_csv, read_table, table_version


def test_csv_gives_the_rows_of_parquet(spark, sf0001, out_dir):
    table = load_transactions(spark, sf0001)
    exact = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    table.write.options(**exact).csv(f"{out_dir}/export")
    import_csv(spark, f"{out_dir}/export", f"{out_dir}/data")
    assert load_transactions(spark, f"{out_dir}/data").schema == table.schema
    assert rows_of_spark(load_transactions(spark, f"{out_dir}/data")) == rows_of_spark(table)


def test_csv_types_follow_the_values(spark, out_dir):
    with open(f"{out_dir}/small.csv", "w") as f:
        f.write("Class,count,ratio,seen,note.text,none\n1,3,0.5,TRUE,a,NA\n0,NA,2,false,7,\n")
    import_csv(spark, f"{out_dir}/small.csv", f"{out_dir}/data")
    table = read_table(spark, f"{out_dir}/data", "card_transactions")
    assert "note_text" in table.columns
    assert [t for _, t in table.dtypes] == ["bigint", "bigint", "double", "boolean", "string", "string"]
    assert [tuple(r) for r in table.orderBy("Class").collect()] == [
        (0, None, 2.0, False, "7", None), (1, 3, 0.5, True, "a", None)
    ]


def test_quoted_text_is_kept_and_types_follow_the_values(spark, out_dir):
    # Made-up cells: line breaks, quotes, markers, and text that only looks like numbers.
    with open(f"{out_dir}/odd.csv", "w", newline="") as f:
        f.write('returned,note,code,amount,day,big\n')
        f.write('yes,"one\ntwo, ""three"" \\",1d,1.0,2020-01-01,1\n no,"NA", x ,7e-1,2020-01-02,99999999999999999999\n')
    table = read_csv(spark, f"{out_dir}/odd.csv", "returned")
    assert [t for _, t in table.dtypes] == ["string", "string", "string", "double", "string", "double"]
    assert [tuple(r) for r in table.orderBy(table.returned.desc()).collect()] == [
        ("yes", 'one\ntwo, "three" \\', "1d", 1.0, "2020-01-01", 1.0), (" no", None, " x ", 0.7, "2020-01-02", 1e20),
    ]
    with pytest.raises(KeyError, match="Class"):
        read_csv(spark, f"{out_dir}/odd.csv", "Class")


def test_extra_column_is_kept_and_missing_target_named(spark, sf0001, out_dir):
    raw = read_table(spark, sf0001, "card_transactions")
    raw.withColumn("region", raw["channel"]).write.parquet(f"{out_dir}/extra/card_transactions.parquet")
    assert "region" in [r["column"] for r in P.feature_column_roles(spark, f"{out_dir}/extra").collect()]
    raw.drop("Class").write.parquet(f"{out_dir}/bare/card_transactions.parquet")
    with pytest.raises(KeyError, match="Class"):
        P.load_transactions(spark, f"{out_dir}/bare")


def test_unmapped_label_fails_a_count(spark, sf0001, out_dir):
    raw = read_table(spark, sf0001, "card_transactions")
    raw.replace("0", "maybe", ["Class"]).write.parquet(f"{out_dir}/card_transactions.parquet")
    with pytest.raises(Exception, match="maybe"):
        P.coerce_fraud_label(spark, out_dir).count()


def test_version_changes_with_the_table(spark, sf0001, out_dir):
    raw = read_table(spark, sf0001, "card_transactions")
    raw.write.parquet(f"{out_dir}/card_transactions.parquet")
    before = table_version(spark, out_dir, "card_transactions")
    assert before == table_version(spark, out_dir, "card_transactions")
    raw.limit(5).write.mode("append").parquet(f"{out_dir}/card_transactions.parquet")
    assert before != table_version(spark, out_dir, "card_transactions")
