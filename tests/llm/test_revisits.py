"""Revisit resolution over a few made-up captures."""

from __future__ import annotations

from datetime import datetime

from rare_events.llm.revisits import resolve_revisits


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda day, hour: datetime(2024, 1, day, hour)
    rows = [
        (1, "http://WWW.a.org/x/", at(1, 1), "response", "d1", {"etag": "1", "date": "old", "server": "s"}),
        (2, "https://a.org/x#top", at(3, 1), "revisit", "d1", {"etag": "1", "date": "new", "server": "t"}),
        (3, "http://a.org/x", at(3, 2), "response", "d2", {"etag": "2"}),
        (4, "http://a.org/x", at(3, 3), "revisit", "d1", {"etag": "1"}),
        (5, "http://a.org/X", at(3, 3), "revisit", "d1", {}),
        (6, "http://a.org/x", at(4, 3), "revisit", "d2", None),
        (7, None, None, "revisit", None, None),
    ]
    schema = "record_id long, url string, captured timestamp, kind string, digest string, headers map<string,string>"
    got = {r.record_id: r for r in resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert {k: (r.outcome, r.response_id) for k, r in got.items()} == {
        2: ("resolved", 1), 4: ("changed", None), 5: ("missing", None), 6: ("resolved", 3), 7: ("missing", None)}
    assert got[2].headers == {"etag": "1", "date": "new", "server": "s"}
    assert resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_odd_records(spark):
    # Made-up captures: ties in time, repeated rows, a changed page, and records without URL or time.
    rows = [
        (1, "http://a.org/", "2024-01-01 10:00:00", "response", "x"), (2, "http://a.org", "2024-01-01 10:00:00", "response", "y"),
        (3, "http://A.org/", "2024-01-03 09:00:00", "revisit", "y"), (3, "http://A.org/", "2024-01-03 09:00:00", "revisit", "y"),
        (4, "http://a.org/", "2024-01-03 09:00:00", "revisit", "x"), (5, None, "2024-01-03 09:00:00", "revisit", "x"),
        (6, "http://a.org/", None, "revisit", "x"), (7, "http://a.org/", "2023-12-31 10:00:00", "revisit", "x"), (8, "http://a.org/", "2024-01-04 10:00:00", None, "x"),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, captured string, kind string, digest string")
    records = records.selectExpr("*", "cast(null as map<string,string>) AS headers", "1 AS site", "'x' AS day").withColumn("captured", records.captured.cast("timestamp"))
    got = sorted((r.record_id, r.outcome, r.response_id) for r in resolve_revisits(records).collect())
    assert got == [(3, "resolved", 2), (3, "resolved", 2), (4, "changed", None), (5, "missing", None), (6, "missing", None), (7, "missing", None)]
    assert resolve_revisits(records.limit(0)).count() == 0
