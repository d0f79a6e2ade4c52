"""Web archive revisits resolved to the response they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Each one is joined, as of its time, to the latest earlier full response of the
same canonical URL.  The validators of both must agree; then the stored headers
are updated by those that a not-modified reply may change.

A much-visited URL is cut into days.  Each day is handed the last response of the
days before it, which is found on one row per URL and day, so no task ever sorts
all captures of a URL.

Defined results: a revisit without an earlier response is ``missing``, one whose
validators differ is ``changed``; records with a null URL or time are ``missing``;
of captures at the same time, responses come first, then by record id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a 304 reply carries and may update (RFC 9110, 15.4.5), in lower case.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.`` and default port, path and query as they are; no scheme, fragment or final slash."""
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.\-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"/$", ""))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id, url, captured, outcome, response_id, headers``.

    ``records`` has ``record_id long, url string, captured timestamp, kind string``
    (``response`` or ``revisit``), ``digest string`` and ``headers map<string,string>``
    with lower-case names.
    """
    full = F.when(F.col("kind") == "response", F.struct(F.col("record_id").alias("id"), "digest", F.coalesce("headers", F.create_map()).cast("map<string,string>").alias("headers")))
    rows = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "url", "captured", "kind", "digest", F.coalesce("headers", F.create_map()).cast("map<string,string>").alias("headers"),
        canonical_url(F.col("url")).alias("site"), F.to_date("captured").alias("day"), full.alias("full"),
    )
    place = F.struct("captured", "record_id")
    days = rows.where("site is not null and day is not null").groupBy("site", "day").agg(F.max_by("full", F.when(F.col("full").isNotNull(), place)).alias("latest"))
    earlier = Window.partitionBy("site").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("site", "day", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    # Records without a URL or time refer to nothing; they are spread so that they don't meet in one task.
    spread = F.when(F.col("site").isNull() | F.col("day").isNull(), F.pmod(F.xxhash64("record_id"), F.lit(1024)))
    so_far = Window.partitionBy("site", "day", spread).orderBy("captured", "kind", "record_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("site").isNotNull() & F.col("day").isNotNull(), F.last("full", ignorenulls=True).over(so_far))
    found = rows.withColumn("today", known).where("kind = 'revisit'").join(carried, ["site", "day"], "left").withColumn("of", F.coalesce("today", "carried"))

    def agree(name: str) -> Column:
        return F.try_element_at("headers", F.lit(name)) == F.try_element_at("of.headers", F.lit(name))

    same = F.coalesce(agree("etag"), agree("last-modified"), F.col("digest") == F.col("of.digest"), F.lit(False))
    outcome = F.when(F.col("of").isNull(), "missing").when(same, "resolved").otherwise("changed")
    allowed = F.map_filter("headers", lambda k, _: k.isin(*UPDATABLE))
    kept = F.map_filter("of.headers", lambda k, _: ~F.map_contains_key("headers", k) | ~k.isin(*UPDATABLE))
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured", "outcome", F.when(resolved, F.col("of.id")).alias("response_id"), F.when(resolved, F.map_concat(kept, allowed)).alias("headers")
    )
