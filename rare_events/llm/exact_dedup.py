"""Exact document deduplication that splits off heavy hitters.

Most digests occur once or a few times, but one boilerplate text may make up a
third of a corpus.  A Misra-Gries summary finds every digest that could be that
frequent, an exact count verifies them, and the small table of winners is
broadcast: rows with such a digest are settled where they are read and never
travel.  The other digests are grouped by an ordinary shuffle.

Defined results: null text counts as empty; of equal texts the row with the
largest id stays (a null id only if all are null); of rows that repeat both id
and text exactly one stays; an empty table gives an empty result.  Only the id
and text columns are read, so further columns never clash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rare_events.llm.scratch import Scratch

HEAVY_SHARE = 1 / 256

EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = max(doc_id) OVER w AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW w AS (PARTITION BY coalesce(text, ''))
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _groups(rows: DataFrame) -> DataFrame:
    """Per digest: its size and the row that stays."""
    return rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max("doc_id").alias("keep_id"),
        F.coalesce(F.max_by("row", "doc_id"), F.max("row")).alias("keep_row"),
    )


def _frequent(rows: DataFrame, share: float) -> DataFrame:
    """Every digest with more than ``share`` of the rows, and perhaps some others.

    The summary compares binary values by identity, so it gets the digests as text.
    """
    found = rows.select(F.hex("digest").alias("digest")).freqItems(["digest"], share)
    return found.select(F.explode("digest_freqItems").alias("digest")).select(F.unhex("digest").alias("digest"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``heavy_share`` is the share of rows above which a digest is settled without
    a shuffle; at most ``1 / heavy_share`` digests are broadcast.  It changes the
    plan, never the result.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    rows = scratch.keep(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(text_digest(F.col(text_col))).alias("digest"), F.monotonically_increasing_id().alias("row")),
        "digests",
    )
    candidates = rows.join(F.broadcast(_frequent(rows, heavy_share)), "digest", "left_semi")
    winners = scratch.keep(_groups(candidates).where(F.col("group_size") >= heavy_share * rows.count()), "winners")
    settled = rows.join(F.broadcast(winners), "digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    settled_rest = rest.join(_groups(rest), "digest")
    return settled.unionByName(settled_rest).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, all columns kept."""
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    twin = F.row_number().over(Window.partitionBy("_kept_id", "_kept_sha").orderBy(F.lit(1)))
    joined = docs.withColumn("_sha", text_digest(F.col(text_col))).join(
        kept, F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_sha") == F.col("_kept_sha"))
    )
    return joined.withColumn("_twin", twin).where("_twin = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
