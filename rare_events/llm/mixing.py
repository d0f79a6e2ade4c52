"""Mixing sources to target weights by systematic sampling.

A source's target is a share of all words by weight, held to a largest number
of repeats; the excess is shared out again among the others.  Within a source
every document expects ``target / source size`` copies.  These are summed up in
order of size, one random offset per source is added, and a document is taken
once for each whole number that its step crosses.  Neighbours in that order are
of like size, so the taken words stay close to the target.

The order is cut into slices by size band and hash, whose row counts give each
slice its starting rank: no task ever ranks a whole source.

Defined results: null or blank text has size 0 and takes no words; null sources
form one source, the last in order; a source without words has target 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rare_events.functions.hashing import draw, unit_draw
from rare_events.llm.scratch import Scratch

WEIGHTS = (5.0, 2.0, 1.0)
SLICES = 64

SOURCE_SIZES_SQL = r"""
SELECT source, CAST(sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+'))) AS BIGINT) AS source_size
FROM documents GROUP BY source
"""


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Target words per source, from rows ``source, size``.

    Works on one row per source.  A target is ``level * weight`` for one common
    level, or ``most`` times the source's size if that is less.  Sources are
    taken by the level at which they reach their limit, so running sums tell
    which of them do.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = total.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int"))).withColumn("top", F.col("source_size") * float(most))
    before = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) * float(share) - F.coalesce(F.sum("top").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("full", F.col("top") / F.col("weight") <= left / weight_left)
    spare = F.sum("source_size").over(whole) * float(share) - F.sum(F.when(F.col("full"), F.col("top")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    target = F.when(F.col("full"), F.col("top")).otherwise(F.least(F.col("top"), F.col("weight") * F.try_divide(spare, open_weight)))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``."""
    scratch = Scratch(docs.sparkSession, "mixing")
    size = word_count(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"))
    rows = rows.withColumns({
        "band": F.floor(4 * F.log2(F.col("size") + 1)).cast("int"),
        "slice": F.pmod(draw(seed, "slice", F.col("doc_id")), F.lit(SLICES)).cast("int"),
    })
    rows = scratch.keep(rows, "sizes")
    targets = source_targets(rows, weights, share, most)
    ahead = Window.partitionBy("source").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("source", "band", "slice").agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("source").alias("s"), F.col("band").alias("b"), F.col("slice").alias("h"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"))
        .join(targets.withColumnRenamed("source", "t"), F.col("s").eqNullSafe(F.col("t"))).drop("t")
    )
    here = Window.partitionBy("source", "band", "slice").orderBy("size", "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(here)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("band") == F.col("b")) & (F.col("slice") == F.col("h"))
    )
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    offset = F.floor(unit_draw(seed, "offset", F.coalesce(F.col("source"), F.lit(""))) * 2**20) / 2**20
    reached = F.floor(offset + rate * (F.col("start") + F.col("rank")))
    passed = F.floor(offset + rate * (F.col("start") + F.col("rank") - 1))
    copies = reached - passed
    return ranked.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, all columns kept."""
    taken = mix_sources(docs, id_col=id_col, **options).where("copies > 0").select(F.col("doc_id").alias("_id"), F.col("copies").alias("_copies"))
    taken = taken.groupBy("_id").agg(F.max("_copies").alias("_copies"))
    joined = docs.join(taken, F.col(id_col).eqNullSafe(F.col("_id")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*[F.col(f"`{c}`") for c in docs.columns])
