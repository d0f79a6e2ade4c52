"""Connected components of a large graph by alternating star contractions.

Every pass hangs a node's neighbours onto the smallest of them, first the
larger neighbours and then the smaller ones, until nothing moves.  Trees of
edges turn into stars in a number of passes that grows with the logarithm of
the longest path.  Minima are aggregated before they travel, so a node with
very many links costs no task more than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm.scratch import Scratch


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Rows ``node, component`` for all nodes of ``edges`` (columns ``a``, ``b``); a component is named by its smallest node."""
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    now = scratch.keep(edges.select(*pair(F.col("a"), F.col("b"))).where("a <> b").distinct(), "edges")
    state = _state(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        after = scratch.keep(small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct(), "edges")
        after_state = _state(after)
        scratch.drop(now)
        now = after
        if after_state == state:
            break
        state = after_state
    star = now.groupBy("a").agg(F.min("b").alias("component"))
    return star.select(F.col("a").alias("node"), "component").unionByName(star.select(F.col("component").alias("node"), "component").distinct())
