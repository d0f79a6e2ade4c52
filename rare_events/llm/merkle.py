"""A Merkle manifest of a dataset: one digest for the whole, and a proof for every document.

Each group of documents has a tree of its own, and the trees' roots, in order of
the groups' names, form one more tree.  A node is the SHA-256 of the concatenated
digests (lowercase hex) of up to 16 consecutive nodes below it.

Nothing is sorted to place the leaves.  The ids of a group are kept as a bitmap of
64-bit words, of which only those in use are stored, with a directory of how many
ids lie before each word.  A document's place is that number plus the count of
lower bits in its word.  The directory has levels, each counting at most 32,768
entries of the one below, so sparse and dense ids cost the same and no group is
ever ranked in one task.  Levels of the trees are then built from arrays of 16
slots, keyed by group and place.

Defined results: null fields hash as ``-``; a null id is an id of its own, before
all others, and a null group comes before all others.  Documents of one group that
share an id share a leaf, the smallest of their digests: equal rows all verify,
while a row that differs from the one listed doesn't.  An empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rare_events.llm.scratch import Scratch

FAN_OUT_BITS = 4
DIRECTORY_BITS = 15
ID_WORD_BITS = 60
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All digests that a proof consists of, from the leaf's level up, in one string."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _starts(counts: DataFrame, bits: int) -> DataFrame:
    """For every ``tree, word``: ``start``, the ids in earlier words of its tree, and ``size``, those in all."""
    if bits > ID_WORD_BITS:
        tree = Window.partitionBy("tree")
        before = F.sum("n").over(tree.orderBy("word").rowsBetween(Window.unboundedPreceding, -1))
        return counts.select("tree", "word", F.coalesce(before, F.lit(0)).alias("start"), F.sum("n").over(tree).alias("size"))
    counts = counts.withColumn("upper", F.shiftright("word", DIRECTORY_BITS))
    above = _starts(counts.groupBy("tree", F.col("upper").alias("word")).agg(F.sum("n").alias("n")), bits + DIRECTORY_BITS)
    here = Window.partitionBy("tree", "upper").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(here), F.lit(0)))
    return counts.join(above.withColumnRenamed("word", "upper"), ["tree", "upper"]).select(
        "tree", "word", (F.col("start") + F.col("before")).alias("start"), "size")


def _placed(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """``rows`` (``tree, id`` and more) with ``place``, the rank of the id in its tree from 0, and the tree's ``size``."""
    word = F.coalesce(F.shiftright("id", 6), F.lit(-(2**ID_WORD_BITS)))
    rows = rows.withColumns({"word": word, "bit": F.coalesce(F.col("id").bitwiseAND(63), F.lit(0)).cast("int")})
    bitmaps = scratch.keep(rows.groupBy("tree", "word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("ids")), "bitmaps")
    starts = _starts(bitmaps.select("tree", "word", F.bit_count("ids").cast("long").alias("n")), DIRECTORY_BITS)
    directory = bitmaps.join(starts, ["tree", "word"])
    lower = F.expr("bit_count(ids & ~shiftleft(-1L, bit))")
    return rows.join(directory, ["tree", "word"]).withColumn("place", F.col("start") + lower).drop("word", "bit", "ids", "start")


def _grown(leaves: DataFrame, scratch: Scratch) -> tuple[list[DataFrame], DataFrame]:
    """All levels of the trees over ``tree, place, digest, size``, lowest first, and every tree's ``tree, digest``.

    A level has a row for each run of nodes: ``tree``, the ``place`` of the node
    above, and the ``digests`` of the run.
    """
    nodes, levels = leaves, []
    roots = nodes.where("size = 1").select("tree", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        slots = F.array_sort(F.collect_list(F.struct("place", "digest")))
        runs = nodes.where("size > 1").groupBy("tree", F.shiftright("place", FAN_OUT_BITS).alias("up")).agg(slots.alias("slots"), F.max("size").alias("size"))
        runs = scratch.keep(runs.select("tree", F.col("up").alias("place"), F.col("slots.digest").alias("digests"), "size"), "level")
        levels.append(runs.drop("size"))
        above = F.shiftright(F.col("size") + (2**FAN_OUT_BITS - 1), FAN_OUT_BITS)
        nodes = runs.select("tree", "place", F.sha2(F.array_join("digests", ""), 256).alias("digest"), above.alias("size"))
        roots = roots.unionByName(nodes.where("size = 1").select("tree", "digest"))
        most = -(-most // 2**FAN_OUT_BITS)
    return levels, roots


def _with_paths(nodes: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``nodes`` (``tree, place`` and more) of the lowest level with the ``path`` from each to its tree's root."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    if not levels:
        return nodes.withColumn("path", none)
    above = _with_paths(levels[0], levels[1:]).select("tree", F.col("place").alias("up"), F.col("digests").alias("run"), F.col("path").alias("rest"))
    slot = F.col("place").bitwiseAND(2**FAN_OUT_BITS - 1).cast("int")
    step = F.struct(F.array_join(F.slice("run", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("run", slot + 2, F.lit(2**FAN_OUT_BITS)), "").alias("after"))
    joined = nodes.withColumn("up", F.shiftright("place", FAN_OUT_BITS)).join(above, ["tree", "up"], "left")
    return joined.withColumn("path", F.when(F.col("run").isNull(), none).otherwise(F.concat(F.array(step), "rest"))).drop("up", "run", "rest")


def prove(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", id_col: str = "doc_id", also: Sequence[Column] = ()) -> DataFrame:
    """One row per document: its id and group, ``leaf``, ``subroot`` (of its group), ``root`` and ``path``.

    ``path`` lists the digests before and after the document's own at every level,
    so ``fold(leaf, path)`` gives the root.  Further columns of ``docs`` can be
    carried along by ``also``.
    """
    scratch = Scratch(docs.sparkSession, "merkle")
    name = F.col(group).cast("string")
    leaves = scratch.keep(docs.select(
        F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"), F.col(id_col).cast("long").alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("leaf"), F.struct(F.col(group).alias("_group"), *also).alias("also")), "leaves")
    placed = scratch.keep(_placed(leaves, scratch), "placed")
    levels, subroots = _grown(placed.groupBy("tree", "place").agg(F.min("leaf").alias("digest"), F.max("size").alias("size")), scratch)

    ordered = subroots.repartitionByRange("tree").sortWithinPartitions("tree").withColumn("id", F.monotonically_increasing_id())
    groups = scratch.keep(ordered.select(F.lit("").alias("tree"), "id", F.col("tree").alias("member"), "digest"), "groups")
    groups = scratch.keep(_placed(groups, scratch), "groups")
    upper, root = _grown(groups.select("tree", "place", "digest", "size"), scratch)
    groups = _with_paths(groups, upper).join(root.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("member").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper_path"))

    return _with_paths(placed, levels).join(groups, "tree").select(
        F.col("id").alias(id_col), F.col("also._group").alias(group), "leaf", "subroot", "root", F.concat("path", "upper_path").alias("path"),
        *[F.col("also").getField(i).alias(i) for i in leaves.schema["also"].dataType.names[1:]])


def audit(docs: DataFrame, received_leaf: Column, **layout) -> DataFrame:
    """Check the rows that someone received against the manifest of ``docs``, one row per document.

    ``received_leaf`` is the digest of the received row, null where it equals the
    original.  A row is ``verified`` if the root that follows from it, ``folded_root``,
    is the dataset's; ``proof_sha256`` is a digest of the siblings used.
    """
    proved = prove(docs, also=[received_leaf.alias("received_leaf")], **layout)
    folded = fold(F.coalesce("received_leaf", "leaf"), F.col("path"))
    checked = proved.withColumns({"proof_sha256": F.sha2(siblings(F.col("path")), 256), "folded_root": folded})
    return checked.drop("path", "received_leaf").withColumn("verified", F.col("folded_root") == F.col("root"))
