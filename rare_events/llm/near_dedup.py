"""Near-duplicate documents by MinHash with tensored bands.

A document is the set of its distinct five-word shingles.  Two documents are
linked when their sets' Jaccard similarity reaches the threshold.  Candidates
share a key of a hash table.  Instead of fresh hashes for every table, a small
number of collections of minhashes is computed, and every pair of collections
makes a table: 24 collections of 3 give 276 tables of 6 hashes from 72 minhashes
instead of 1656.  A pair at a similarity of exactly 0.75 meets in some table with
probability 0.99996, a closer one more surely.

The work is kept in proportion to the corpus:

- documents with equal sets are one node from the start;
- a collection value that no other document has makes no table keys;
- in each table bucket the members are first compared with one centre, the
  document that meets others most often, so a large group of copies costs as
  many comparisons as it has members;
- members that are still apart then meet each other inside the join, which drops
  a pair whose parity bitmaps prove it too different (see ``parities``);
- every link is confirmed on the full shingle sets.

Defined results: a text with fewer than five words is one shingle; without words
or with null text the set is empty and links with nothing; rows with a null id
are nodes of no component (``component_id`` null, kept).  Rows that repeat an id
share its component.  Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.llm.components import connected_components
from rare_events.llm.scratch import Scratch
from rare_events.workers import ship_package

COLLECTIONS, HASHES = 24, 3
PARITY_WORDS = 16
_SEEDS = np.random.default_rng(20240229).integers(0, 2**64, (COLLECTIONS * HASHES, 2), np.uint64)

def signatures(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Collection values of each document: one 64-bit name of its minhashes per collection."""
    names = np.zeros((len(ranges) - 1, COLLECTIONS), np.uint64)
    filled = ranges[1:] > ranges[:-1]
    at = ranges[:-1][filled]
    for k, (flip, factor) in enumerate(_SEEDS) if filled.any() else ():
        low = np.minimum.reduceat((shingles ^ flip) * (factor | np.uint64(1)), at)
        column = k // HASHES
        names[filled, column] = words.mix(names[filled, column] * np.uint64(31) + low + np.uint64(k))
    return names

def parities(shingles: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """1024 bits per document: whether an odd number of its shingles fall in each of 1024 cells.

    Two bitmaps differ only in cells that hold a shingle of one set and not of the
    other, so the number of differing bits never exceeds the size of the sets'
    symmetric difference.  That gives a sure upper limit on their similarity.
    """
    cells = 64 * PARITY_WORDS
    owner = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    counts = np.bincount(owner * cells + (shingles % np.uint64(cells)).astype(np.int64), minlength=(len(ranges) - 1) * cells)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _lists(values: np.ndarray, width: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) // width + 1, dtype=np.int32) * width), pa.array(values))


def _sketch(size: int):
    def run(batches):
        for part in words.slices(batches, "text", most_rows=1000):
            shingles, ranges = words.distinct_runs(part.column("text"), size)
            marks = words.mix(shingles + np.uint64(1))
            names = signatures(shingles, ranges)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"),
                pa.array(np.diff(ranges).astype(np.int64)),
                pa.array(words.segment_sums(marks, ranges).view(np.int64)),
                pa.array(words.segment_sums(words.mix(marks), ranges).view(np.int64)),
                _lists(names.view(np.int64).ravel(), COLLECTIONS),
                _lists(parities(shingles, ranges), PARITY_WORDS),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands", "parity"])
    return run

def _confirm(size: int, percent: int):
    def run(batches):
        for batch in batches:
            for part in words.slices(iter([batch]), "text_a", 1 << 20, 500):
                left, at = words.distinct_runs(part.column("text_a"), size)
                right, to = words.distinct_runs(part.column("text_b"), size)
                name = lambda x, r: x | (np.repeat(np.arange(len(r) - 1), np.diff(r)).astype(np.uint64) << np.uint64(54))
                both = np.concatenate([name(left, at), name(right, to)])
                both.sort()
                shared = both[1:][both[1:] == both[:-1]] >> np.uint64(54)
                common = np.bincount(shared.astype(np.int64), minlength=part.num_rows)
                union = np.diff(at) + np.diff(to) - common
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(100 * common >= percent * union)], ["a", "b", "linked"])
    return run

def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the candidate pairs ``a, b`` whose full sets are similar enough."""
    side = lambda c: texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(_confirm(size, percent), "a long, b long, linked boolean").where("linked").select("a", "b")

def near_copies(docs: DataFrame, words_per_shingle: int = 5, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id that can be reached over links of at
    least ``percent`` per cent similarity.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "near-dedup")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketch = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, parity array<long>"
    sets = scratch.keep(source.mapInArrow(_sketch(words_per_shingle), sketch), "sets")

    same = ["n_shingles", "set_a", "set_b"]
    nodes = scratch.keep(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("node")), "nodes")
    own = sets.join(nodes.select(F.col("node").alias("doc_id"), *same), ["doc_id", *same]).withColumnRenamed("doc_id", "node")
    cells = own.select("node", "n_shingles", F.posexplode("bands").alias("c", "v")).select("node", "n_shingles", F.xxhash64("c", "v").alias("cell")).distinct()
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = cells.join(shared, "cell").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list("cell")).alias("cells"), F.sum("n").alias("meets"))
    tables = F.expr("flatten(transform(cells, (x, i) -> transform(slice(cells, i + 2, size(cells)), y -> xxhash64(x, y))))")
    keys = met.where(F.size("cells") > 1).select("node", "n_shingles", "meets", F.explode(tables).alias("key"))
    centres = keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.max_by("node", "meets").alias("centre"), F.max_by("n_shingles", "meets").alias("m_shingles")
    ).where("n > 1")
    members = scratch.keep(keys.join(centres, "key").select("key", "node", "n_shingles", "centre", "m_shingles"), "members")

    texts = scratch.keep(source.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "texts")
    alike = (100 * F.least("n_shingles", "m_shingles") >= percent * F.greatest("n_shingles", "m_shingles"))
    stars = members.where(F.col("node") != F.col("centre")).where(alike)
    stars = stars.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).distinct()
    tried = scratch.keep(stars, "tried")
    links = scratch.keep(_linked(tried, texts, words_per_shingle, percent), "links")
    groups = scratch.keep(connected_components(links, scratch), "groups")

    grouped = members.join(groups, "node", "left").select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    apart = grouped.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("key")
    parity = own.dropDuplicates(["node"]).select("node", "parity")
    left = scratch.keep(grouped.join(apart, "key").join(parity, "node"), "open")
    right = left.select("key", F.col("n_shingles").alias("m_shingles"), *[F.col(c).alias(f"m_{c}") for c in ("node", "component", "parity")])
    differing = sum((F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("m_parity")[i])) for i in range(PARITY_WORDS)), F.lit(0))
    near_enough = (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles") + F.col("m_shingles"))
    cross = left.join(right, (left["key"] == right["key"]) & (F.col("node") > F.col("m_node")) & (F.col("component") != F.col("m_component")) & alike & near_enough)
    cross = cross.select(F.col("node").alias("a"), F.col("m_node").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    more = scratch.keep(_linked(scratch.keep(cross, "cross"), texts, words_per_shingle, percent), "links")
    joined = more.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    final = scratch.keep(connected_components(joined, scratch), "groups")

    named = nodes.join(final, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sets.join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )

def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with one of each group of near copies, all columns kept."""
    gone = near_copies(docs, id_col=id_col, text_col=text_col, **options).where("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col(id_col) == F.col("_gone"), "left_anti")
