"""Removal of repeated runs of lines across a corpus.

All suffixes of all line sequences are ordered into groups by prefix doubling:
suffixes that agree on one line are named by their first occurrence, and names of
``h`` lines are joined in pairs to names of ``2h`` lines.  A suffix whose prefix
occurs once drops out, so each round carries only what is still repeated.

A run counts once it has ``min_words`` words.  Positions that share such a prefix
form an interval of the suffix array; its first occurrence stays and the others
go.  A prefix of any length is named by two overlapping prefixes of a power of
two.  It is enough to test, from every line, the shortest stretch with enough
words forwards and backwards: together they cover every maximal repeated run.

Defined results: null and empty texts have no lines; blank lines are skipped in
comparisons and always stay; lines are compared byte by byte; the first occurrence
is the one with the smallest id, then the smallest line number; rows with a null
id stay as they are.  Rows that share an id are documents of their own if their texts
differ, placed among the others by a hash; equal ones count as one document and all
get its result.

A line that many documents share would send them all to one task.  Groups with more
than a thousandth of all positions are at most a thousand, so their names are
broadcast and their positions dealt to many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.llm.scratch import Scratch
from rare_events.workers import ship_package


MOST_FREQUENT, PARTS = 1000, 64


def numbered(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``_doc``, which tells documents apart: the id, or a hash of id and text where an id has several texts."""
    number, text = F.col(id_col).cast("long"), F.xxhash64(text_col)
    texts = docs.where(F.col(id_col).isNotNull()).select(number.alias("_id"), text.alias("_text")).groupBy("_id")
    several = texts.agg(F.min("_text").alias("a"), F.max("_text").alias("b")).where("a <> b").select("_id", F.lit(True).alias("_several"))
    if several.isEmpty():
        return docs.withColumn("_doc", number)
    marked = docs.withColumn("_id", number).join(several, "_id", "left")
    return marked.withColumn("_doc", F.when(F.col("_several"), F.xxhash64("_id", text)).otherwise(F.col("_id"))).drop("_id", "_several")


def _lines(min_words: int):
    def run(batches):
        for part in words.slices(batches, "text"):
            data, offsets = words.utf8(part.column("text"))
            starts, ends, _ = words.word_spans(np.where(data == 10, 32, 120).astype(np.uint8), offsets)
            word_starts = words.word_spans(data, offsets)[0]
            count = np.searchsorted(word_starts, ends) - np.searchsorted(word_starts, starts)
            starts, ends, count = starts[count > 0], ends[count > 0], count[count > 0]
            ranges = np.searchsorted(starts, offsets)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(ranges))
            breaks = np.concatenate([[0], np.cumsum(data == 10)])
            total, here = np.concatenate([[0], np.cumsum(count)]), np.arange(len(starts))
            stop = np.searchsorted(total, total[:-1] + min_words)
            ahead = np.where(stop <= ranges[doc + 1], stop - here, 0)
            begin = np.searchsorted(total, total[1:] - min_words, "right") - 1
            behind = np.where(begin >= ranges[doc], here + 1 - begin, 0)
            names = words.span_hashes(data, starts, ends)
            again = words.span_hashes(data[::-1], len(data) - ends, len(data) - starts)
            yield pa.RecordBatch.from_arrays([
                part.column("doc").take(pa.array(doc)), pa.array(here - ranges[doc]), pa.array(breaks[starts] - breaks[offsets[doc]]),
                pa.array(names.view(np.int64)), pa.array(again.view(np.int64)), pa.array(ahead.astype(np.int64)), pa.array(behind.astype(np.int64)),
            ], ["doc", "i", "line", "a", "b", "ahead", "behind"])
    return run


def _named(rows: DataFrame, keys: list[str], often: int) -> DataFrame:
    """Positions whose keys occur more than once, with the first such position."""
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("doc", "i")).alias("first")).where("times > 1")
    frequent = groups.where(F.col("times") > often).select(*keys, F.lit(True).alias("frequent"))
    part = F.when(F.col("frequent"), F.pmod(F.hash("doc", "i"), F.lit(PARTS))).otherwise(0)
    rows = rows.join(F.broadcast(frequent), keys, "left").withColumn("part", part).drop("frequent")
    parts = F.when(F.col("times") > often, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    return rows.join(groups.select(*keys, "first", F.explode(parts).alias("part")), [*keys, "part"]).drop("part")


def repeated_lines(docs: DataFrame, min_words: int = 50, text_col: str = "text") -> DataFrame:
    """One row per document of :func:`numbered` that loses lines: ``doc, removed`` (line numbers from 0)."""
    ship_package(docs.sparkSession)
    scratch = Scratch(docs.sparkSession, "line-runs")
    source = docs.where(F.col("_doc").isNotNull()).select(F.col("_doc").alias("doc"), F.col(text_col).alias("text"))
    lines = scratch.keep(source.mapInArrow(_lines(min_words), "doc long, i long, line long, a long, b long, ahead long, behind long"), "lines")
    repeated = lines.where("i = 0").groupBy("doc").count().where("count > 1").select("doc")
    if not repeated.isEmpty():
        again = lines.join(repeated, "doc").distinct()
        lines = scratch.keep(lines.join(repeated, "doc", "left_anti").unionByName(again), "lines")
    often = lines.count() // MOST_FREQUENT
    name = (F.col("first.doc").alias("d"), F.col("first.i").alias("p"))
    now = scratch.keep(_named(lines.select("doc", "i", "a", "b"), ["a", "b"], often).select(F.lit(0).alias("level"), "doc", "i", *name), "names")
    levels = now
    for level in range(1, min_words.bit_length()):
        right = now.select("doc", (F.col("i") - 2 ** (level - 1)).alias("i"), F.col("d").alias("e"), F.col("p").alias("q"))
        pairs = now.drop("level").join(right, ["doc", "i"])
        now = scratch.keep(_named(pairs, ["d", "p", "e", "q"], often).select(F.lit(level).alias("level"), "doc", "i", *name), "names")
        levels = levels.unionByName(now)

    stretches = F.explode(F.array(F.struct("i", F.col("ahead").alias("n")), F.struct((F.col("i") - F.col("behind") + 1).alias("i"), F.col("behind").alias("n"))))
    tests = lines.select("doc", stretches.alias("s")).select("doc", "s.i", "s.n").where("n > 0").distinct()
    tests = tests.withColumn("level", F.floor(F.log2("n") + 1e-9).cast("int"))
    tests = tests.join(levels, ["level", "doc", "i"]).withColumn("j", F.col("i") + F.col("n") - F.expr("shiftleft(1L, level)"))
    tail = levels.select("level", "doc", F.col("i").alias("j"), F.col("d").alias("e"), F.col("p").alias("q"))
    same = _named(tests.join(tail, ["level", "doc", "j"]), ["n", "d", "p", "e", "q"], often)
    later = same.where((F.col("first.doc") != F.col("doc")) | (F.col("first.i") != F.col("i")))
    gone = later.select("doc", F.explode(F.sequence(F.col("i"), F.col("i") + F.col("n") - 1)).alias("i")).distinct()
    return gone.join(lines.select("doc", "i", "line"), ["doc", "i"]).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """One row per document: ``doc_id, text`` without later copies of repeated runs, and ``removed``."""
    docs = numbered(docs.select("doc_id", "text"))
    joined = docs.join(repeated_lines(docs, min_words).withColumnRenamed("doc", "_doc"), "_doc", "left")
    joined = joined.withColumn("_lines", F.when(F.col("removed").isNotNull(), F.split("text", "\n")))
    numbers = F.array_except(F.sequence(F.lit(0).cast("long"), F.size("_lines").cast("long") - 1), "removed")
    left = F.array_join(F.transform(numbers, lambda i: F.col("_lines")[i.cast("int")]), "\n")
    none = F.array().cast("array<long>")
    return joined.select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(left).alias("text"), F.coalesce("removed", none).alias("removed"))
