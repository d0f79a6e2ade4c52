"""Document fingerprints by consistent weighted sampling.

A text is a bag of word pairs, each weighted by how often it occurs.  For every
position of the fingerprint a pair draws, from gamma and uniform variables that
depend on the pair alone, a value that shrinks as its weight grows; the smallest
one is kept.  Two texts agree at a position with a probability equal to their
generalised Jaccard similarity (sum of smaller weights over sum of larger ones).

The variables come from the 64-bit hash of the word pair, so different pairs stay
apart however long a text is.  Each position keeps 8 bits of its sample; chance
agreements (1 in 256) are taken out of the similarity.

Defined results: null counts as empty; an empty text has an all-zero fingerprint,
which is like itself (1) and unlike any other (0); a text of one word is one
feature.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rare_events.llm import words
from rare_events.workers import ship_package

POSITIONS, PAIRS_AT_ONCE = 128, 1024
#: Odd factors that turn the hash of a word pair into three uniform draws per position.
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**64 - 1, (3, POSITIONS), np.uint64, endpoint=True) | np.uint64(1)


def _unit(draws: np.ndarray) -> np.ndarray:
    """64-bit draws as numbers strictly between 0 and 1."""
    return ((draws >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def _weighted_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number (ascending) and count of each text's distinct word pairs."""
    data, offsets = words.utf8(column)
    starts, ends, ranges = words.word_spans(data, offsets)
    values, owners = words.runs(words.span_hashes(data, starts, ends), ranges, 2)
    order = np.argsort(owners, kind="stable")
    values, owners = values[order], owners[order]
    bounds = np.searchsorted(owners, np.arange(len(offsets)))
    for start, end in zip(bounds, bounds[1:]):
        values[start:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(new)
    return values[first], owners[first], np.diff(first, append=len(values))


def fingerprints(column: pa.Array) -> np.ndarray:
    """One row of ``POSITIONS`` bytes per text.

    With exponential variables a, b and x, the gamma variables of a pair are
    a + b and r = x + log((a + b) / a), and its uniform one is x / r.  At weight w
    the pair's value is then a * exp(-r * t) with t = floor((log(w) + x) / r): just
    ``a`` at weight 1, and never below a * exp(-x) / w.
    """
    pairs, owners, weights = _weighted_pairs(column)
    least = np.full((len(column), POSITIONS), 2**64 - 1, np.uint64)
    for at in range(0, len(pairs), PAIRS_AT_ONCE):
        owner = owners[at : at + PAIRS_AT_ONCE]
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        lowest = np.minimum.reduceat(pairs[at : at + PAIRS_AT_ONCE, None] * _FACTORS[0], starts, axis=0)
        least[owner[starts]] = np.minimum(least[owner[starts]], lowest)
    low = -np.log1p(-_unit(least))
    repeated = np.flatnonzero(weights > 1)
    for at in range(0, len(repeated), PAIRS_AT_ONCE):
        part = repeated[at : at + PAIRS_AT_ONCE]
        pair, owner, weight = pairs[part], owners[part], weights[part].astype(np.float64)
        bound = ((pair[:, None] * _FACTORS[0]) >> np.uint64(32)) * ((pair[:, None] * _FACTORS[2]) >> np.uint64(32))
        row, place = np.nonzero(bound <= low[owner] * (weight * 2.0**64)[:, None])
        u, v, w = (_unit(pair[row] * factor[place]) for factor in _FACTORS)
        a, b, x = -np.log1p(-u), -np.log(v), -np.log(w)
        r = x + np.log((a + b) / a)
        steps = np.floor((np.log(weight[row]) + x) / r)
        np.minimum.at(low, (owner[row], place), a * np.exp(-r * steps))
    marks = (words.mix(low.astype(np.float32).view(np.uint32).astype(np.uint64) + np.uint64(1)) >> np.uint64(56)).astype(np.uint8)
    marks[np.bincount(owners, minlength=len(column)) == 0] = 0
    return marks


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated similarity of fingerprints, row by row (0 to 1)."""
    agree = (left == right).mean(axis=1)
    blank = ~left.any(axis=1) | ~right.any(axis=1)
    return np.where(blank, (left == right).all(axis=1).astype(float), np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1))


def with_neighbours(docs: DataFrame, buckets: int) -> DataFrame:
    """Deal documents out by ranges of ids, each range followed by the first document of the next one.

    Only the ids' range limits and each range's smallest id reach the driver: one
    value per range.  ``extra`` marks the added documents; the last range gets the
    first document of all.
    """
    limits = sorted(set(docs.approxQuantile("doc_id", [i / buckets for i in range(1, buckets)], 0.1 / buckets))) if buckets > 1 else []
    bounds = F.array(*[F.lit(int(x)) for x in limits]).cast("array<long>")
    place = F.size(F.filter(bounds, lambda limit: limit <= F.col("doc_id")))
    placed = docs.withColumn("bucket", place)
    firsts = sorted(tuple(r) for r in placed.groupBy("bucket").agg(F.min("doc_id")).collect())
    before = {doc: firsts[i - 1][0] for i, (_, doc) in enumerate(firsts)}
    homes = F.array(F.struct(F.col("bucket"), F.lit(False).alias("extra")))
    if before:
        pairs = F.create_map(*[F.lit(x) for doc, bucket in before.items() for x in (int(doc), int(bucket))])
        also = F.array(F.struct(F.try_element_at(pairs, F.col("doc_id")).alias("bucket"), F.lit(True).alias("extra")))
        homes = F.when(F.col("doc_id").isin([int(d) for d in before]), F.concat(homes, also)).otherwise(homes)
    dealt = placed.withColumn("home", F.explode(homes)).select("doc_id", "text", F.col("home.bucket").alias("bucket"), F.col("home.extra").alias("extra"))
    return dealt.repartitionById(len(limits) + 1, F.col("bucket").cast("int")).sortWithinPartitions("extra", "doc_id")


def _compare(batches):
    held = None
    for part in words.slices(batches, "text", 1 << 20, 500):
        part = part.select(["doc_id", "text", "extra"])
        if held is not None:
            part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
        held = part.slice(part.num_rows - 1)
        count = part.num_rows - 1
        if not count:
            continue
        texts = pc.fill_null(part.column("text"), "").to_pylist()
        edited = []
        for text, following in zip(texts, texts[1:]):
            moved = len(text) // 4
            edited.append(text[: len(text) - moved] + following[:moved])
        own, other = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
        yield pa.RecordBatch.from_arrays([
            part.column("doc_id").slice(0, count), pa.array([len(t) for t in texts[:count]], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([row.tobytes().hex() for row in own[:count]]), pa.array([row.tobytes().hex() for row in other]),
            pa.array(likeness(own[:count], other)), pa.array(likeness(own[:count], own[1:])),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that copy and with the next document.

    The edit replaces the last quarter of a text's characters by the first ones of
    the document with the next larger id (after the last: of the first).  Rows with
    a null id have no place in that order and are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(F.col("doc_id").isNotNull())
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_neighbours(rows, buckets).mapInArrow(_compare, schema)
