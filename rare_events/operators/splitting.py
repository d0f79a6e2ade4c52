"""Seeded stratified splits, folds and capped samples with exact sizes.

Every row gets a draw ``h`` = hash(seed, purpose, content key), so the same
seed and input give the same rows for any partitioning or row order.
"Lowest ``q`` draws of a class" is found without a window over the whole
class (a window partitioned by a two-valued label would run in two tasks):

1. rows fall into ``2**b`` order-preserving buckets of ``h``, with ``b``
   chosen so a bucket holds about a million rows;
2. one grouped count per (class, bucket) - a table of at most
   classes x 2**b rows - tells which bucket holds each class's cut;
3. rows below / above that bucket are decided by comparison, and only the
   one boundary bucket per class is ranked with a window.

Folds need every rank, so they run the window per (class, bucket) and add
the bucket's offset from the same small count table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rare_events.functions.hashing import draw, hash_bucket

ROWS_PER_BUCKET = 1_000_000
MAX_BUCKET_BITS = 16


def bucket_bits(n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    if n <= rows_per_bucket:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n / rows_per_bucket)))


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def test_quotas(counts: dict[int, int], test_size: float) -> dict[int, int]:
    """Per-class test rows: ``floor(t * n_c / n)`` plus one for the largest remainders.

    ``t = ceil(test_size * n)``; remainder ties go to the smaller label.
    """
    n = sum(counts.values())
    t = math.ceil(test_size * n)
    base = {c: (t * k) // n for c, k in counts.items()}
    rema = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    left = t - sum(base.values())
    for c in rema[:left]:
        base[c] += 1
    return base


def _with_draws(df: DataFrame, seed: int, purpose: str, key: str, bits: int) -> DataFrame:
    h = draw(seed, purpose, F.col(key))
    return df.withColumns(
        {
            "_h": h,
            "_h2": draw(seed, purpose + ":tie", F.col(key)),
            "_bucket": hash_bucket(h, bits),
        }
    )


def lowest_draws(
    df: DataFrame,
    quotas: dict[int, int],
    label: str,
    seed: int,
    purpose: str,
    key: str = "_rid",
    n: int | None = None,
) -> DataFrame:
    """Add boolean ``_chosen``: the ``quotas[c]`` rows of class ``c`` with the lowest draws."""
    spark = df.sparkSession
    n = n if n is not None else df.count()
    bits = bucket_bits(n)
    drawn = _with_draws(df, seed, purpose, key, bits)
    per_bucket = drawn.groupBy(label, "_bucket").count().collect()
    by_class: dict[int, list[tuple[int, int]]] = {}
    for r in per_bucket:
        by_class.setdefault(int(r[label]), []).append((int(r["_bucket"]), int(r["count"])))
    cut_rows = []
    for c, buckets in by_class.items():
        need = quotas.get(c, 0)
        cut_bucket, cut_need = -1, 0
        if need > 0:
            seen = 0
            for b, k in sorted(buckets):
                if seen + k >= need:
                    cut_bucket, cut_need = b, need - seen
                    break
                seen += k
        cut_rows.append((c, cut_bucket, cut_need))
    cuts = spark.createDataFrame(cut_rows, f"{label} int, _cut_bucket int, _cut_need long")
    # One row per class: a proven-small side.
    marked = drawn.join(F.broadcast(cuts), on=label, how="left")
    at_cut = F.col("_bucket") == F.col("_cut_bucket")
    decided = marked.where(~at_cut).withColumn("_chosen", F.col("_bucket") < F.col("_cut_bucket"))
    w = Window.partitionBy(label).orderBy("_h", "_h2")
    boundary = marked.where(at_cut).withColumn("_chosen", F.row_number().over(w) <= F.col("_cut_need"))
    out = decided.unionByName(boundary)
    return out.drop("_h", "_h2", "_bucket", "_cut_bucket", "_cut_need")


def stratified_split(
    df: DataFrame,
    label: str = "label",
    test_size: float = 0.2,
    seed: int = 42,
    key: str = "_rid",
) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-class test quotas.

    Fails when a class has fewer than 2 rows.
    """
    counts = class_counts(df, label)
    small = {c: k for c, k in counts.items() if k < 2}
    if small or len(counts) < 2:
        raise ValueError(
            f"The least populated class has too few rows for a stratified split: {counts}"
        )
    quotas = test_quotas(counts, test_size)
    chosen = lowest_draws(df, quotas, label, seed, "split", key, n=sum(counts.values()))
    return chosen.withColumn("split", F.when(F.col("_chosen"), F.lit("test")).otherwise(F.lit("train"))).drop(
        "_chosen"
    )


def stratified_folds(
    df: DataFrame, label: str = "label", folds: int = 3, seed: int = 42, key: str = "_rid"
) -> DataFrame:
    """Add ``fold`` in ``0 .. folds - 1``; class and total fold sizes differ by at most 1.

    Rows of each class are ranked by their draw and dealt round-robin; the
    next class continues the deal where the previous one stopped.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    n = sum(counts.values())
    bits = bucket_bits(n)
    drawn = _with_draws(df, seed, "fold", key, bits)
    per_bucket = drawn.groupBy(label, "_bucket").count().collect()
    start, class_start = 0, {}
    for c in sorted(counts):
        class_start[c] = start % folds
        start += counts[c]
    rows = []
    by_class: dict[int, list[tuple[int, int]]] = {}
    for r in per_bucket:
        by_class.setdefault(int(r[label]), []).append((int(r["_bucket"]), int(r["count"])))
    for c, buckets in by_class.items():
        seen = 0
        for b, k in sorted(buckets):
            rows.append((c, b, seen + class_start[c]))
            seen += k
    offsets = spark.createDataFrame(rows, f"{label} int, _bucket int, _offset long")
    # At most classes x 2**16 rows.
    joined = drawn.join(F.broadcast(offsets), on=[label, "_bucket"], how="inner")
    w = Window.partitionBy(label, "_bucket").orderBy("_h", "_h2")
    rank = F.col("_offset") + F.row_number().over(w) - 1
    out = joined.withColumn("fold", F.pmod(rank, F.lit(folds)).cast("int"))
    return out.drop("_h", "_h2", "_bucket", "_offset")


def capped_sample(df: DataFrame, size: int | None, seed: int = 42, key: str = "_rid") -> DataFrame:
    """Exactly ``min(size, n)`` rows without replacement, uniformly at random.

    Counts per draw bucket show where the sample ends, so only the rows of that one
    bucket are ordered and no task gathers the sample.  ``size=None`` keeps every row.
    """
    n = None if size is None else df.count()
    if n is None or n <= size:
        return df
    drawn = lowest_draws(df.withColumn("_all", F.lit(0)), {0: int(size)}, "_all", seed, "sample", key, n)
    return drawn.where("_chosen").drop("_all", "_chosen")

