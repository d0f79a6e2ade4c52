"""Evaluation of scored rows, grouped by any keys (run, model, seed, fold ...).

All metrics come from small count tables; :func:`evaluate` builds one table
of counts per (key, score, label, prediction), partial-aggregated on the map
side so a hot key costs one row per partition in the shuffle, and derives
from it:

* confusion counts per key;
* positive/negative counts per key and distinct score.  Running sums over
  distinct scores (precision-recall curve, average precision, ROC-AUC) are
  computed inside order-preserving score buckets plus per-bucket offsets, so
  no window ever holds all scores of a key in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rare_events.functions.columns import safe_ratio

MAX_LOG_ODDS, BUCKETS_PER_UNIT = 40.0, 256  # scores are bucketed by log odds in [-40, 40]
SWEEP_STEPS = 20  # thresholds i / 20 for i = 1 .. 19


def _keys(keys) -> list[str]:
    return list(keys or [])


def confusion_counts(
    scored: DataFrame,
    keys=("run_id",),
    label: str = "true_label",
    predicted: str = "predicted_label",
) -> DataFrame:
    """``keys, rows, positives, tn, fp, fn, tp``; empty cells are 0."""
    y, p = F.col(label), F.col(predicted)
    return scored.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(y == 1).alias("positives"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def with_precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Positive-class precision, recall and F1 from confusion counts; 0 on zero denominators."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumns(
        {
            "precision": safe_ratio(tp, tp + fp),
            "recall": safe_ratio(tp, tp + fn),
            "f1": safe_ratio(2 * tp, 2 * tp + fp + fn),
        }
    )


def classification_report(counts: DataFrame, keys=("run_id",)) -> DataFrame:
    """Per-class, accuracy, macro and weighted rows: ``keys, class, precision, recall, f1, support``."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    p0, r0, f0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp), safe_ratio(2 * tn, 2 * tn + fn + fp)
    p1, r1, f1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn), safe_ratio(2 * tp, 2 * tp + fp + fn)
    s0, s1 = tn + fp, tp + fn
    acc = safe_ratio(tp + tn, n)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("class"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row(
            "weighted avg",
            safe_ratio(p0 * s0 + p1 * s1, n),
            safe_ratio(r0 * s0 + r1 * s1, n),
            safe_ratio(f0 * s0 + f1 * s1, n),
            n,
        ),
    )
    return counts.select(*_keys(keys), F.inline(rows))


def score_counts(
    scored: DataFrame, keys=("run_id",), label: str = "true_label", score: str = "predicted_probability"
) -> DataFrame:
    """``keys, score, pos, neg``: one row per key and distinct score (ties form one point)."""
    y = F.col(label)
    return scored.groupBy(*_keys(keys), F.col(score).alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )


def score_bucket(score: Column) -> Column:
    """Bucket of a probability by its log odds; never falls as the score rises (NULL is lowest)."""
    odds = F.ln(F.try_divide(score, 1 - score))
    inner = F.floor(F.least(F.greatest(odds, F.lit(-MAX_LOG_ODDS)), F.lit(MAX_LOG_ODDS)) * BUCKETS_PER_UNIT)
    edge = int(MAX_LOG_ODDS * BUCKETS_PER_UNIT) + 1
    return F.when(score.isNull() | (score <= 0), -edge).when(score >= 1, edge).otherwise(inner).cast("int")


def cumulative_counts(counts: DataFrame, keys=("run_id",)) -> DataFrame:
    """Add ``tp, fp`` = positives and negatives scored at or above each distinct score.

    Scores are cut into order-preserving buckets of equal log odds, which spread the
    crowded scores near 0 and 1 that models of rare events give.  Per-bucket totals
    give each bucket's offset, and the running sum inside a bucket is a window
    partitioned by (keys, bucket).  Also adds the key totals ``P`` and ``N``.
    """
    ks = _keys(keys)
    with_bucket = counts.withColumn("bucket", score_bucket(F.col("score")))
    totals = with_bucket.groupBy(*ks, "bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    higher = Window.partitionBy(*ks).orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*ks)
    offsets = totals.select(
        *ks,
        "bucket",
        F.coalesce(F.sum("b_pos").over(higher), F.lit(0)).alias("pos_before"),
        F.coalesce(F.sum("b_neg").over(higher), F.lit(0)).alias("neg_before"),
        F.sum("b_pos").over(whole).alias("P"),
        F.sum("b_neg").over(whole).alias("N"),
    )
    inside = Window.partitionBy(*ks, "bucket").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = with_bucket.join(offsets, on=[*ks, "bucket"], how="inner")
    return joined.select(
        *ks,
        "score",
        "pos",
        "neg",
        (F.col("pos_before") + F.sum("pos").over(inside)).alias("tp"),
        (F.col("neg_before") + F.sum("neg").over(inside)).alias("fp"),
        "P",
        "N",
    )


def pr_curve(cumulative: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys, threshold, precision, recall`` per distinct score, plus the closing (NULL, 1, 0) row."""
    ks = _keys(keys)
    points = cumulative.select(
        *ks,
        F.col("score").alias("threshold"),
        safe_ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), F.col("P").cast("double")).alias("recall"),
    )
    closing = cumulative.select(*ks).distinct().select(
        *ks,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(closing)


def ranking_metrics(cumulative: DataFrame, keys=("run_id",)) -> DataFrame:
    """``keys, pr_auc, roc_auc`` from the cumulative counts.

    Average precision is the step sum ``sum(pos_t / P * tp_t / (tp_t + fp_t))``
    (no interpolation); ROC-AUC counts tied pairs as half:
    ``sum(neg_t * (tp_t - pos_t / 2)) / (P * N)``.  NULL when a class is missing.
    """
    ks = _keys(keys)
    tp, fp, pos, neg = (F.col(c).cast("double") for c in ("tp", "fp", "pos", "neg"))
    agg = cumulative.groupBy(*ks).agg(
        F.sum(pos * tp / (tp + fp)).alias("ap_sum"),
        F.sum(neg * (tp - pos / 2)).alias("auc_sum"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    P, N = F.col("P").cast("double"), F.col("N").cast("double")
    return agg.select(
        *ks,
        F.when(P > 0, F.col("ap_sum") / P).alias("pr_auc"),
        F.when((P > 0) & (N > 0), F.col("auc_sum") / (P * N)).alias("roc_auc"),
    )


def _sweep_steps_passed(score: Column, steps: int) -> Column:
    """Number of thresholds ``i / steps`` (i = 1 .. steps - 1) with ``score >= i / steps``."""
    guess = F.floor(score * steps).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(steps - 1))
    up = F.when(
        (guess + 1 <= steps - 1) & (score >= (guess + 1).cast("double") / F.lit(float(steps))), guess + 1
    ).otherwise(guess)
    down = F.when((up >= 1) & (score < up.cast("double") / F.lit(float(steps))), up - 1).otherwise(up)
    return down


def threshold_sweep(
    scored: DataFrame,
    keys=("run_id",),
    label: str = "true_label",
    score: str = "predicted_probability",
    steps: int = SWEEP_STEPS,
) -> DataFrame:
    """Precision, recall, F1 and predicted-positive rate at thresholds ``i / steps``.

    A row counts as predicted fraud at ``t`` when ``score >= t``.  Rows are first
    aggregated by the number of thresholds they pass (at most ``steps`` groups
    per key); a cumulative sum over that tiny table gives every threshold.
    NaN or NULL scores pass no threshold.
    """
    ks = _keys(keys)
    s = F.col(score)
    passed = F.when(s.isNull() | F.isnan(s), F.lit(0)).otherwise(_sweep_steps_passed(s, steps))
    y = F.col(label)
    per_level = scored.groupBy(*ks, passed.alias("level")).agg(
        F.count_if(y == 1).alias("pos"), F.count(F.lit(1)).alias("n")
    )
    grid = (
        per_level.select(*ks)
        .distinct()
        .select(*ks, F.explode(F.sequence(F.lit(1), F.lit(steps - 1))).alias("i"))
    )
    # Rows passing threshold i are those whose level is at least i.
    levels = per_level.select(*ks, "level", "pos", "n")
    totals = per_level.groupBy(*ks).agg(F.sum("pos").alias("P"), F.sum("n").alias("rows"))
    w = Window.partitionBy(*ks).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_level = grid.join(
        levels.withColumnRenamed("level", "i"), on=[*ks, "i"], how="left"
    ).select(
        *ks,
        "i",
        F.sum(F.coalesce("pos", F.lit(0))).over(w).alias("tp"),
        F.sum(F.coalesce("n", F.lit(0))).over(w).alias("predicted"),
    )
    # Levels above steps - 1 do not exist; level 0 rows pass nothing.
    out = by_level.join(totals, on=ks, how="inner")
    tp, predicted, P = F.col("tp"), F.col("predicted"), F.col("P")
    fp = predicted - tp
    fn = P - tp
    return out.select(
        *ks,
        (F.col("i").cast("double") / F.lit(float(steps))).alias("threshold"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
        safe_ratio(predicted, F.col("rows")).alias("predicted_positive_rate"),
    )


def evaluate(
    scored: DataFrame,
    keys=("run_id",),
    label: str = "true_label",
    predicted: str = "predicted_label",
    score: str = "predicted_probability",
) -> DataFrame:
    """One row per key: sizes, confusion counts, precision, recall, F1, PR-AUC and ROC-AUC.

    One count table per (key, score, label, prediction) - partial-aggregated
    on the map side - feeds both the confusion counts and the per-score
    counts, so the scored rows are scanned and shuffled once.
    """
    ks = _keys(keys)
    cells = scored.groupBy(
        *ks, F.col(score).alias("score"), F.col(label).alias("_y"), F.col(predicted).alias("_p")
    ).agg(F.count(F.lit(1)).alias("_n"))
    y, p, n = F.col("_y"), F.col("_p"), F.col("_n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    counts = cells.groupBy(*ks).agg(
        F.sum(n).cast("bigint").alias("rows"),
        total(y == 1).alias("positives"),
        total((y == 0) & (p == 0)).alias("tn"),
        total((y == 0) & (p == 1)).alias("fp"),
        total((y == 1) & (p == 0)).alias("fn"),
        total((y == 1) & (p == 1)).alias("tp"),
    )
    per_score = cells.groupBy(*ks, "score").agg(total(y == 1).alias("pos"), total(y != 1).alias("neg"))
    ranks = ranking_metrics(cumulative_counts(per_score, ks), ks)
    return with_precision_recall_f1(counts).join(ranks, on=ks, how="left")
