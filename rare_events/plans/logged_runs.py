"""Jobs over logged model runs and their scores.

``model_scores`` holds one row per scored transaction of every run (held-out
``test`` rows, and ``train`` rows for cross-validation runs); ``model_runs``
describes each run.  Score copies (equal ``score_id``) are removed once,
with a shuffle on ``score_id`` (uniform, never on the skewed ``run_id``),
and every metric is then grouped by run with map-side partial aggregation.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rare_events.functions.columns import outcome_long, outcome_short
from rare_events.operators import metrics as M
from rare_events.operators.quantiles import exact_quantile
from rare_events.session import new_output_dir, stored
from rare_events.sources.sinks import write_json_document, write_table
from rare_events.sources.tables import PARAMS_TYPE, read_table

MODEL_ORDER = ["baseline", "hybrid", "ablation"]
METRICS = ["precision", "recall", "f1", "pr_auc", "roc_auc"]
DEFAULT_SEED = 42


# ---------------------------------------------------------------- inputs


def distinct_scores(spark: SparkSession, data_dir: str, side: str | None = "test") -> DataFrame:
    """Logged scores of one side (or all), each ``score_id`` once."""
    scores = read_table(spark, data_dir, "model_scores")
    if side is not None:
        scores = scores.where(F.col("side") == side)
    return scores.dropDuplicates(["score_id"])


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _ordered(df: DataFrame, *cols) -> DataFrame:
    return df.orderBy(*cols)


# ---------------------------------------------------------------- outcomes

OUTCOME_LABELS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test')
SELECT score_id, run_id, txn_id,
  CASE WHEN true_label = 1 AND predicted_label = 1 THEN 'TP'
       WHEN true_label = 0 AND predicted_label = 0 THEN 'TN'
       WHEN true_label = 0 AND predicted_label = 1 THEN 'FP'
       WHEN true_label = 1 AND predicted_label = 0 THEN 'FN' END AS outcome,
  CASE WHEN true_label = 1 AND predicted_probability >= 0.5 THEN 'True Positive'
       WHEN true_label = 0 AND predicted_probability < 0.5 THEN 'True Negative'
       WHEN true_label = 0 AND predicted_probability >= 0.5 THEN 'False Positive'
       WHEN true_label = 1 AND predicted_probability < 0.5 THEN 'False Negative' END AS outcome_by_score
FROM s
"""


def tag_outcomes(scores: DataFrame) -> DataFrame:
    """Add the label-based ``outcome`` and the score-based ``outcome_by_score``."""
    return scores.withColumns(
        {
            "outcome": outcome_short(F.col("true_label"), F.col("predicted_label")),
            "outcome_by_score": outcome_long(F.col("true_label"), F.col("predicted_probability")),
        }
    )


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct test score tagged TP/TN/FP/FN in both forms."""
    tagged = tag_outcomes(distinct_scores(spark, data_dir))
    return tagged.select("score_id", "run_id", "txn_id", "outcome", "outcome_by_score")


OUTCOME_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test')
SELECT run_id,
  CASE WHEN true_label = 1 AND predicted_label = 1 THEN 'TP'
       WHEN true_label = 0 AND predicted_label = 0 THEN 'TN'
       WHEN true_label = 0 AND predicted_label = 1 THEN 'FP'
       WHEN true_label = 1 AND predicted_label = 0 THEN 'FN' END AS outcome,
  count(*)::BIGINT AS count
FROM s GROUP BY 1, 2 ORDER BY run_id, count DESC, outcome
"""


def count_outcomes(tagged: DataFrame, keys=("run_id",)) -> DataFrame:
    return tagged.groupBy(*keys, "outcome").agg(F.count(F.lit(1)).alias("count"))


def outcome_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rows per run and outcome, largest first; the table is written as CSV."""
    counts = stored(spark, count_outcomes(tag_outcomes(distinct_scores(spark, data_dir))), "outcome-counts")
    out = output_dir or new_output_dir(spark, "outcome_counts")
    write_table(counts, f"{out}/outcome_counts", sort_by=["run_id", F.col("count").desc(), "outcome"])
    return _ordered(counts, "run_id", F.col("count").desc(), "outcome")


SCORE_HISTOGRAM_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test'),
t AS (
  SELECT run_id, predicted_probability AS x,
    CASE WHEN true_label = 1 AND predicted_probability >= 0.5 THEN 'True Positive'
         WHEN true_label = 0 AND predicted_probability < 0.5 THEN 'True Negative'
         WHEN true_label = 0 AND predicted_probability >= 0.5 THEN 'False Positive'
         WHEN true_label = 1 AND predicted_probability < 0.5 THEN 'False Negative' END AS outcome
  FROM s),
b AS (
  SELECT run_id, outcome,
    CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
    CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM t GROUP BY 1, 2),
g AS (
  SELECT run_id, outcome, lo, hi, (hi - lo) / 30 AS w, i AS bin
  FROM b, range(30) r(i)),
e AS (SELECT *, lo + bin * w AS bin_start, lo + (bin + 1) * w AS bin_end FROM g)
SELECT e.run_id, e.outcome, e.bin::INTEGER AS bin, e.bin_start, e.bin_end,
  (SELECT count(*) FROM t WHERE t.run_id = e.run_id AND t.outcome = e.outcome
     AND t.x >= e.bin_start AND (t.x < e.bin_end OR e.bin = 29))::BIGINT AS count
FROM e
"""


def equal_width_histogram(
    values: DataFrame, keys: list[str], value: str, bins: int, widen_constant: bool = True
) -> DataFrame:
    """Per key: ``bins`` equal-width bins over the key's own min and max.

    A constant range is widened by 0.5 each way.  Empty bins are kept.
    Returns ``keys, bin, bin_start, bin_end, count, n, width``.
    """
    from rare_events.functions.columns import equal_width_bin

    x = F.col(value)
    present = values.where(x.isNotNull())
    bounds = present.groupBy(*keys).agg(F.min(x).alias("lo0"), F.max(x).alias("hi0"), F.count(F.lit(1)).alias("n"))
    widen = 0.5 if widen_constant else 0.0
    bounds = bounds.select(
        *keys,
        "n",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - widen).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + widen).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = present.join(bounds, on=keys, how="inner").select(
        *keys, equal_width_bin(x, F.col("lo"), F.col("width"), bins).alias("bin")
    )
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        *keys, "lo", "width", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(counts, on=[*keys, "bin"], how="left").select(
        *keys,
        "bin",
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "n",
        "width",
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """30 equal-width bins of each run's test probabilities per score-based outcome."""
    tagged = tag_outcomes(distinct_scores(spark, data_dir)).select(
        "run_id", F.col("outcome_by_score").alias("outcome"), "predicted_probability"
    )
    hist = equal_width_histogram(tagged, ["run_id", "outcome"], "predicted_probability", 30)
    return hist.select("run_id", "outcome", "bin", "bin_start", "bin_end", "count")


# ---------------------------------------------------------------- per-run metrics

_DEDUP = "WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test')"

CONFUSION_MATRIX_SQL = f"""
{_DEDUP}
SELECT run_id,
  count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0)::BIGINT AS tn,
  count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1)::BIGINT AS fp,
  count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0)::BIGINT AS fn,
  count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1)::BIGINT AS tp
FROM s GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp of each run's hard test predictions."""
    counts = M.confusion_counts(distinct_scores(spark, data_dir))
    return counts.select("run_id", "tn", "fp", "fn", "tp")


_COUNTS_CTE = f"""
{_DEDUP},
c AS (
  SELECT run_id,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp
  FROM s GROUP BY run_id)"""

PRECISION_RECALL_F1_SQL = f"""
{_COUNTS_CTE}
SELECT run_id,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END::DOUBLE AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END::DOUBLE AS f1
FROM c
"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.with_precision_recall_f1(M.confusion_counts(distinct_scores(spark, data_dir)))
    return counts.select("run_id", "precision", "recall", "f1")


CLASSIFICATION_REPORT_SQL = f"""
{_COUNTS_CTE},
m AS (
  SELECT run_id, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    CASE WHEN tn + fp + fn + tp = 0 THEN 0 ELSE (tp + tn) / (tn + fp + fn + tp) END AS acc
  FROM c)
SELECT run_id, '0' AS class, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0::BIGINT AS support FROM m
UNION ALL SELECT run_id, '1', p1, r1, f1, s1::BIGINT FROM m
UNION ALL SELECT run_id, 'accuracy', acc, acc, acc, n::BIGINT FROM m
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM m
UNION ALL SELECT run_id, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n::BIGINT FROM m
"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(M.confusion_counts(distinct_scores(spark, data_dir)))


_CUM_CTE = f"""
{_DEDUP},
c AS (
  SELECT run_id, predicted_probability AS t,
    count(*) FILTER (WHERE true_label = 1) AS pos,
    count(*) FILTER (WHERE true_label <> 1) AS neg
  FROM s GROUP BY 1, 2),
cum AS (
  SELECT run_id, t, pos, neg,
    sum(pos) OVER (PARTITION BY run_id ORDER BY t DESC) AS tp,
    sum(neg) OVER (PARTITION BY run_id ORDER BY t DESC) AS fp,
    sum(pos) OVER (PARTITION BY run_id) AS P,
    sum(neg) OVER (PARTITION BY run_id) AS N
  FROM c)"""

PR_CURVE_SQL = f"""
{_CUM_CTE}
SELECT run_id, t AS threshold, (tp / (tp + fp))::DOUBLE AS precision,
  CASE WHEN P > 0 THEN tp / P END::DOUBLE AS recall FROM cum
UNION ALL
SELECT DISTINCT run_id, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM cum
"""


def _cumulative(scores: DataFrame, keys=("run_id",)) -> DataFrame:
    return M.cumulative_counts(M.score_counts(scores, keys), keys)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct test score of each run, plus the closing point."""
    return M.pr_curve(_cumulative(distinct_scores(spark, data_dir)))


AVERAGE_PRECISION_SQL = f"""
{_CUM_CTE}
SELECT run_id, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END::DOUBLE AS pr_auc
FROM cum GROUP BY run_id
"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = M.ranking_metrics(_cumulative(distinct_scores(spark, data_dir)))
    return ranks.select("run_id", "pr_auc")


ROC_AUC_SQL = f"""
{_CUM_CTE}
SELECT run_id,
  CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END::DOUBLE AS roc_auc
FROM cum GROUP BY run_id
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = M.ranking_metrics(_cumulative(distinct_scores(spark, data_dir)))
    return ranks.select("run_id", "roc_auc")


THRESHOLD_SWEEP_SQL = f"""
{_DEDUP},
g AS (SELECT DISTINCT run_id, i / 20 AS threshold FROM s, range(1, 20) r(i)),
c AS (
  SELECT g.run_id, g.threshold,
    count(*) FILTER (WHERE s.predicted_probability >= g.threshold AND s.true_label = 1) AS tp,
    count(*) FILTER (WHERE s.predicted_probability >= g.threshold AND s.true_label <> 1) AS fp,
    count(*) FILTER (WHERE NOT (s.predicted_probability >= g.threshold) AND s.true_label = 1) AS fn,
    count(*) FILTER (WHERE s.predicted_probability >= g.threshold) AS pp,
    count(*) AS n
  FROM g JOIN s ON g.run_id = s.run_id GROUP BY 1, 2)
SELECT run_id, threshold::DOUBLE AS threshold,
  CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END::DOUBLE AS precision,
  CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END::DOUBLE AS recall,
  CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END::DOUBLE AS f1,
  (pp / n)::DOUBLE AS predicted_positive_rate
FROM c
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's precision, recall, F1 and predicted-positive rate at 0.05, 0.10, ... 0.95."""
    return M.threshold_sweep(distinct_scores(spark, data_dir))


# ---------------------------------------------------------------- run comparisons

_EVAL_CTE = f"""
{_CUM_CTE},
r AS (
  SELECT run_id, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS pr_auc,
    CASE WHEN max(P) > 0 AND max(N) > 0 THEN sum(neg * (tp - pos / 2.0)) / (max(P) * max(N)) END AS roc_auc
  FROM cum GROUP BY run_id),
k AS (
  SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE true_label = 1) AS positives,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (WHERE true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (WHERE true_label = 1 AND predicted_label = 1) AS tp
  FROM s GROUP BY run_id),
e AS (
  SELECT k.*,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
    r.pr_auc, r.roc_auc
  FROM k LEFT JOIN r USING (run_id))"""

EVALUATE_ALL_RUNS_SQL = f"""
{_EVAL_CTE}
SELECT e.run_id, m.kind, m.model, m.seed, m.trial, m.fold,
  e.rows::BIGINT AS rows, e.positives::BIGINT AS positives, e.tn::BIGINT AS tn, e.fp::BIGINT AS fp,
  e.fn::BIGINT AS fn, e.tp::BIGINT AS tp, e.precision::DOUBLE AS precision, e.recall::DOUBLE AS recall,
  e.f1::DOUBLE AS f1, e.pr_auc::DOUBLE AS pr_auc, e.roc_auc::DOUBLE AS roc_auc
FROM e LEFT JOIN model_runs m USING (run_id)
"""


def evaluate_runs(scores: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Per run: sizes, confusion counts and the five metrics, with the run's description."""
    evaluated = M.evaluate(scores)
    described = evaluated.join(
        model_runs.select("run_id", "kind", "model", "seed", "trial", "fold"), on="run_id", how="left"
    )
    return described.select(
        "run_id", "kind", "model", "seed", "trial", "fold", "rows", "positives",
        "tn", "fp", "fn", "tp", *METRICS,
    )


def evaluate_all_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One evaluation job over every logged run."""
    return evaluate_runs(distinct_scores(spark, data_dir), runs(spark, data_dir))


MODEL_COMPARISON_SQL = f"""
{_EVAL_CTE}
SELECT m.model, e.precision::DOUBLE AS precision, e.recall::DOUBLE AS recall, e.f1::DOUBLE AS f1,
  e.pr_auc::DOUBLE AS pr_auc, e.roc_auc::DOUBLE AS roc_auc
FROM e JOIN model_runs m USING (run_id)
WHERE m.kind = 'holdout' AND m.seed = 42
ORDER BY CASE m.model WHEN 'baseline' THEN 0 WHEN 'hybrid' THEN 1 WHEN 'ablation' THEN 2 ELSE 3 END, m.model
"""


def _model_rank() -> F.Column:
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(order[F.col("model")], F.lit(len(MODEL_ORDER)))


def _holdout_seed_runs(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    holdout = runs(spark, data_dir).where((F.col("kind") == "holdout") & (F.col("seed") == seed))
    return holdout.select("run_id", "model")


def model_comparison(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, output_dir: str | None = None
) -> DataFrame:
    """Test metrics of the baseline, hybrid and ablation runs of one seed, in that order."""
    chosen = _holdout_seed_runs(spark, data_dir, seed)
    scores = distinct_scores(spark, data_dir).join(chosen.select("run_id"), on="run_id", how="left_semi")
    evaluated = M.evaluate(scores).join(chosen, on="run_id", how="inner")
    table = stored(spark, evaluated.select("model", *METRICS, _model_rank().alias("_order")), "model-comparison")
    out = output_dir or new_output_dir(spark, "model_comparison")
    write_table(table, f"{out}/model_metrics", sort_by=["_order", "model"], drop=["_order"])
    return table.orderBy("_order", "model").drop("_order")


METRIC_COMPARISON_LONG_SQL = f"""
{_EVAL_CTE},
x AS (SELECT m.model, e.* FROM e JOIN model_runs m USING (run_id)
      WHERE m.kind = 'holdout' AND m.seed = 42 AND m.model IN ('baseline', 'hybrid')),
u AS (
  SELECT model, 'precision' AS metric, 0 AS o, precision AS v FROM x
  UNION ALL SELECT model, 'recall', 1, recall FROM x
  UNION ALL SELECT model, 'f1', 2, f1 FROM x
  UNION ALL SELECT model, 'pr_auc', 3, pr_auc FROM x
  UNION ALL SELECT model, 'roc_auc', 4, roc_auc FROM x)
SELECT metric, max(v) FILTER (WHERE model = 'baseline')::DOUBLE AS baseline,
  max(v) FILTER (WHERE model = 'hybrid')::DOUBLE AS hybrid
FROM u GROUP BY metric, o ORDER BY o
"""


def metric_comparison_long(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The five metrics of the baseline and hybrid runs of one seed, one row per metric."""
    chosen = _holdout_seed_runs(spark, data_dir, seed).where(F.col("model").isin("baseline", "hybrid"))
    scores = distinct_scores(spark, data_dir).join(chosen.select("run_id"), on="run_id", how="left_semi")
    evaluated = M.evaluate(scores).join(chosen, on="run_id", how="inner")
    long = evaluated.select(
        "model",
        F.inline(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(i).alias("o"), F.col(m).alias("v")) for i, m in enumerate(METRICS)])
        ),
    )
    wide = long.groupBy("metric", "o").pivot("model", ["baseline", "hybrid"]).agg(F.first("v"))
    return wide.orderBy("o").select("metric", F.col("baseline").cast("double"), F.col("hybrid").cast("double"))


def metrics_summary_table(scores: DataFrame, keys=("run_id",)) -> DataFrame:
    """Per key: five metrics, ``confusion_matrix`` [[tn, fp], [fn, tp]] and the classification report map."""
    ks = list(keys)
    evaluated = M.evaluate(scores, ks)
    report = M.classification_report(evaluated.select(*ks, "tn", "fp", "fn", "tp"), ks)
    report_map = report.groupBy(*ks).agg(
        F.map_from_entries(
            F.collect_list(F.struct("class", F.struct("precision", "recall", "f1", "support")))
        ).alias("classification_report")
    )
    return evaluated.join(report_map, on=ks, how="left").select(
        *ks,
        *METRICS,
        F.array(F.array("tn", "fp"), F.array("fn", "tp")).alias("confusion_matrix"),
        "classification_report",
    )


def metrics_summary(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per model of one seed: five metrics, confusion matrix and classification report."""
    chosen = _holdout_seed_runs(spark, data_dir, seed)
    scores = distinct_scores(spark, data_dir).join(chosen.select("run_id"), on="run_id", how="left_semi")
    table = metrics_summary_table(scores).join(chosen, on="run_id", how="inner")
    return table.select(
        "model", *METRICS, "confusion_matrix", "classification_report", _model_rank().alias("_order")
    )


def metrics_summary_json(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, output_dir: str | None = None
) -> DataFrame:
    """The nested metrics summary of one seed, written as one JSON document keyed by model."""
    table = stored(spark, metrics_summary(spark, data_dir, seed), "metrics-summary")
    out = output_dir or new_output_dir(spark, "metrics_summary")
    write_json_document(table.drop("_order"), f"{out}/metrics_summary", key="model")
    return table.orderBy("_order", "model").drop("_order")


# ---------------------------------------------------------------- exports

EXPORT_RUN_PREDICTIONS_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE side = 'test')
SELECT s.score_id, s.run_id, s.txn_id, s.true_label, s.predicted_label, s.predicted_probability,
  CASE WHEN m.model = 'hybrid' THEN s.anomaly_score END AS anomaly_score,
  CASE WHEN m.model = 'hybrid' THEN s.anomaly_flag END AS anomaly_flag
FROM s JOIN model_runs m USING (run_id) WHERE m.kind = 'holdout'
"""


def export_run_predictions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each holdout run's test predictions, written as one headed CSV folder per run."""
    holdout = runs(spark, data_dir).where(F.col("kind") == "holdout").select("run_id", "model")
    scores = distinct_scores(spark, data_dir).join(holdout, on="run_id", how="inner")
    hybrid = F.col("model") == "hybrid"
    table = scores.select(
        "score_id", "run_id", "txn_id", "true_label", "predicted_label", "predicted_probability",
        F.when(hybrid, F.col("anomaly_score")).alias("anomaly_score"),
        F.when(hybrid, F.col("anomaly_flag")).alias("anomaly_flag"),
    )
    out = output_dir or new_output_dir(spark, "predictions")
    (
        table.hint("rebalance", "run_id")  # splits a run that is too large for one writer
        .sortWithinPartitions("run_id", "score_id")
        .write.mode("overwrite")
        .partitionBy("run_id")
        .option("header", True)
        .csv(f"{out}/predictions")
    )
    return spark.read.schema(table.schema).option("header", True).csv(f"{out}/predictions").select(*table.columns)


ANOMALY_FLAG_THRESHOLD_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores WHERE anomaly_score IS NOT NULL),
q AS (SELECT run_id, quantile_cont(anomaly_score, 0.9) AS threshold FROM s WHERE side = 'train' GROUP BY run_id)
SELECT s.score_id, s.run_id, s.anomaly_score, q.threshold,
  CASE WHEN s.anomaly_score > q.threshold THEN 1 ELSE 0 END AS anomaly_flag
FROM s JOIN q USING (run_id) WHERE s.side = 'test'
"""


def flag_by_train_quantile(scores: DataFrame, contamination: float, keys=("run_id",)) -> DataFrame:
    """Flag test scores above the ``1 - contamination`` quantile of the key's train scores.

    The quantile interpolates linearly between sorted values.
    """
    if not 0 < contamination <= 0.5:
        raise ValueError("contamination must lie in (0, 0.5]")
    ks = list(keys)
    train = scores.where(F.col("side") == "train")
    thresholds = exact_quantile(train, ks, F.col("anomaly_score"), 1.0 - contamination)
    thresholds = thresholds.withColumnRenamed("quantile", "threshold")
    test = scores.where(F.col("side") == "test")
    flagged = test.join(thresholds, on=ks, how="inner")
    return flagged.withColumn("anomaly_flag", (F.col("anomaly_score") > F.col("threshold")).cast("int"))


def anomaly_flag_threshold(spark: SparkSession, data_dir: str, contamination: float = 0.1) -> DataFrame:
    """Outlier flags of logged anomaly scores, cut at each run's train-side quantile."""
    scores = distinct_scores(spark, data_dir, side=None).where(F.col("anomaly_score").isNotNull())
    flagged = flag_by_train_quantile(scores, contamination)
    return flagged.select("score_id", "run_id", "anomaly_score", "threshold", "anomaly_flag")


# ---------------------------------------------------------------- tuning searches

CV_RESULTS_TABLE_SQL = """
WITH s AS (SELECT DISTINCT ON (score_id) * FROM model_scores),
cvr AS (SELECT * FROM model_runs WHERE kind = 'cv'),
c AS (
  SELECT run_id, side, predicted_probability AS t,
    count(*) FILTER (WHERE true_label = 1) AS pos, count(*) FILTER (WHERE true_label <> 1) AS neg
  FROM s WHERE run_id IN (SELECT run_id FROM cvr) GROUP BY 1, 2, 3),
cum AS (
  SELECT run_id, side, t, pos, neg,
    sum(pos) OVER (PARTITION BY run_id, side ORDER BY t DESC) AS tp,
    sum(neg) OVER (PARTITION BY run_id, side ORDER BY t DESC) AS fp,
    sum(pos) OVER (PARTITION BY run_id, side) AS P
  FROM c),
ap AS (
  SELECT run_id, side, CASE WHEN max(P) > 0 THEN sum(pos * tp / (tp + fp)) / max(P) END AS ap
  FROM cum GROUP BY 1, 2),
f AS (
  SELECT r.search_id, r.trial, r.fold, r.params, r.fit_seconds,
    (SELECT ap FROM ap WHERE ap.run_id = r.run_id AND ap.side = 'test') AS test_ap,
    (SELECT ap FROM ap WHERE ap.run_id = r.run_id AND ap.side = 'train') AS train_ap
  FROM cvr r),
t AS (
  SELECT search_id, trial, any_value(params) AS params,
    max(test_ap) FILTER (WHERE fold = 0) AS split0_test_score,
    max(test_ap) FILTER (WHERE fold = 1) AS split1_test_score,
    max(test_ap) FILTER (WHERE fold = 2) AS split2_test_score,
    max(train_ap) FILTER (WHERE fold = 0) AS split0_train_score,
    max(train_ap) FILTER (WHERE fold = 1) AS split1_train_score,
    max(train_ap) FILTER (WHERE fold = 2) AS split2_train_score,
    avg(test_ap) AS mean_test_score, stddev_pop(test_ap) AS std_test_score,
    avg(train_ap) AS mean_train_score, stddev_pop(train_ap) AS std_train_score,
    avg(fit_seconds) AS mean_fit_time
  FROM f GROUP BY 1, 2)
SELECT search_id, trial,
  params.n_estimators AS n_estimators, params.max_depth AS max_depth, params.learning_rate AS learning_rate,
  params.subsample AS subsample, params.colsample_bytree AS colsample_bytree, params.reg_lambda AS reg_lambda,
  params.min_child_weight AS min_child_weight,
  split0_test_score, split1_test_score, split2_test_score,
  split0_train_score, split1_train_score, split2_train_score,
  mean_test_score, std_test_score, mean_train_score, std_train_score, mean_fit_time,
  (rank() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC))::INTEGER AS rank_test_score
FROM t
"""

PARAM_FIELDS = [f.name for f in PARAMS_TYPE.fields]


def cv_results(scores: DataFrame, cv_runs: DataFrame, folds: int = 3) -> DataFrame:
    """One row per (search_id, trial) of a logged search: parameters, fold scores, means, spreads, rank."""
    ap = M.ranking_metrics(_cumulative(scores, ("run_id", "side")), ("run_id", "side"))
    per_run = ap.groupBy("run_id").pivot("side", ["test", "train"]).agg(F.first("pr_auc"))
    per_run = per_run.withColumnsRenamed({"test": "test_ap", "train": "train_ap"})
    joined = cv_runs.join(per_run, on="run_id", how="left")
    aggs = [F.first(F.col("params"), ignorenulls=True).alias("params")]
    for side in ("test", "train"):
        for f in range(folds):
            aggs.append(F.max(F.when(F.col("fold") == f, F.col(f"{side}_ap"))).alias(f"split{f}_{side}_score"))
    for side in ("test", "train"):
        aggs.append(F.avg(f"{side}_ap").alias(f"mean_{side}_score"))
        aggs.append(F.stddev_pop(f"{side}_ap").alias(f"std_{side}_score"))
    aggs.append(F.avg("fit_seconds").alias("mean_fit_time"))
    trials = joined.groupBy("search_id", "trial").agg(*aggs)
    rank = F.rank().over(Window.partitionBy("search_id").orderBy(F.col("mean_test_score").desc()))
    split_cols = [f"split{f}_test_score" for f in range(folds)] + [f"split{f}_train_score" for f in range(folds)]
    return trials.select(
        "search_id",
        "trial",
        *[F.col(f"params.{name}").alias(name) for name in PARAM_FIELDS],
        *split_cols,
        "mean_test_score", "std_test_score", "mean_train_score", "std_train_score", "mean_fit_time",
        rank.cast("int").alias("rank_test_score"),
    )


def _cv_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cv_runs = runs(spark, data_dir).where(F.col("kind") == "cv")
    scores = distinct_scores(spark, data_dir, side=None).join(cv_runs.select("run_id"), on="run_id", how="left_semi")
    return scores, cv_runs


def cv_results_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary of every logged tuning search; the table is written as CSV."""
    table = stored(spark, cv_results(*_cv_inputs(spark, data_dir)), "cv-results")
    out = output_dir or new_output_dir(spark, "cv_results")
    write_table(table, f"{out}/cv_results", sort_by=["search_id", "trial"])
    return table


BEST_TRIAL_SQL = f"""
WITH cv AS ({CV_RESULTS_TABLE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY mean_test_score DESC NULLS LAST, trial) AS rn FROM cv)
SELECT search_id, trial, mean_test_score AS best_score,
  {{'n_estimators': n_estimators, 'max_depth': max_depth, 'learning_rate': learning_rate,
    'subsample': subsample, 'colsample_bytree': colsample_bytree, 'reg_lambda': reg_lambda,
    'min_child_weight': min_child_weight}} AS params,
  true AS smote_used_in_cv
FROM r WHERE rn = 1
"""


def best_trials(cv: DataFrame) -> DataFrame:
    """The highest mean held-out score of each search; ties go to the smallest trial."""
    best = cv.groupBy("search_id").agg(
        F.max(
            F.struct(
                F.col("mean_test_score"),
                (-F.col("trial")).alias("neg_trial"),
                F.col("trial"),
                F.struct(*[F.col(n) for n in PARAM_FIELDS]).cast(PARAMS_TYPE).alias("params"),
            )
        ).alias("best")
    )
    return best.select(
        "search_id",
        F.col("best.trial").alias("trial"),
        F.col("best.mean_test_score").alias("best_score"),
        F.col("best.params").alias("params"),
        F.lit(True).alias("smote_used_in_cv"),
    )


def best_trial(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Best setting of each logged search; written as one JSON document keyed by search."""
    table = stored(spark, best_trials(cv_results(*_cv_inputs(spark, data_dir))), "best-trials")
    out = output_dir or new_output_dir(spark, "best_trial")
    write_json_document(table.withColumn("search", F.col("search_id").cast("string")), f"{out}/best_params", key="search")
    return table


# ---------------------------------------------------------------- seeds

MULTISEED_LONG_SQL = f"""
{_EVAL_CTE}
SELECT m.model, m.seed, e.f1::DOUBLE AS f1, e.pr_auc::DOUBLE AS pr_auc,
  e.tp::BIGINT AS tp, e.fp::BIGINT AS fp, e.fn::BIGINT AS fn
FROM e JOIN model_runs m USING (run_id) WHERE m.kind = 'holdout'
"""


def multiseed_table(scores: DataFrame, holdout_runs: DataFrame) -> DataFrame:
    evaluated = M.evaluate(scores).join(holdout_runs.select("run_id", "model", "seed"), on="run_id", how="inner")
    return evaluated.select("model", "seed", "f1", "pr_auc", "tp", "fp", "fn")


def _multiseed_long(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = runs(spark, data_dir).where(F.col("kind") == "holdout")
    scores = distinct_scores(spark, data_dir).join(holdout.select("run_id"), on="run_id", how="left_semi")
    return multiseed_table(scores, holdout)


def multiseed_long(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """F1, average precision and error counts per (model, seed) of the holdout runs."""
    table = stored(spark, _multiseed_long(spark, data_dir), "multiseed")
    out = output_dir or new_output_dir(spark, "multiseed")
    write_table(table, f"{out}/multiseed_variance", sort_by=["seed", "model"])
    return table.orderBy("seed", _model_rank_of("model"))


MULTISEED_SUMMARY_SQL = f"""
WITH l AS ({MULTISEED_LONG_SQL})
SELECT model, avg(f1) AS f1_mean, stddev_pop(f1) AS f1_std, avg(pr_auc) AS pr_auc_mean,
  stddev_pop(pr_auc) AS pr_auc_std, avg(fp) AS fp_mean, stddev_pop(fp) AS fp_std
FROM l GROUP BY model
"""


def summarise_seeds(long: DataFrame) -> DataFrame:
    """Mean and population deviation over seeds of F1, average precision and false positives."""
    return long.groupBy("model").agg(
        F.avg("f1").alias("f1_mean"),
        F.stddev_pop("f1").alias("f1_std"),
        F.avg("pr_auc").alias("pr_auc_mean"),
        F.stddev_pop("pr_auc").alias("pr_auc_std"),
        F.avg(F.col("fp").cast("double")).alias("fp_mean"),
        F.stddev_pop(F.col("fp").cast("double")).alias("fp_std"),
    )


def multiseed_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    table = stored(spark, summarise_seeds(_multiseed_long(spark, data_dir)), "multiseed-summary")
    out = output_dir or new_output_dir(spark, "multiseed")
    write_table(table, f"{out}/multiseed_summary", sort_by=["model"])
    return table.orderBy(_model_rank_of("model"))


def _model_rank_of(column: str) -> F.Column:
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(order[F.col(column)], F.lit(len(MODEL_ORDER)))

