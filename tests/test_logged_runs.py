"""Jobs over logged runs and scores, compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from rare_events.plans import logged_runs as L

CASES = [
    ("outcome_labels", L.outcome_labels, L.OUTCOME_LABELS_SQL),
    ("confusion_matrix", L.confusion_matrix, L.CONFUSION_MATRIX_SQL),
    ("precision_recall_f1", L.precision_recall_f1, L.PRECISION_RECALL_F1_SQL),
    ("classification_report", L.classification_report, L.CLASSIFICATION_REPORT_SQL),
    ("pr_curve", L.pr_curve, L.PR_CURVE_SQL),
    ("average_precision", L.average_precision, L.AVERAGE_PRECISION_SQL),
    ("roc_auc", L.roc_auc, L.ROC_AUC_SQL),
    ("threshold_sweep", L.threshold_sweep, L.THRESHOLD_SWEEP_SQL),
    ("evaluate_all_runs", L.evaluate_all_runs, L.EVALUATE_ALL_RUNS_SQL),
    ("score_histogram", L.score_histogram, L.SCORE_HISTOGRAM_SQL),
    ("anomaly_flag_threshold", L.anomaly_flag_threshold, L.ANOMALY_FLAG_THRESHOLD_SQL),
    ("multiseed_long", L.multiseed_long, L.MULTISEED_LONG_SQL),
    ("multiseed_summary", L.multiseed_summary, L.MULTISEED_SUMMARY_SQL),
    ("model_comparison", L.model_comparison, L.MODEL_COMPARISON_SQL),
    ("metric_comparison_long", L.metric_comparison_long, L.METRIC_COMPARISON_LONG_SQL),
    ("outcome_counts", L.outcome_counts, L.OUTCOME_COUNTS_SQL),
    ("export_run_predictions", L.export_run_predictions, L.EXPORT_RUN_PREDICTIONS_SQL),
    ("cv_results_table", L.cv_results_table, L.CV_RESULTS_TABLE_SQL),
    ("best_trial", L.best_trial, L.BEST_TRIAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)
