"""Calibration against the max-min formula over all ranges of scores."""

from __future__ import annotations

import numpy as np

from rare_events.plans import calibration


def max_min(rows, positives):
    n, p = np.concatenate([[0], np.cumsum(rows)]), np.concatenate([[0], np.cumsum(positives)])
    share = lambda a, b: (p[b + 1] - p[a]) / (n[b + 1] - n[a])
    m = len(rows)
    return [max(min(share(a, b) for b in range(i, m)) for a in range(i + 1)) for i in range(m)]


def test_calibration_is_the_closest_rising_function(spark):
    rng = np.random.default_rng(2)
    runs = {}
    for run in range(4):
        scores = np.unique(np.concatenate([[0.0, 1.0], rng.random(60).round(3)]))
        rows = rng.integers(1, 9, len(scores))
        # Made-up runs: three follow the score, one has no positives.
        runs[run] = scores, rows, rng.binomial(rows, scores if run else 0 * scores)
    table = [(run, float(s), int(n), int(p)) for run, values in runs.items() for s, n, p in zip(*values)]
    counts = spark.createDataFrame(table, "run_id long, score double, rows long, positives long").repartition(5)
    got = {(r["run_id"], r["score"]): r["calibrated"] for r in calibration.calibrate(counts).collect()}
    assert len(got) == len(table)
    for run, (scores, rows, positives) in runs.items():
        assert np.allclose([got[run, s] for s in scores], max_min(rows, positives))


def test_job_keeps_the_number_of_frauds(spark, odd):
    table = calibration.probability_calibration_fit(spark, odd).toPandas()
    sums = (table.calibrated_probability * table.rows).groupby(table.run_id).sum()
    assert np.allclose(sums, table.positives.groupby(table.run_id).sum())
    assert (table.sort_values(["run_id", "predicted_probability"]).groupby("run_id").calibrated_probability.diff().fillna(0) >= 0).all()
