"""Class counts and the weights that balance rare events.

* The baseline weighs a class by ``n / (2 n_class)``.
* Boosted trees weigh positives by ``negatives / max(positives, 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label"


def class_counts(train: DataFrame, label: str = LABEL) -> tuple[int, int]:
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(label).count().collect()}
    return counts.get(0, 0), counts.get(1, 0)


def balanced_weight(neg: int, pos: int, label: str = LABEL) -> Column:
    """``n / (2 n_class)`` for the row's class."""
    n = neg + pos
    w0 = n / (2.0 * neg) if neg else 0.0
    w1 = n / (2.0 * pos) if pos else 0.0
    return F.when(F.col(label) == 1, F.lit(w1)).otherwise(F.lit(w0))


def boosting_weight(neg: int, pos: int, label: str = LABEL) -> Column:
    """1 for negatives; ``negatives / max(positives, 1)`` for positives."""
    return F.when(F.col(label) == 1, F.lit(neg / max(pos, 1))).otherwise(F.lit(1.0))
