"""Small column expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``, or 0 when the denominator is 0 (ANSI-safe)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def hour_of_day(seconds: Column) -> Column:
    """``floor(seconds / 3600) mod 24`` in 0..23 (``pmod``, so -1 gives 23)."""
    return F.pmod(F.floor(seconds / F.lit(3600.0)), F.lit(24)).cast("int")


def log1p_amount(amount: Column) -> Column:
    """``ln(1 + x)``; NULL when ``x`` is NULL or at most -1."""
    return F.when(amount > F.lit(-1.0), F.log1p(amount))


def clean_feature_name(name: Column) -> Column:
    """Drop one leading ``num__``, then one leading ``cat__``."""
    return F.regexp_replace(F.regexp_replace(name, r"^num__", ""), r"^cat__", "")


def outcome_short(true_label: Column, predicted: Column) -> Column:
    """TP, TN, FP or FN from the true and predicted labels."""
    return (
        F.when((true_label == 1) & (predicted == 1), F.lit("TP"))
        .when((true_label == 0) & (predicted == 0), F.lit("TN"))
        .when((true_label == 0) & (predicted == 1), F.lit("FP"))
        .when((true_label == 1) & (predicted == 0), F.lit("FN"))
    )


def outcome_long(true_label: Column, probability: Column, cut: float = 0.5) -> Column:
    """Long outcome names where ``probability >= cut`` predicts fraud."""
    positive = probability >= F.lit(cut)
    return (
        F.when((true_label == 1) & positive, F.lit("True Positive"))
        .when((true_label == 0) & ~positive, F.lit("True Negative"))
        .when((true_label == 0) & positive, F.lit("False Positive"))
        .when((true_label == 1) & ~positive, F.lit("False Negative"))
    )


def equal_width_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Bin ``b`` in ``0 .. bins - 1`` with ``lo + b*w <= x < lo + (b+1)*w``; the top bin is closed.

    The first guess ``floor((x - lo) / w)`` is corrected by one step either
    way so that the bin agrees with the computed edges exactly.
    """
    guess = F.floor((x - lo) / width).cast("int")
    up = F.when(x >= lo + (guess + 1) * width, guess + 1).otherwise(guess)
    down = F.when(x < lo + up * width, up - 1).otherwise(up)
    return F.least(F.greatest(down, F.lit(0)), F.lit(bins - 1))
