"""Coercion of a text or numeric fraud label to 0/1.

The mapping fails the whole job on the first value it cannot map, through
``raise_error`` inside the projection, so no separate validation pass over
the data is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Label spellings after trimming and lower-casing, and the class they mean.
POSITIVE_LABELS = ["1", "true", "yes", "fraud", "fraudulent"]
NEGATIVE_LABELS = ["0", "false", "no", "non-fraud", "legit"]

ACCEPTED = ", ".join(POSITIVE_LABELS + NEGATIVE_LABELS)


def normalise_label_text(c: Column) -> Column:
    """Strip white space (spaces, tabs, line breaks) at both ends and lower-case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def label_expr(df: DataFrame, target: str = "Class") -> Column:
    """Integer 0/1 label of ``target``; the job fails on any unmapped or NULL value."""
    dtype = df.schema[target].dataType
    c = F.col(target)
    fail = F.raise_error(F.concat(F.lit(f"No class for a label in column {target} (accepted: {ACCEPTED}); found: "), F.coalesce(c.cast("string"), F.lit("NULL"))))
    if isinstance(dtype, T.BooleanType):
        return F.when(c.isNull(), fail.cast("int")).otherwise(c.cast("int"))
    if isinstance(dtype, T.NumericType):
        return F.when(c.isin(0, 1), c.cast("int")).otherwise(fail.cast("int"))
    text = normalise_label_text(c.cast("string"))
    return (
        F.when(text.isin(POSITIVE_LABELS), F.lit(1))
        .when(text.isin(NEGATIVE_LABELS), F.lit(0))
        .otherwise(fail.cast("int"))
    )


def with_label(df: DataFrame, target: str = "Class", name: str = "label") -> DataFrame:
    """Append the coerced label as ``name`` (the target column stays).

    The filter drops no row: it makes the check run even where nothing reads the label.
    """
    return df.withColumn(name, label_expr(df, target)).where(F.col(name).isNotNull())
