"""Exact-repeat removal and profiling of a labelled table.

Repeats are rows equal in every column (NULL equals NULL; NaN was turned
into NULL on entry).  One ``groupBy(all columns).count()`` serves dedup,
the repeat count and the profile, with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rare_events.functions.hashing import row_key
from rare_events.functions.labels import label_expr


def dedup_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, with the input's columns and types."""
    return df.dropDuplicates()


def with_row_key(df: DataFrame, columns: list[str] | None = None, name: str = "_rid") -> DataFrame:
    """Append a 64-bit content key of the row (NULL-aware), the seed of every random draw."""
    return df.withColumn(name, row_key(columns or df.columns))


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Distinct rows with ``_copies``, the number of input rows equal to each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """``rows`` (input rows) and ``duplicate_rows`` (input rows minus distinct rows)."""
    grouped = distinct_with_counts(df)
    return grouped.agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
    )


def profile(df: DataFrame, target: str = "Class") -> DataFrame:
    """Profile of the deduplicated table.

    ``rows``, ``columns`` (all input columns), ``positive_class_rate``,
    ``missing_values_total`` (NULL cells of distinct rows) and
    ``duplicate_rows_removed``; the label must map for every row.
    """
    grouped = distinct_with_counts(df)
    nulls = sum((F.col(c).isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    label = label_expr(grouped, target)
    return grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(df.columns)).cast("bigint").alias("columns"),
        F.avg(label.cast("double")).alias("positive_class_rate"),
        F.sum(nulls).cast("bigint").alias("missing_values_total"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows_removed"),
    )


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)


def role_of(dtype: T.DataType) -> str:
    """'numeric' for integer, floating, decimal and boolean types, else 'categorical'."""
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        raise TypeError(f"nested type {dtype.simpleString()} cannot be a feature")
    return "numeric" if isinstance(dtype, NUMERIC_TYPES) else "categorical"
