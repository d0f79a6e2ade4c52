"""Readers of the input tables.

Tables of logged runs have a declared schema.  Transactions keep the columns and
types of their own file, whatever these are; :func:`import_csv` turns a headed CSV
file into such a table once, so that later jobs read only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

V_COLUMNS = [f"V{i}" for i in range(1, 29)]

TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("Time", T.DoubleType()),
        *[T.StructField(name, T.DoubleType()) for name in V_COLUMNS],
        T.StructField("Amount", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("card_present", T.BooleanType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("Class", T.StringType()),
    ]
)

PARAMS_TYPE = T.StructType(
    [
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("subsample", T.DoubleType()),
        T.StructField("colsample_bytree", T.DoubleType()),
        T.StructField("reg_lambda", T.DoubleType()),
        T.StructField("min_child_weight", T.IntegerType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("model_label", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("search_id", T.IntegerType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("params", PARAMS_TYPE),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("trained_ts", T.TimestampType()),
    ]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("true_label", T.IntegerType()),
        T.StructField("predicted_label", T.IntegerType()),
        T.StructField("predicted_probability", T.DoubleType()),
        T.StructField("anomaly_score", T.DoubleType()),
        T.StructField("anomaly_flag", T.IntegerType()),
        T.StructField("scored_ts", T.TimestampType()),
    ]
)

FEATURE_IMPORTANCES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
    ]
)

SHAP_VALUES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("feature", T.StringType()),
        T.StructField("shap_value", T.DoubleType()),
        T.StructField("feature_value", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "feature_importances": FEATURE_IMPORTANCES_SCHEMA,
    "shap_values": SHAP_VALUES_SCHEMA,
}

# Text values read as missing, exactly as written (case and white space kept).
MISSING_MARKERS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir``, with its declared schema if it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple:
    """Row count and last change of a table's files: differs once the table has been rewritten."""
    files = spark.read.parquet(table_path(data_dir, name)).select("_metadata.file_modification_time")
    return tuple(files.agg(F.count(F.lit(1)), F.max("file_modification_time")).first())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into NULL, the one missing marker of the jobs."""
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            exprs.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def null_missing_markers(df: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Turn text cells equal to a missing marker into NULL (exact match)."""
    markers = MISSING_MARKERS if markers is None else markers
    exprs = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            exprs.append(F.when(c.isin(markers), F.lit(None)).otherwise(c).alias(field.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def require_column(df: DataFrame, column: str) -> None:
    if column not in df.columns:
        raise KeyError(f"no column {column} to take labels from; the table has {', '.join(df.columns)}")


def clean_input(df: DataFrame, target: str = "Class") -> DataFrame:
    """Check the target exists, then NaN and missing-marker text become NULL."""
    require_column(df, target)
    return null_missing_markers(nan_to_null(df))


WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$"


def _text_type(c: Column) -> Column:
    """The narrowest type name that every non-null text of the column fits; dates stay text."""
    def all_fit(fits: Column) -> Column:
        return F.count_if(c.isNotNull() & ~fits) == 0

    return (
        F.when(F.count(c) == 0, "string")
        .when(all_fit(c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull()), "bigint")
        .when(all_fit(c.rlike(NUMBER)), "double")
        .when(all_fit(F.lower(c).isin("true", "false")), "boolean")
        .otherwise("string")
    )


def _breaks_in_fields(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may hold a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """A headed CSV file with its own columns, typed by their values; missing markers become NULL.

    Text is kept as it stands, quoted line breaks included.  Only files that have
    such breaks are read by one task each; all others are split.  Dots in column
    names become underscores, since Spark reads them as field access.  A missing
    ``target`` column fails before any value is read.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", _breaks_in_fields(spark, path))
    raw = reader.csv(path)
    text = null_missing_markers(raw.toDF(*[c.replace(".", "_") for c in raw.columns]))
    if target is not None:
        require_column(text, target)
    types = text.agg(*[_text_type(F.col(c)).alias(c) for c in text.columns]).first()
    return text.select(*[F.col(c).cast(types[c]).alias(c) for c in text.columns])


def import_csv(spark: SparkSession, path: str, data_dir: str, target: str | None = None) -> None:
    """Write a CSV file as the labelled table of ``data_dir``; fails if there is one already."""
    read_csv(spark, path, target).write.parquet(table_path(data_dir, "card_transactions"))


def load_transactions(spark: SparkSession, data_dir: str, target: str = "Class") -> DataFrame:
    """The raw labelled transactions with missing markers turned into NULL."""
    return clean_input(read_table(spark, data_dir, "card_transactions"), target)
