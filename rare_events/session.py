"""Session helpers: building a session, checkpoint and output folders.

Jobs never pick a machine-local folder on a cluster.  The folder used to cut
lineage and to write outputs comes from ``spark.checkpoint.dir`` (or
``rare_events.output.dir`` for outputs).  Only when nothing is set and the
session runs in local mode do we create one ourselves.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "rare_events.output.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "rare_events",
    shuffle_partitions: int = 8,
    extra: dict | None = None,
) -> SparkSession:
    """A session configured for these jobs: AQE on, UTC, Arrow, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` / the context.  If none is set and the
    session is local, a fresh folder is created and registered; on a cluster
    an unset folder is an error, because a machine-local one would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder"
            )
        conf_dir = tempfile.mkdtemp(prefix="rare-events-ckpt-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``rare_events.output.dir`` or under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(os.path.dirname(base), "rare_events_outputs")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` (never reused, never cleared)."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the checkpoint folder and read back.

    For rows that several passes read: they are computed once, each pass reads only
    its columns, and a lost executor takes nothing with it.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
