"""Intermediate tables in the shared folder of the session.

A table written there cuts the lineage of what follows: when an executor is
lost, later stages read the files again and nothing before them reruns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rare_events.session import checkpoint_dir


class Scratch:
    """A fresh folder for the intermediate tables of one job."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def keep(self, frame: DataFrame, name: str) -> DataFrame:
        """Write ``frame`` and return it read back."""
        path = f"{self.folder}/{name}-{len(self._made)}"
        frame.write.parquet(path)
        self._made.add(path)
        back = self.spark.read.schema(frame.schema).parquet(path)
        back._scratch_path = path
        return back

    def drop(self, frame: DataFrame) -> None:
        """Delete a table that :meth:`keep` returned, once nothing reads it any more."""
        path = getattr(frame, "_scratch_path", None)
        if path in self._made:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)
            self._made.add(f"{path} (deleted)")
