"""The fitted scoring chain: preprocessing, anomaly forest and three classifiers.

Every stage is fitted on the training split only and can be saved and loaded
again, so raw rows are scored later without refitting anything:

* ``features``  - :class:`FeatureModel` (amount/hour statistics, medians,
  means, scales, modes, categories), saved as one JSON document;
* ``forest``    - :class:`IsolationForestModel` node table (Parquet) and
  its flag threshold;
* ``baseline``  - balanced logistic regression (:class:`LinearModel`);
* ``ablation``  - class-weighted boosted trees on the processed features;
* ``hybrid``    - boosted trees or a random forest on the features plus the
  anomaly score and flag (appended last, unscaled); trees are saved as node tables.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rare_events.config import RunConfig
from rare_events.operators import anomaly
from rare_events.operators.features import FeatureModel
from rare_events.operators.linear import LinearModel
from rare_events.operators.trees import TreeClassifier

HYBRID_EXTRA = ["anomaly_score", "anomaly_flag"]
TREE_STAGES = ("ablation", "hybrid")


def hybrid_vector(features: Column, score: Column, flag: Column) -> Column:
    return F.concat(features, F.array(score.cast("double"), flag.cast("double")))


@dataclass
class FittedChain:
    config: RunConfig
    features: FeatureModel
    forest: anomaly.IsolationForestModel
    flag_threshold: float
    baseline: LinearModel | None = None
    ablation: TreeClassifier | None = None
    hybrid: TreeClassifier | None = None

    @property
    def feature_names(self) -> list[str]:
        return self.features.feature_names

    @property
    def hybrid_feature_names(self) -> list[str]:
        return [*self.features.feature_names, *HYBRID_EXTRA]

    @property
    def hybrid_source_columns(self) -> list[str]:
        """The column that each hybrid feature was made from."""
        categories = [s.name for s in self.features.categorical for _ in s.values]
        return [*(s.name for s in self.features.numeric), *categories, *HYBRID_EXTRA]

    def hybrid_label(self) -> str:
        return "Hybrid IsolationForest + " + self.hybrid.name

    def prepare(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Append ``features``, ``anomaly_score``, ``anomaly_flag`` and ``hybrid_features``."""
        out = self.features.transform(rows)
        out = out.withColumn("anomaly_score", self.forest.score_column(spark, F.col("features")))
        out = out.withColumn("anomaly_flag", (F.col("anomaly_score") > F.lit(self.flag_threshold)).cast("int"))
        return out.withColumn(
            "hybrid_features", hybrid_vector(F.col("features"), F.col("anomaly_score"), F.col("anomaly_flag"))
        )

    def score_hybrid(self, prepared: DataFrame) -> DataFrame:
        return self.hybrid.predict(prepared, "hybrid_features")

    # ------------------------------------------------------------ persistence

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            "config": {k: v for k, v in self.config.__dict__.items() if k != "extra"},
            "flag_threshold": self.flag_threshold,
            "has_baseline": self.baseline is not None,
            "tree_stages": [name for name in TREE_STAGES if getattr(self, name) is not None],
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{path}/chain"
        )
        self.features.save(spark, f"{path}/features")
        self.forest.save(spark, f"{path}/forest")
        if self.baseline is not None:
            self.baseline.save(spark, f"{path}/baseline")
        for name in meta["tree_stages"]:
            getattr(self, name).save(spark, f"{path}/{name}")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "FittedChain":
        meta = json.loads(spark.read.text(f"{path}/chain").first()["value"])
        cfg = dict(meta["config"])
        cfg["drop_columns"] = tuple(cfg["drop_columns"])
        chain = FittedChain(
            config=RunConfig(**cfg),
            features=FeatureModel.load(spark, f"{path}/features"),
            forest=anomaly.IsolationForestModel.load(spark, f"{path}/forest"),
            flag_threshold=float(meta["flag_threshold"]),
        )
        if meta.get("has_baseline"):
            chain.baseline = LinearModel.load(spark, f"{path}/baseline")
        for name in meta["tree_stages"]:
            setattr(chain, name, TreeClassifier.load(spark, f"{path}/{name}"))
        return chain
