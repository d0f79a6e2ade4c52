"""Model jobs: anomaly scores, the three classifiers, importances, explanations.

A :class:`TrainingRun` holds the seeded split, the fitted chain and the
prepared (feature, anomaly and hybrid vector) rows of one data folder and
configuration.  Fitting is the expensive part, so runs are kept per
(session, folder, configuration) and every job that needs the hybrid model
reuses the same fit.  Prepared rows are persisted (memory and disk); they
are a deterministic function of the input, so a lost partition is simply
recomputed.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rare_events.config import RunConfig
from rare_events.functions.columns import clean_feature_name
from rare_events.operators import anomaly, classifiers, explain, features, splitting, trees
from rare_events.operators.boosting import SecondOrderModel, SecondOrderParams, TrainingSet, fit_boosters
from rare_events.operators.chain import FittedChain
from rare_events.operators.forest import ForestParams, fit_random_forest
from rare_events.operators.linear import fit_newton_logistic
from rare_events.plans import preparation as P
from rare_events.session import new_output_dir, stored
from rare_events.sources.sinks import write_table
from rare_events.sources.tables import table_version
from rare_events.workers import ship_package

DEFAULT = RunConfig()
BOOSTED = ("ablation", "hybrid")
_RUNS: dict = {}
_LOCK = threading.Lock()


@dataclass
class TrainingRun:
    spark: SparkSession
    data_dir: str
    config: RunConfig
    boosting: SecondOrderParams
    split: DataFrame
    prepared: DataFrame
    chain: FittedChain
    saved: dict[str, str] = field(default_factory=dict)  # folders of what was saved from this run
    _models: dict = field(default_factory=dict)
    _lock: threading.RLock = field(default_factory=threading.RLock)

    @property
    def train(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.prepared.where(F.col("split") == "test")

    def model(self, name: str):
        """Fit (once) and return ``baseline``, ``ablation``, ``hybrid``, ``forest`` or ``hybrid_forest``."""
        with self._lock:
            if name not in self._models:
                self._fit(name)
            model = self._models[name]
        if name in ("baseline", "ablation", "hybrid"):
            setattr(self.chain, name, model)
        return model

    def _fit(self, name: str) -> None:
        if name == "baseline":
            weight = classifiers.balanced_weight(*self.class_counts())
            self._models[name] = fit_newton_logistic(self.train, "features", "label", weight, lam=1.0)
        elif name in BOOSTED:
            self.grow_boosters((name,))
        elif name in ("forest", "hybrid_forest"):
            self._models[name] = fit_random_forest(TrainingSet(self.train, model_column(name)), ForestParams(seed=self.config.seed))
        else:
            raise KeyError(name)

    def grow_boosters(self, names: tuple[str, ...] = BOOSTED) -> None:
        """Fit those of the named boosters that are still missing, side by side."""
        with self._lock:
            missing = [name for name in names if name not in self._models]
            if missing:
                self._models |= zip(missing, self.boosters(self.boosting, tuple(map(model_column, missing))))

    def class_counts(self) -> tuple[int, int]:
        if "class_counts" not in self._models:
            self._models["class_counts"] = classifiers.class_counts(self.train)
        return self._models["class_counts"]

    def training_set(self, column: str) -> TrainingSet:
        """The train rows with the weights that boosted trees use."""
        return TrainingSet(self.train, column, weight=classifiers.boosting_weight(*self.class_counts()))

    def boosters(self, params: SecondOrderParams, columns: tuple[str, ...]) -> list[SecondOrderModel]:
        return fit_boosters([self.training_set(c) for c in columns], [(i, params) for i in range(len(columns))])

    def fitted_chain(self) -> FittedChain:
        self.grow_boosters()
        for name in ("baseline", "ablation", "hybrid"):
            self.model(name)
        return self.chain

    def scored_test(self, name: str) -> DataFrame:
        """Test rows with ``predicted_probability`` and ``predicted_label`` of one model."""
        model = self.model(name)
        if name == "baseline":
            return model.transform(self.test, "features")
        return model.predict(self.test, model_column(name))


def model_column(name: str) -> str:
    """The feature column a model reads."""
    return "hybrid_features" if name.startswith("hybrid") else "features"


def build_run(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT, boosting: SecondOrderParams | None = None,
              rows: DataFrame | None = None, split: DataFrame | None = None) -> TrainingRun:
    """Split, fit the preprocessing and the forest on train rows, and prepare both parts.

    ``rows`` are labelled rows to split; ``split`` are rows whose ``split`` column is already drawn.
    """
    ship_package(spark)
    boosting = boosting or SecondOrderParams(seed=config.seed)
    if split is None and rows is None:
        split = P.split_rows(spark, data_dir, config)
    elif split is None:
        split = stored(spark, splitting.stratified_split(rows, "label", config.test_size, config.seed), "split")
    train = split.where(F.col("split") == "train")
    feats = features.fit_features(train, config.feature_drop, config.amount_column, config.time_column)
    processed_train = feats.transform(train)
    forest = anomaly.fit_isolation_forest(
        processed_train, "features", config.forest_trees, config.forest_max_samples, config.seed
    )
    chain = FittedChain(config, feats, forest, 0.5)
    if config.contamination != "auto":
        scored_train = chain.prepare(spark, train)
        chain.flag_threshold = anomaly.score_threshold(scored_train, config.contamination)
    prepared = chain.prepare(spark, split).persist(StorageLevel.MEMORY_AND_DISK)
    prepared.count()
    return TrainingRun(spark, data_dir, config, boosting, split, prepared, chain)


def training_run(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                 boosting: SecondOrderParams | None = None) -> TrainingRun:
    """The shared run of this session, folder and configuration.

    Built on first use, and again when the transactions have changed since.
    """
    key = (spark.sparkContext.applicationId, data_dir, repr(config), repr(boosting))
    version = table_version(spark, data_dir, "card_transactions")
    with _LOCK:
        built, run = _RUNS.get(key, (None, None))
        if built != version:
            if run is not None:
                run.prepared.unpersist()
            run = build_run(spark, data_dir, config, boosting)
            _RUNS[key] = (version, run)
    return run


def release_runs() -> None:
    """Forget all shared runs and free the rows they hold."""
    with _LOCK:
        for _, run in _RUNS.values():
            run.prepared.unpersist()
        _RUNS.clear()


# ---------------------------------------------------------------- jobs


def anomaly_scores(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Isolation-forest score and flag of every deduplicated row (fitted on train rows)."""
    run = training_run(spark, data_dir, config)
    return run.prepared.select("txn_id", "split", "anomaly_score", "anomaly_flag")


def logistic_baseline_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Coefficients of the balanced logistic regression fitted on all deduplicated rows."""
    ship_package(spark)
    rows = stored(spark, P.labelled(spark, data_dir, config), "labelled")
    feats = features.fit_features(rows, config.feature_drop, config.amount_column, config.time_column)
    data = feats.transform(rows).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    neg, pos = classifiers.class_counts(data)
    model = fit_newton_logistic(data, "features", "label", classifiers.balanced_weight(neg, pos), lam=1.0)
    data.unpersist()
    out = list(zip(feats.feature_names, model.coefficients)) + [("(intercept)", model.intercept)]
    return spark.createDataFrame(out, "feature string, coefficient double")


def _predictions(run: TrainingRun, name: str) -> DataFrame:
    return run.scored_test(name).select("txn_id", "predicted_probability", "predicted_label")


def boosted_trees_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Test predictions of the class-weighted boosted trees without anomaly features."""
    return _predictions(training_run(spark, data_dir, config), "ablation")


def random_forest_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Test predictions of the balanced random forest."""
    return _predictions(training_run(spark, data_dir, config), "forest")


def _hybrid_predictions(run: TrainingRun, name: str, out: str) -> DataFrame:
    """Test predictions of a hybrid model with its anomaly columns; the chain that ends in it is saved."""
    scored = run.scored_test(name)
    chain = replace(run.chain, hybrid=run.model(name))
    chain.save(run.spark, f"{out}/chain")
    return scored.select(
        "txn_id", "predicted_probability", "predicted_label", "anomaly_score", "anomaly_flag",
        F.lit(chain.hybrid_label()).alias("model_label"),
    )


def hybrid_model_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                     output_dir: str | None = None) -> DataFrame:
    """Test predictions of the boosted hybrid model, with anomaly columns; the fitted chain is saved."""
    return _hybrid_predictions(training_run(spark, data_dir, config), "hybrid", output_dir or new_output_dir(spark, "hybrid_model"))


def hybrid_forest_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                      output_dir: str | None = None) -> DataFrame:
    """Test predictions of the hybrid model whose classifier is the random forest; the fitted chain is saved."""
    return _hybrid_predictions(training_run(spark, data_dir, config), "hybrid_forest", output_dir or new_output_dir(spark, "hybrid_forest"))


def importance_frame(spark: SparkSession, names: list[str], values) -> DataFrame:
    rows = [(n, float(v)) for n, v in zip(names, values)]
    frame = spark.createDataFrame(rows, "feature string, importance double")
    return frame.select(clean_feature_name(F.col("feature")).alias("feature"), "importance")


def gain_importance(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                    output_dir: str | None = None) -> DataFrame:
    """Normalised mean split gain of every hybrid-model feature, highest first; written as CSV."""
    run = training_run(spark, data_dir, config)
    ens = run.model("hybrid").ensemble
    table = importance_frame(spark, run.chain.hybrid_feature_names, trees.gain_importance(ens))
    out = output_dir or new_output_dir(spark, "importance")
    table = table.orderBy(F.col("importance").desc(), "feature")
    write_table(table, f"{out}/hybrid_feature_importance")
    return table


def tree_shap_values(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                     sample_size: int | None = None) -> DataFrame:
    """Per-row, per-feature TreeSHAP values of the hybrid model's log-odds on test rows."""
    from rare_events.operators.splitting import capped_sample

    run = training_run(spark, data_dir, config)
    ens = run.model("hybrid").ensemble
    rows = capped_sample(run.test, sample_size, config.seed)
    long = trees.shap_rows(spark, ens, rows, "hybrid_features")
    names = spark.createDataFrame(list(enumerate(run.chain.hybrid_feature_names)), "feature_index int, feature string")
    # One row per feature: a bounded side.
    return long.join(F.broadcast(names), "feature_index").select("txn_id", "feature", "shap_value", "feature_value")


def permutation_importance(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT, repeats: int = 5,
                           sample_size: int | None = None) -> DataFrame:
    """Mean and spread of the hybrid model's AP drop when one feature is permuted among test rows."""
    from rare_events.operators.splitting import capped_sample

    run = training_run(spark, data_dir, config)
    model = run.model("hybrid")
    rows = capped_sample(run.test, sample_size, config.seed)
    names = run.chain.hybrid_feature_names

    def score(df: DataFrame) -> DataFrame:
        return model.predict(df, "hybrid_features")

    used = [i for i, gain in enumerate(trees.gain_importance(model.ensemble)) if gain > 0]
    imp = explain.permutation_importance(rows, score, "hybrid_features", used, repeats, config.seed)
    lookup = spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")
    # A feature that the model never reads has no effect.
    out = lookup.join(imp, "feature_index", "left").select(
        "feature", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("importance_mean", "importance_std")]
    )
    return out.orderBy(F.col("importance_mean").desc(), "feature")


def pca_projection(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT) -> DataFrame:
    """Every deduplicated row projected on the two leading principal components of the processed rows."""
    ship_package(spark)
    rows = stored(spark, P.labelled(spark, data_dir, config), "labelled")
    feats = features.fit_features(rows, config.feature_drop, config.amount_column, config.time_column)
    data = feats.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    mean, comps, _ = explain.fit_pca(data, "features", 2)
    return data.select(
        "txn_id", "label",
        explain.project(F.col("features"), mean, comps[0]).alias("pc1"),
        explain.project(F.col("features"), mean, comps[1]).alias("pc2"),
    )


def regularised_boosting_fit(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT,
                             params=None) -> DataFrame:
    """Test predictions of the second-order booster with leaf regularisation and minimum child weight."""
    run = training_run(spark, data_dir, config)
    params = params or SecondOrderParams(seed=config.seed)
    if params == run.boosting:
        return _predictions(run, "ablation")
    with run._lock:
        if params not in run._models:
            run._models[params] = run.boosters(params, ("features",))[0]
        model = run._models[params]
    return model.predict(run.test, "features").select("txn_id", "predicted_probability", "predicted_label")


SMOTE_COLUMNS = [f"V{i}" for i in range(1, 29)] + ["Amount"]


def smote_oversample(spark: SparkSession, data_dir: str, config: RunConfig = DEFAULT, fold: int = 0) -> DataFrame:
    """Fold ``fold``'s fitting rows as scaled V1..V28, Amount vectors, plus SMOTE rows up to class balance."""
    from rare_events.operators.features import fit_array_scaler, medians_frame, scale_array
    from rare_events.operators.resample import smote

    ship_package(spark)
    train = P.split_rows(spark, data_dir, config).where(F.col("split") == "train")
    folds = splitting.stratified_folds(train, "label", 3, config.seed)
    fitting = folds.where(F.col("fold") != fold).persist(StorageLevel.MEMORY_AND_DISK)
    medians = {r["column"]: r["median"] for r in medians_frame(fitting, SMOTE_COLUMNS).collect()}
    filled = fitting.select(
        "_rid", "txn_id", "label",
        F.array(*[F.coalesce(F.col(c), F.lit(medians[c])) for c in SMOTE_COLUMNS]).alias("raw"),
    )
    means, scales = fit_array_scaler(filled, "raw")
    scaled = filled.select("_rid", "txn_id", "label", scale_array(F.col("raw"), means, scales).alias("features"))
    out = smote(scaled, "features", "label", "_rid", 5, config.seed, carry=("txn_id",))
    return out.select("txn_id", "label", "synthetic", "features")
