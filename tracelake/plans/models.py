"""Magnitude-model jobs: training set, split, scaling, training, scenario scoring.

Fitted models are saved under the shared folder; scoring jobs load the
saved model.  Training jobs save to ``save_to`` if given, and scoring jobs of any
application load from ``model_path``.  Without a path, a model trained on a data
folder is reused by later scoring jobs of the same application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracelake.operators import ml
from tracelake.session import fresh_dir
from tracelake.sources.tables import read_table

_SAVED: dict[tuple[str, str, str], str] = {}


def _rows(spark, data_dir):
    return ml.ml_training_set(read_table(spark, data_dir, "feature_windows"))


def ml_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable windows with seven features and the magnitude label (fails under 10 rows)."""
    return _rows(spark, data_dir).select("station", "window_start", *ml.FEATURES, "label")


def group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of every measurement position (a fifth held out, seed 42)."""
    return ml.group_split(_rows(spark, data_dir), 0.2, 42)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features scaled by the whole training set's mean and population deviation."""
    rows = _rows(spark, data_dir)
    z = ml.standardize(rows, ml.fit_scaler(rows))
    return z.select("station", "latitude", "longitude", "depth", "window_start",
                    *[f"z_{f}" for f in ml.FEATURES])


def _split(spark, data_dir):
    """Training rows split by position, persisted: fitting, counting and scoring all reuse them."""
    rows = _rows(spark, data_dir)
    split = ml.split_rows(rows, 0.2, 42).persist()
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    return split, train, test


def train_magnitude_forest(spark: SparkSession, data_dir: str, params: dict | None = None,
                           save_to: str | None = None) -> DataFrame:
    """Fit the forest on training positions, save it, and return held-out metrics."""
    split, train, test = _split(spark, data_dir)
    try:
        path = save_to or fresh_dir(spark, "forest-model")
        model = ml.train_forest(train, path, params)
        _SAVED[(spark.sparkContext.applicationId, data_dir, "forest")] = path
        n_train, n_test = split.agg(F.count_if(F.col("side") == "train"), F.count_if(F.col("side") == "test")).first()
        metrics = ml.regression_metrics(model.predict(test), "forest", n_train + n_test, n_train, n_test)
        out = fresh_dir(spark, "forest-metrics")
        metrics.write.parquet(out)
    finally:
        split.unpersist()
    return spark.read.parquet(out)


def train_magnitude_mlp(spark: SparkSession, data_dir: str, save_to: str | None = None) -> DataFrame:
    """Fit the dense network on standardised training rows, save weights and scaler, return metrics."""
    split, train, test = _split(spark, data_dir)
    try:
        scaler = ml.fit_scaler(train)
        cols = [f"z_{f}" for f in ml.FEATURES]
        params, info = ml.train_mlp(ml.standardize(train, scaler), cols)
        base = save_to or fresh_dir(spark, "mlp-model")
        ml.weights_table(spark, params).write.parquet(f"{base}/weights")
        scale_rows = [(f, mu, sd) for f, (mu, sd) in scaler.items()] + [
            ("label", info["target_mean"], info["target_std"])]
        spark.createDataFrame(scale_rows, "feature string, mean double, std double").write.parquet(
            f"{base}/scaler")
        _SAVED[(spark.sparkContext.applicationId, data_dir, "mlp")] = base
        n_train, n_test = train.count(), test.count()
        scored = ml.mlp_predict(ml.standardize(test, scaler).select(*cols, "label"), params, cols,
                                target_mean=info["target_mean"], target_std=info["target_std"])
        metrics = ml.regression_metrics(scored, "mlp", n_train + n_test, n_train, n_test)
        out = fresh_dir(spark, "mlp-metrics")
        metrics.write.parquet(out)
    finally:
        split.unpersist()
    return spark.read.parquet(out)


def load_forest(spark: SparkSession, data_dir: str, model_path: str | None = None):
    key = (spark.sparkContext.applicationId, data_dir, "forest")
    if not model_path and key not in _SAVED:
        train_magnitude_forest(spark, data_dir)
    return ml.stored_forest(spark, model_path or _SAVED[key])


def load_mlp(spark: SparkSession, data_dir: str, model_path: str | None = None):
    key = (spark.sparkContext.applicationId, data_dir, "mlp")
    if not model_path and key not in _SAVED:
        train_magnitude_mlp(spark, data_dir)
    base = model_path or _SAVED[key]
    params = ml.weights_from_rows(spark.read.parquet(f"{base}/weights").collect())
    scaler = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{base}/scaler").collect()}
    return params, scaler


def scenario_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sites of the feature layer at noon on 15 June 2010."""
    return ml.scenario_sites(read_table(spark, data_dir, "feature_windows"), 2010, 6, 15, 12)


def predict_scenario_risk(spark: SparkSession, data_dir: str, model: str = "forest",
                          threshold: float = 0.3, model_path: str | None = None) -> DataFrame:
    """Score every scenario site with the saved model; keep sites at or above the risk threshold."""
    sites = ml.scenario_sites(read_table(spark, data_dir, "feature_windows"))
    if model == "forest":
        scored = load_forest(spark, data_dir, model_path).predict(sites)
    else:
        params, scaler = load_mlp(spark, data_dir, model_path)
        cols = [f"z_{f}" for f in ml.FEATURES]
        mu_y, sd_y = scaler.pop("label")
        scored = ml.mlp_predict(ml.standardize(sites, scaler), params, cols, target_mean=mu_y, target_std=sd_y)
    return ml.risk_from_predictions(scored, threshold)


def prediction_risk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, high and moderate counts of the kept scenario sites."""
    return ml.prediction_risk_counts(predict_scenario_risk(spark, data_dir))
