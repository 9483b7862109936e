"""Training set, position split, scaling laws and models that beat the mean predictor."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tracelake.operators import forest, ml
from tracelake.plans import models
from tracelake.session import fresh_dir
from tracelake.sources.tables import read_table


def test_too_few_rows_fail(spark, sf001):
    gold = read_table(spark, sf001, "feature_windows").limit(5)
    with pytest.raises(ml.NotEnoughRows):
        ml.ml_training_set(gold)


def test_group_split_laws(spark, sf001):
    sides = models.group_split(spark, sf001).collect()
    g = len(sides)
    assert sum(r["side"] == "test" for r in sides) == math.ceil(0.2 * g)
    again = {(r["latitude"], r["longitude"]): r["side"] for r in models.group_split(spark, sf001).collect()}
    assert again == {(r["latitude"], r["longitude"]): r["side"] for r in sides}
    rows = ml.training_rows(read_table(spark, sf001, "feature_windows").repartition(5))
    shuffled = {(r["latitude"], r["longitude"]): r["side"] for r in ml.group_split(rows).collect()}
    assert shuffled == again


def test_standardized_columns_have_mean_zero_and_unit_deviation(spark, sf001):
    z = models.standardize_features(spark, sf001)
    stats = z.agg(*[F.avg(f"z_{f}").alias(f"m_{f}") for f in ml.FEATURES],
                  *[F.stddev_pop(f"z_{f}").alias(f"s_{f}") for f in ml.FEATURES]).first()
    for f in ml.FEATURES:
        assert abs(stats[f"m_{f}"]) < 1e-9
        assert abs(stats[f"s_{f}"] - 1) < 1e-9 or abs(stats[f"s_{f}"]) < 1e-12


def _mean_baseline_rmse(spark, data_dir):
    rows = ml.training_rows(read_table(spark, data_dir, "feature_windows"))
    split = ml.split_rows(rows)
    mean = split.filter("side = 'train'").agg(F.avg("label")).first()[0]
    return split.filter("side = 'test'").agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]


def test_forest_beats_the_mean(spark, sf001):
    m = models.train_magnitude_forest(spark, sf001, params={"numTrees": 30, "maxDepth": 8}).first()
    assert m["n_train"] + m["n_test"] == m["n_samples"]
    assert 0 <= m["mae"] <= m["rmse"] and m["r2"] <= 1
    assert m["rmse"] < _mean_baseline_rmse(spark, sf001)
    kept = models.predict_scenario_risk(spark, sf001).collect()
    assert all(r["risk_pct"] >= 30 for r in kept)
    assert all(r["risk_label"] == ("high" if r["risk_pct"] >= 70 else "moderate" if r["risk_pct"] >= 40 else "low")
               for r in kept)
    counts = models.prediction_risk_counts(spark, sf001).first()
    assert counts["total"] == len(kept) and counts["high"] + counts["moderate"] <= counts["total"]


def test_branches_grow_the_same_wherever_they_start(spark):
    # Whole labels, so that sums do not depend on the order of rows.
    rows = spark.range(3000).select((F.col("id") % 71).cast("double").alias("a"), (F.col("id") * 7 % 13).cast("double").alias("b"),
                                    (F.col("id") % 71 * 3 + F.col("id") * 7 % 13 * 11 % 8 + F.hash("id") % 3).cast("double").alias("label"))
    grown = []
    for branch_rows in (100, 50_000):
        cuts, nodes = forest.grow(rows, ["a", "b"], 5, 9, 2, 5, 42, branch_rows)
        grown.append(sorted((r.tree, r.node, r.feature, r.cut if r.feature >= 0 else 0, round(r.value, 6)) for r in nodes.collect()))
    assert grown[0] == grown[1] and len(grown[0]) > 500 and max(node for _, node, *_ in grown[0]) < 1 << 10
    fitted = forest.Forest(cuts, nodes.toPandas()).predict(rows)
    assert fitted.agg(F.corr("label", "prediction")).first()[0] > 0.95


def test_a_forest_of_deep_trees_is_fitted_once_and_scores_all_sites(spark, sf001):
    path = fresh_dir(spark, "forest")
    m = models.train_magnitude_forest(spark, sf001, save_to=path).first()
    assert m["rmse"] < _mean_baseline_rmse(spark, sf001)
    fitted = ml.load_forest(spark, path)
    assert len(fitted.roots) == 300 and fitted.node.max() < 1 << 16
    assert models.predict_scenario_risk(spark, sf001, threshold=0.0, model_path=path).count() == models.scenario_sites(spark, sf001).count()


def test_risk_counts_use_the_forest_trained_before(spark, sf001, monkeypatch):
    models.train_magnitude_forest(spark, sf001, params={"numTrees": 20, "maxDepth": 6})
    monkeypatch.setattr(ml, "train_forest", None)
    kept = models.predict_scenario_risk(spark, sf001)
    assert models.prediction_risk_counts(spark, sf001).first()["total"] == kept.count() > 0


def test_a_stored_forest_scores_like_one_in_memory(spark, monkeypatch):
    rows = spark.range(2000).select((F.col("id") % 71).cast("double").alias("a"), (F.col("id") * 7 % 13).cast("double").alias("b"),
                                    (F.col("id") % 71 + F.hash("id") % 5).cast("double").alias("label"))
    cuts, nodes = forest.grow(rows, ["a", "b"], 25, 8, 2, 5, 42)
    nodes = spark.createDataFrame(nodes.toPandas(), forest.NODES)
    expected = forest.Forest(cuts, nodes.toPandas()).predict(rows).collect()
    monkeypatch.setattr(forest, "BLOCK_CELLS", 100)      # more than one block
    found = forest.StoredForest(cuts, nodes).predict(rows).collect()
    assert len(found) == 2000 and len({r.prediction for r in found}) > 100
    key = lambda r: (r.a, r.b, r.label)
    for x, y in zip(sorted(expected, key=key), sorted(found, key=key)):
        assert key(x) == key(y) and abs(x.prediction - y.prediction) < 1e-9
    assert forest.StoredForest(cuts, nodes).predict(rows.limit(0)).count() == 0


@pytest.mark.parametrize("job", [models.predict_scenario_risk, models.prediction_risk_counts])
def test_sites_are_scored_without_fetching_the_trees(spark, sf001, monkeypatch, job):
    models.train_magnitude_forest(spark, sf001, params={"numTrees": 20, "maxDepth": 6})

    def fetch(*_):
        raise AssertionError("the trees of a saved forest are not to be fetched")

    monkeypatch.setattr(type(spark.range(1)), "toPandas", fetch)
    assert job(spark, sf001).count() > 0


def test_network_gradients_match_finite_differences():
    import numpy as np
    rng = np.random.default_rng(0)
    params = ml.init_weights(3, layers=(4, 3), seed=1)
    x, y = rng.normal(size=(6, 3)), rng.normal(size=6)
    grads, _ = ml.gradients(params, x, y)
    eps = 1e-6
    for k in range(len(params)):
        idx = tuple(0 for _ in params[k].shape)
        bumped = [p.copy() for p in params]
        bumped[k][idx] += eps
        loss = lambda ps: 0.5 * ((ml.forward(ps, x)[0] - y) ** 2).sum()
        assert abs((loss(bumped) - loss(params)) / eps - grads[k][idx]) < 1e-4


def test_network_beats_the_mean_and_scores_sites(spark, sf001):
    m = models.train_magnitude_mlp(spark, sf001).first()
    assert m["model"] == "mlp" and m["n_train"] + m["n_test"] == m["n_samples"]
    assert 0 <= m["mae"] <= m["rmse"] and m["r2"] <= 1
    assert m["rmse"] < _mean_baseline_rmse(spark, sf001)
    kept = models.predict_scenario_risk(spark, sf001, model="mlp").collect()
    assert all(r["risk_pct"] >= 30 and r["magnitude"] >= 0 for r in kept)
