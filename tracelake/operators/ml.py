"""Magnitude regression: training set, position split, scaling, models, scenario scoring.

Training rows never leave the executors.  The forest (see ``forest``) has
deep trees with small leaves, for which Spark ML's full histogram of every node
costs far more than the rows.  The dense network (Spark ML has no MLP regressor) is trained data-parallel in rounds: the current weights travel
with the task, each partition runs a few local epochs of minibatch Adam on
its rows, and Spark averages the weights by row count.  Only one averaged vector
of weights reaches the driver in each round.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions import scoring
from tracelake.operators import forest
from tracelake.operators.forest import Forest, StoredForest
from tracelake.operators.ordering import sequence_by_bucket

FEATURES = ["latitude", "longitude", "depth", "hour", "year", "month", "day_of_month"]
MIN_ROWS = 10


class NotEnoughRows(ValueError):
    """Too few usable rows to train a model."""


def training_rows(gold: DataFrame) -> DataFrame:
    """Usable windows with the seven features (NULL as 0.0) and the magnitude label."""
    kept = gold.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
                       & F.col("mag").isNotNull() & (F.col("mag") > 0))
    feats = {
        "latitude": F.col("lat"), "longitude": F.col("lon"), "depth": F.col("depth"), "hour": F.col("hour"),
        "year": F.year("day"), "month": F.month("day"), "day_of_month": F.dayofmonth("day"),
    }
    return kept.select("station", "window_start",
                       *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(n) for n, c in feats.items()],
                       F.col("mag").cast("double").alias("label"))


def ml_training_set(gold: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """The training set, failing when fewer than ``min_rows`` rows qualify."""
    rows = training_rows(gold)
    n = rows.limit(min_rows).count()
    if n < min_rows:
        raise NotEnoughRows(f"only {n} usable rows; at least {min_rows} are needed")
    return rows


def _group_hash(seed: int):
    return F.xxhash64(F.lit(seed), F.col("latitude"), F.col("longitude"))


def group_split(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Side ('train' or 'test') per position: exactly ceil(test_size * G) positions held out.

    Positions are ordered by a seeded hash of their coordinates, so the
    choice is reproducible and independent of partitioning or row order.
    The ranking runs over the distinct positions only, in ranges of the hash.
    """
    groups = rows.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_rows"))
    n_groups = groups.agg(F.count(F.lit(1))).scalar()
    order = [_group_hash(seed), F.col("latitude"), F.col("longitude")]
    ranked = sequence_by_bucket(groups, [], F.shiftright(_group_hash(seed), 52), order, True, "_r")
    side = F.when(F.col("_r") <= F.ceil(n_groups * F.lit(test_size)), "test").otherwise("train")
    return ranked.select("latitude", "longitude", side.alias("side"), "n_rows")


def split_rows(rows: DataFrame, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Training rows with their side; falls back to a seeded row split with fewer than 2 positions."""
    sides = group_split(rows, test_size, seed)
    n_groups = rows.select("latitude", "longitude").distinct().count()
    if n_groups >= 2:
        return rows.join(F.broadcast(sides.select("latitude", "longitude", "side")) if n_groups <= 1_000_000
                         else sides.select("latitude", "longitude", "side"), on=["latitude", "longitude"])
    h = F.xxhash64(F.lit(seed), "station", "window_start", "latitude", "longitude", "depth")
    return rows.withColumn("side", F.when(F.pmod(h, F.lit(1000)) < int(test_size * 1000), "test").otherwise("train"))


def scaler_stats(fit: DataFrame) -> DataFrame:
    """One row: mean and population deviation of each feature over ``fit``."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"mu_{f}"), F.stddev_pop(f).alias(f"sd_{f}")]
    return fit.agg(*aggs)


def fit_scaler(fit: DataFrame) -> dict[str, tuple[float, float]]:
    """Per feature (mean, population deviation) over ``fit``: one aggregate row on the Spark driver."""
    row = scaler_stats(fit).first()
    return {f: (row[f"mu_{f}"] or 0.0, row[f"sd_{f}"] or 0.0) for f in FEATURES}


def standardize(rows: DataFrame, scaler: dict[str, tuple[float, float]], prefix: str = "z_") -> DataFrame:
    """(f - mean) / deviation per feature, or f - mean for a constant column (scaled by 1)."""
    out = rows
    for f in FEATURES:
        mu, sd = scaler[f]
        scaled = (F.col(f) - F.lit(mu)) / F.lit(sd) if sd > 0 else F.col(f) - F.lit(mu)
        out = out.withColumn(f"{prefix}{f}", scaled)
    return out


def regression_metrics(scored: DataFrame, model: str, n_samples: int, n_train: int, n_test: int) -> DataFrame:
    """RMSE, MAE and R² of ``prediction`` against ``label`` (4 decimals), with counts."""
    err = F.col("prediction") - F.col("label")
    m = scored.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                   F.sum(err * err).alias("_sse"), F.var_pop("label").alias("_var"), F.count(F.lit(1)).alias("_n"))
    r2 = F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("_n")))
    return m.select(F.lit(model).alias("model"), F.lit(n_samples).cast("long").alias("n_samples"),
                    F.lit(n_train).cast("long").alias("n_train"), F.lit(n_test).cast("long").alias("n_test"),
                    F.round("rmse", 4).alias("rmse"), F.round("mae", 4).alias("mae"), F.round(r2, 4).alias("r2"))


# Forest ---------------------------------------------------------------------------

FOREST_PARAMS = {"numTrees": 300, "maxDepth": 15, "minRowsPerLeaf": 2, "minRowsToSplit": 5, "seed": 42}


def train_forest(train: DataFrame, path: str, params: dict | None = None) -> StoredForest:
    """Fit a regression forest on the unscaled features and save it under ``path``."""
    p = {**FOREST_PARAMS, **(params or {})}
    cuts, nodes = forest.grow(train, FEATURES, p["numTrees"], p["maxDepth"], p["minRowsPerLeaf"], p["minRowsToSplit"], p["seed"])
    nodes.write.parquet(f"{path}/nodes")
    # An Arrow table needs no Python tasks to be written, unlike a list of rows.
    saved = pa.table({"feature": pa.array(cuts, pa.string()), "cuts": pa.array(cuts.values(), pa.list_(pa.float64()))})
    train.sparkSession.createDataFrame(saved).write.parquet(f"{path}/cuts")
    return stored_forest(train.sparkSession, path)


def stored_forest(spark: SparkSession, path: str) -> StoredForest:
    """A saved forest to score rows with, whose trees stay in their table."""
    cuts = {r["feature"]: r["cuts"] for r in spark.read.parquet(f"{path}/cuts").collect()}
    return StoredForest({f: cuts[f] for f in FEATURES}, spark.read.schema(forest.NODES).parquet(f"{path}/nodes"))


def load_forest(spark: SparkSession, path: str) -> Forest:
    """A saved forest in memory, to look at its trees."""
    saved = stored_forest(spark, path)
    return Forest(saved.cuts, saved.nodes.toPandas())


# Dense network ----------------------------------------------------------------------

LAYERS = (128, 64, 32)


def init_weights(n_in: int, layers=LAYERS, seed: int = 42) -> list[np.ndarray]:
    """Glorot-uniform weights and zero biases, flattened per layer as [W, b, W, b, ...]."""
    rng = np.random.default_rng(seed)
    sizes = [n_in, *layers, 1]
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(6.0 / (fan_in + fan_out))
        params += [rng.uniform(-bound, bound, size=(fan_in, fan_out)), np.zeros(fan_out)]
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    acts = [x]
    h = x
    n_layers = len(params) // 2
    for k in range(n_layers):
        h = h @ params[2 * k] + params[2 * k + 1]
        if k < n_layers - 1:
            h = np.maximum(h, 0.0)
        acts.append(h)
    return h[:, 0], acts


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Summed gradient of 0.5 * squared error over the rows, and the summed squared error."""
    pred, acts = forward(params, x)
    delta = (pred - y)[:, None]
    grads = [None] * len(params)
    n_layers = len(params) // 2
    for k in reversed(range(n_layers)):
        grads[2 * k] = acts[k].T @ delta
        grads[2 * k + 1] = delta.sum(axis=0)
        if k > 0:
            delta = (delta @ params[2 * k].T) * (acts[k] > 0)
    return grads, float(((pred - y) ** 2).sum())


def _flatten(arrs) -> np.ndarray:
    return np.concatenate([a.ravel() for a in arrs])


def _unflatten(vec: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    out, i = [], 0
    for a in like:
        out.append(vec[i:i + a.size].reshape(a.shape))
        i += a.size
    return out


# A partition's row counts, its validation error and its weights times training rows, one number per row.
ROUND_SCHEMA = "at int, value double"


def _adam_epochs(params, x, y, epochs, batch, lr, rng):
    """Minibatch Adam over one partition's rows for a few epochs (mean squared-error gradient)."""
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    b1, b2, eps, step = 0.9, 0.999, 1e-8, 0
    n = len(y)
    for _ in range(epochs):
        order = rng.permutation(n)
        for lo in range(0, n, batch):
            idx = order[lo:lo + batch]
            g, _ = gradients(params, x[idx], y[idx])
            step += 1
            for k in range(len(params)):
                gk = g[k] / len(idx)
                m[k] = b1 * m[k] + (1 - b1) * gk
                v[k] = b2 * v[k] + (1 - b2) * gk * gk
                params[k] = params[k] - lr * (m[k] / (1 - b1 ** step)) / (np.sqrt(v[k] / (1 - b2 ** step)) + eps)
    return params


def _round_task(flat: np.ndarray, shapes: list[tuple], cols: list[str], epochs: int, batch: int, lr: float,
                seed: int):
    def run(batches):
        from pyspark import TaskContext

        xs, ys, parts = [], [], []
        for b in batches:
            d = b.to_pydict()
            if b.num_rows:
                xs.append(np.column_stack([np.asarray(d[c], dtype=float) for c in cols]))
                ys.append(np.asarray(d["label"], dtype=float))
                parts.append(np.asarray(d["_part"]))
        if not xs:
            return
        x, y, part = np.vstack(xs), np.concatenate(ys), np.concatenate(parts)
        params, i = [], 0
        for shp in shapes:
            size = int(np.prod(shp))
            params.append(flat[i:i + size].reshape(shp).copy())
            i += size
        valid = part == "valid"
        sse = float(((forward(params, x[valid])[0] - y[valid]) ** 2).sum()) if valid.any() else 0.0
        train = ~valid
        if train.any():
            rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
            params = _adam_epochs(params, x[train], y[train], epochs, batch, lr, rng)
        out = np.concatenate(([train.sum(), valid.sum(), sse], _flatten(params) * train.sum()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(out), dtype=np.int32)), pa.array(out)], ["at", "value"])
    return run


def train_mlp(train_z: DataFrame, cols: list[str], seed: int = 42, lr: float = 0.001, max_epochs: int = 500,
              validation: float = 0.15, patience: int = 10, tol: float = 1e-4, local_epochs: int = 5,
              batch_size: int = 200) -> tuple[list[np.ndarray], dict]:
    """Data-parallel training in rounds; early stopping on a held-out 15 %.

    Each round ships the current weights with the task; every partition runs
    ``local_epochs`` epochs of minibatch Adam on its own training rows and
    returns its weights, which Spark averages by row count (one model-sized
    vector reaches the driver).  The same pass scores the round's starting
    model on the validation rows; training stops when that loss has not
    improved by ``tol`` for ``patience`` epochs, keeping the best model.
    The label is centred and scaled by its training mean and deviation
    (``mlp_predict`` maps back).  The validation part is chosen by a seeded
    hash of each row's identity.
    """
    h = F.pmod(F.xxhash64(F.lit(seed), "station", "window_start", "latitude", "longitude", "depth"), F.lit(10000))
    stats = train_z.agg(F.avg("label").alias("mu"), F.stddev_pop("label").alias("sd")).first()
    mu_y = float(stats["mu"] or 0.0)
    sd_y = float(stats["sd"] or 0.0) or 1.0
    data = (train_z.select(*cols, ((F.col("label") - F.lit(mu_y)) / F.lit(sd_y)).alias("label"),
                           F.when(h < int(validation * 10000), "valid").otherwise("train").alias("_part")).persist())
    try:
        params = init_weights(len(cols), seed=seed)
        shapes = [p.shape for p in params]
        best, best_params, stale, epochs = math.inf, [p.copy() for p in params], 0, 0
        rounds = max(1, max_epochs // local_epochs)
        for r in range(rounds):
            parts = data.mapInArrow(_round_task(_flatten(params), shapes, cols, local_epochs, batch_size, lr,
                                                seed + r), ROUND_SCHEMA)
            total = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy()
            n_train, n_valid, sse = total[:3] if len(total) else (0, 0, 0.0)
            val = sse / n_valid if n_valid else math.inf
            if val < best - tol:
                best, best_params, stale = val, [p.copy() for p in params], 0
            else:
                stale += local_epochs
                if stale >= patience:
                    break
            if n_train == 0:
                break
            params = _unflatten(total[3:] / n_train, params)
            epochs += local_epochs
        return best_params, {"epochs": epochs, "best_validation_mse": best, "target_mean": mu_y,
                             "target_std": sd_y}
    finally:
        data.unpersist()


def mlp_predict(df: DataFrame, params: list[np.ndarray], cols: list[str], out: str = "prediction",
                target_mean: float = 0.0, target_std: float = 1.0) -> DataFrame:
    """Score rows with a trained network (weights travel with the task), in label units."""
    shapes = [p.shape for p in params]
    flat = _flatten(params)
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def run(batches):
        ps, i = [], 0
        for shp in shapes:
            size = int(np.prod(shp))
            ps.append(flat[i:i + size].reshape(shp))
            i += size
        for batch in batches:
            d = batch.to_pydict()
            x = np.column_stack([np.asarray(d[c], dtype=float) for c in cols]) if batch.num_rows else \
                np.zeros((0, len(cols)))
            pred, _ = forward(ps, x)
            yield batch.append_column(out, pa.array(pred * target_std + target_mean, pa.float64()))
    return df.mapInArrow(run, schema)


def weights_table(spark, params: list[np.ndarray]) -> DataFrame:
    """Network weights as rows (index, shape, values) for saving."""
    rows = [(i, list(p.shape), p.ravel().tolist()) for i, p in enumerate(params)]
    return spark.createDataFrame(rows, "idx int, shape array<int>, values array<double>")


def weights_from_rows(rows) -> list[np.ndarray]:
    ordered = sorted(rows, key=lambda r: r["idx"])
    return [np.asarray(r["values"], dtype=float).reshape(r["shape"]) for r in ordered]


# Scenarios -------------------------------------------------------------------------

def scenario_sites(gold: DataFrame, year: int = 2010, month: int = 6, day: int = 15, hour: int = 12) -> DataFrame:
    """Every distinct site (lat, lon, depth) with lat in [-90, 90], at a chosen date and hour."""
    sites = gold.filter(F.col("lat").between(-90, 90)).select("lat", "lon", "depth").distinct()
    return sites.select(F.coalesce("lat", F.lit(0.0)).alias("latitude"), F.coalesce("lon", F.lit(0.0)).alias("longitude"),
                        F.coalesce("depth", F.lit(0.0)).alias("depth"), F.lit(float(hour)).alias("hour"),
                        F.lit(float(year)).alias("year"), F.lit(float(month)).alias("month"),
                        F.lit(float(day)).alias("day_of_month"))


def risk_from_predictions(scored: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Magnitude, risk percentage and label per site, kept when pct/100 >= threshold."""
    magnitude, pct = scoring.risk_percent(F.col("prediction"))
    out = scored.select("latitude", "longitude", "depth", magnitude.alias("magnitude"))
    out = out.withColumn("risk_pct", F.round(F.least(F.col("magnitude") / 9.0 * 100.0, F.lit(100.0)), 2))
    return (out.filter(F.col("risk_pct") / 100.0 >= threshold)
            .withColumn("risk_label", scoring.risk_label(F.col("risk_pct")))
            .select("latitude", "longitude", "depth", "magnitude", "risk_pct", "risk_label"))


def prediction_risk_counts(kept: DataFrame) -> DataFrame:
    """Kept sites, high (>= 70 %) and moderate (40 to below 70 %)."""
    pct = F.col("risk_pct")
    return kept.agg(F.count(F.lit(1)).alias("total"), F.count_if(pct >= 70).alias("high"),
                    F.count_if((pct >= 40) & (pct < 70)).alias("moderate"))


ML_TRAINING_SET_SQL = """
SELECT station, window_start, coalesce(lat, 0.0)::DOUBLE AS latitude, coalesce(lon, 0.0)::DOUBLE AS longitude,
       coalesce(depth, 0.0)::DOUBLE AS depth, coalesce(hour, 0)::DOUBLE AS hour,
       coalesce(year(day), 0)::DOUBLE AS year, coalesce(month(day), 0)::DOUBLE AS month,
       coalesce(day(day), 0)::DOUBLE AS day_of_month, mag::DOUBLE AS label
FROM feature_windows
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND mag IS NOT NULL AND mag > 0
"""

SCENARIO_SITES_SQL = """
SELECT DISTINCT coalesce(lat, 0.0) AS latitude, coalesce(lon, 0.0) AS longitude, coalesce(depth, 0.0) AS depth,
       12.0::DOUBLE AS hour, 2010.0::DOUBLE AS year, 6.0::DOUBLE AS month, 15.0::DOUBLE AS day_of_month
FROM feature_windows WHERE lat BETWEEN -90 AND 90
"""
