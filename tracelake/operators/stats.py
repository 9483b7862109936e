"""Pairwise statistics of feature-window columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRELATION_FEATURES = ["mag", "depth", "mean_amplitude", "std_dev_amplitude", "count_peaks"]


def feature_correlation(df: DataFrame, features: list[str] = CORRELATION_FEATURES) -> DataFrame:
    """Pearson matrix as (x, y, r) rows, from a single aggregation pass.

    Each off-diagonal r uses the rows where both columns are present (sample
    covariance over the product of sample deviations of those same rows); it
    is NULL with fewer than two such rows or a zero deviation.  The diagonal
    is 1.0.
    """
    if len(features) < 2:
        raise ValueError("at least two feature columns are needed")
    cols = {f: F.col(f).cast("double") for f in features}
    aggs = []
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            both = cols[a].isNotNull() & cols[b].isNotNull()
            sa = F.stddev_samp(F.when(both, cols[a]))
            sb = F.stddev_samp(F.when(both, cols[b]))
            aggs.append(F.try_divide(F.covar_samp(cols[a], cols[b]), sa * sb).alias(f"{a}|{b}"))
    pairs = df.agg(*aggs)
    entries = []
    for a in features:
        for b in features:
            if a == b:
                r = F.lit(1.0)
            else:
                key = f"{a}|{b}" if features.index(a) < features.index(b) else f"{b}|{a}"
                r = F.col(f"`{key}`")
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.cast("double").alias("r")))
    return pairs.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def _pair_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"covar_samp({a}::DOUBLE, {b}::DOUBLE) / nullif(stddev_samp({a}::DOUBLE) FILTER (WHERE {both}) * "
            f"stddev_samp({b}::DOUBLE) FILTER (WHERE {both}), 0)")


FEATURE_CORRELATION_SQL = "WITH p AS (SELECT " + ", ".join(
    f"{_pair_sql(a, b)} AS \"{a}|{b}\"" for i, a in enumerate(CORRELATION_FEATURES)
    for b in CORRELATION_FEATURES[i + 1:]) + " FROM feature_windows)\n" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS x, '{b}' AS y, " + (
        "1.0::DOUBLE" if a == b else
        f"p.\"{a}|{b}\"" if CORRELATION_FEATURES.index(a) < CORRELATION_FEATURES.index(b) else f"p.\"{b}|{a}\"")
    + " AS r FROM p" for a in CORRELATION_FEATURES for b in CORRELATION_FEATURES)
