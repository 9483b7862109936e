"""Sketch-based distinct counts: exact for small sets, within 5 % on at least 95 % of groups."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tracelake.plans import tables, traces
from tracelake.sources.tables import read_table


def _check(est_rows, exact_rows):
    exact = {k: v for k, v in exact_rows}
    assert set(exact) == {k for k, _ in est_rows}
    ok = 0
    for k, est in est_rows:
        true = exact[k]
        if true <= 10:
            assert est == true, (k, est, true)
        if abs(est - true) <= 0.05 * true:
            ok += 1
    assert ok >= 0.95 * len(est_rows)


def test_feed_daily_distinct_estimate(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    est = tables.feed_daily_distinct_approx(spark, data_dir)
    feed = read_table(spark, data_dir, "feed_features")
    exact = feed.groupBy(F.to_date(F.timestamp_millis("properties.time")).alias("day")).agg(
        F.count_distinct("id").alias("n"), F.count(F.lit(1)).alias("rows"))
    _check([(r["day"], r["distinct_ids_est"]) for r in est.collect()], [(r["day"], r["n"]) for r in exact.collect()])
    joined = est.alias("e").join(exact.alias("x"), "day")
    assert joined.filter(F.col("e.rows") != F.col("x.rows")).count() == 0


def test_risk_map_estimate(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    est = traces.risk_map_approx(spark, data_dir).collect()
    exact = traces.risk_map(spark, data_dir).collect()
    _check([((r["lat"], r["lon"]), r["station_count_est"]) for r in est],
           [((r["lat"], r["lon"]), r["station_count"]) for r in exact])
    amp = {(r["lat"], r["lon"]): r["max_amplitude"] for r in exact}
    assert all(amp[(r["lat"], r["lon"])] == r["max_amplitude"] for r in est)


def test_hll_counts_larger_sets_within_tolerance(spark):
    df = spark.range(0, 200_000).select((F.col("id") % 7).alias("g"), (F.col("id") * 7919 % 100_003).alias("v"))
    est = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 12)).alias("e"),
                              F.count_distinct("v").alias("n")).collect()
    assert all(abs(r["e"] - r["n"]) <= 0.05 * r["n"] for r in est)
