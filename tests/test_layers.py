"""Audit and compaction of the layers, and signal features, on small made-up traces."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracelake.operators import layers, signal_features
from tracelake.plans import traces as jobs
from tracelake.session import fresh_dir
from tracelake.sources.tables import read_table


def _at(minute, month=1):
    return datetime(2010, month, 5, 0, minute)


def test_audit_finds_what_each_layer_lacks(spark):
    files = spark.createDataFrame([("N", "A", _at(1)), ("N", "A", _at(1)), ("N", "A", _at(2)), ("", "", _at(3, 2))],
                                  "network string, station string, starttime timestamp")
    traces = spark.createDataFrame([("N", "A", _at(1), 1.0, 2.0, 3.0), ("N", "A", _at(12), 1.0, 2.0, 3.0), ("M", "A", _at(13), 1.0, 2.0, 3.0)],
                                   "network string, station string, starttime timestamp, lat double, lon double, depth double")
    windows = spark.createDataFrame([("A", 1.0, 2.0, 3.0, _at(0)), ("A", 1.0, 2.0, 4.0, _at(0)), ("A", 1.0, 2.0, 4.0, _at(0))],
                                    "station string, lat double, lon double, depth double, window_start timestamp")
    found = {(r.station, r.year, r.month): tuple(r)[3:] for r in layers.audit_layers(files, traces, windows).collect()}
    # files, traces, windows, files without trace, missing windows, stale windows
    assert found == {("A", 2010, 1): (3, 3, 3, 1, 1, 2), ("", 2010, 2): (1, 0, 0, 1, 0, 0)}


def test_audit_accounts_for_every_row(spark, sf001):
    total = jobs.audit_layers(spark, sf001).groupBy().sum().first().asDict()
    traces = read_table(spark, sf001, "traces")
    ten_minutes = F.window("starttime", "10 minutes").start
    assert total["sum(n_traces)"] == traces.count()
    assert total["sum(n_windows)"] == read_table(spark, sf001, "feature_windows").count()
    assert (total["sum(n_windows)"] - total["sum(stale_windows)"] + total["sum(missing_windows)"]
            == traces.select("station", "lat", "lon", "depth", ten_minutes).distinct().count())


def test_compaction_keeps_each_distinct_trace_once(spark, sf001):
    traces = read_table(spark, sf001, "traces")
    compact = jobs.compact_trace_layer(spark, sf001)
    once = compact.drop("copies")
    assert compact.agg(F.sum("copies")).first()[0] == traces.count() > compact.count()
    assert once.exceptAll(traces.distinct()).isEmpty() and traces.distinct().exceptAll(once).isEmpty()
    again = fresh_dir(spark, "compacted-again")
    layers.write_compacted(once, again)
    assert spark.read.parquet(again).where("copies > 1").isEmpty()


def test_signal_features_of_a_sine_and_of_flat_traces():
    t = np.arange(1000) / 100
    energy, duration, frequency = signal_features.energy_duration_frequency(3 * np.sin(2 * np.pi * 5 * t) + 7 + 2 * t, 100.0)
    assert energy == pytest.approx(45, rel=0.01) and duration == pytest.approx(9, rel=0.01) and frequency == pytest.approx(5)
    assert signal_features.energy_duration_frequency(np.arange(9.0), 1.0) == (0.0, 0.0, None)
    assert signal_features.energy_duration_frequency(np.array([4.0]), 1.0) == (0.0, 0.0, None)
    assert signal_features.energy_duration_frequency(None, 1.0) == (None, None, None)
    assert signal_features.energy_duration_frequency(np.array([]), 1.0) == (None, None, None)


def test_every_window_has_its_signal_features(spark, sf001):
    found = jobs.signal_feature_set(spark, sf001)
    built = jobs.features.feature_windows(read_table(spark, sf001, "traces"))
    key = ["station", "lat", "lon", "depth", "window_start", "window_id", "mag"]
    assert found.select(key).exceptAll(built.select(key)).isEmpty() and built.select(key).exceptAll(found.select(key)).isEmpty()
    assert found.where("isnan(frequency) OR isnan(energy) OR (energy = 0) != (frequency IS NULL)").isEmpty()
