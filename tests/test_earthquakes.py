"""Correlated waveforms, declustered feeds and archive signals against direct computations, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tracelake.operators import alignment, earthquakes

FILES = "path string, modification_time timestamp, length bigint, content binary"


def direct_shift(a, b):
    """Correlation at every overlap, summed term by term."""
    scale = math.sqrt(sum(x * x for x in a) * sum(x * x for x in b)) if len(a) and len(b) else 0
    if not scale:
        return None
    sums = {k: sum(a[i] * b[i + k] for i in range(len(a)) if 0 <= i + k < len(b)) / scale for k in range(1 - len(a), len(b))}
    most = max(sums.values())
    return most, min((k for k, v in sums.items() if v >= most - 1e-9), key=lambda k: (abs(k), k))


def test_best_shift_equals_direct_sums():
    rng = np.random.default_rng(2)
    cases = [(rng.normal(size=n), rng.normal(size=m)) for n, m in ((1, 1), (1, 5), (7, 2), (40, 40), (33, 64))]
    cases += [(np.zeros(4), np.ones(4)), (np.ones(0), np.ones(3)), (np.ones(3), np.ones(5)), (np.array([1.0, -1] * 8), np.array([1.0, -1] * 8)[::-1])]
    for a, b in cases:
        found, expected = alignment.best_shift(a, b), direct_shift(a, b)
        assert (found is None) == (expected is None)
        assert not found or (found[1] == expected[1] and math.isclose(found[0], expected[0], abs_tol=1e-9))


def test_planted_delay_at_two_rates(spark):
    at, pulse = dt.datetime(2010, 1, 1, 12), lambda delay, rate: [math.exp(-((k / rate - 5 - delay) ** 2)) for k in range(20 * rate + 1)]
    rows = [("A", 1.0, 2.0, 3.0, at, at, 10.0, pulse(0, 10)), ("B", 1.0, 3.0, 3.0, at, at + dt.timedelta(seconds=2), 20.0, pulse(1.5, 20)),
            ("C", 1.0, 2.0, 3.0, at, at, None, None), ("D", 1.0, 2.0, 3.0, at + dt.timedelta(seconds=61), at, 10.0, pulse(0, 10))]
    gold = spark.createDataFrame(rows, "station string, lat double, lon double, depth double, window_start timestamp, start_time_utc timestamp, "
                                       "sampling_rate_ds double, waveform_normalized array<double>")
    found = {(r.a_station, r.b_station): r for r in alignment.align_related_waveforms(gold).collect()}
    assert set(found) == {("A", "B"), ("A", "C"), ("B", "C")}
    assert found["A", "B"].lag_seconds == pytest.approx(3.5) and found["A", "B"].correlation > 0.999 and found["A", "B"].distance_km > 100
    assert found["A", "C"].correlation is None and found["A", "C"].lag_seconds is None


def test_clusters_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    start, rows = dt.datetime(2010, 1, 1), []
    for k in range(60):
        lat, lon, mag = rng.uniform(-60, 60), rng.uniform(-180, 180), rng.uniform(4, 7)
        day = rng.uniform(0, 3000)
        rows += [(f"q{k}-{j}", start + dt.timedelta(days=day + rng.uniform(0, 3) * (j > 0)), mag - j / 9, lat + rng.uniform(-.05, .05) * (j > 0), lon) for j in range(rng.randint(1, 6))]
    rows += [("same-a", start, 5.0, 0.0, 0.0), ("same-b", start, 5.0, 0.0, 0.0), ("later", start + dt.timedelta(seconds=1), 4.0, 0.0, 0.0)]

    def log_eta(parent, child):
        (_, t0, m, a0, o0), (_, t1, _, a1, o1) = parent, child
        a0, a1, o = math.radians(a0), math.radians(a1), math.radians(o1 - o0)
        half = math.sin((a1 - a0) / 2) ** 2 + math.cos(a0) * math.cos(a1) * math.sin(o / 2) ** 2
        km = max(1.0, 2 * 6371 * math.atan2(math.sqrt(half), math.sqrt(1 - half)))
        return math.log10((t1 - t0).total_seconds() / 86400 / 365.25) + 1.6 * math.log10(km) - m

    parent = {r[0]: min(((log_eta(p, r), p[0]) for p in rows if p[1] < r[1]), default=None) for r in rows}
    root = lambda i: root(parent[i][1]) if parent[i] and parent[i][0] < -5 else i
    clusters: dict = {}
    for r in rows:
        clusters.setdefault(root(r[0]), []).append(r)
    main = {i: min(members, key=lambda r: (-r[2], r[1], r[0]))[0] for i, members in clusters.items()}

    events = spark.createDataFrame(rows, "id string, time timestamp, mag double, latitude double, longitude double")
    found = earthquakes.decluster(events).collect()
    assert len(found) == len(rows) and max(map(len, clusters.values())) > 3
    for r in found:
        expected = parent[r.id]
        assert (r.parent_id, r.cluster_id, r.cluster_size, r.is_mainshock) == (expected and expected[1], root(r.id), len(clusters[root(r.id)]), main[root(r.id)] == r.id)
        assert expected is None or math.isclose(r.log_eta, expected[0], abs_tol=1e-9)
    in_slices = {(r.id, r.parent_id) for r in earthquakes.nearest_parents(events, sent=40).collect()}
    assert in_slices == {(i, p and p[1]) for i, p in parent.items()}
    assert earthquakes.decluster(events.limit(0)).count() == 0
