"""Thresholds, labels, phrase rules, grid matching and ties on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tracelake.functions import scoring
from tracelake.operators import events, ml, risk, shop, timeseries


def test_labels(spark):
    df = spark.createDataFrame([(x,) for x in (8.0, 7.0, 6.0, 5.5, 4.0, 3.0, 2.9, 0.0)], "mag double")
    rows = df.select(scoring.mercalli(F.col("mag")), scoring.danger_level(F.col("mag")),
                     scoring.response_tier(F.col("mag"))).collect()
    assert [r[0] for r in rows] == ["XII", "X", "VIII", "VI", "IV", "II", "I", "I"]
    assert [r[1] for r in rows] == ["critical"] * 3 + ["high"] * 2 + ["low"] * 3
    assert [r[2] for r in rows] == [3, 3, 3, 2, 2, 1, 1, 1]


def test_amplitude_text_and_bands(spark):
    df = spark.createDataFrame([(5e-10,), (5e-7,), (2.5e-3,), (None,), (float("nan"),)], "v double")
    got = [r[0] for r in df.select(scoring.amplitude_text(F.col("v"))).collect()]
    assert got == ["0.50 nm", "0.5000 µm", "2500.000 µm", "N/A", "N/A"]
    b = spark.createDataFrame([(11.0,), (10.0,), (5.5,), (5.0,), (None,)], "r double")
    assert [r[0] for r in b.select(scoring.ratio_band(F.col("r"))).collect()] == ["high", "medium", "medium", "low",
                                                                                  None]


def test_risk_percent(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0, 4.5), (2.0, 2.0, 2.0, 10.0), (3.0, 3.0, 3.0, -1.0),
                                (4.0, 4.0, 4.0, 2.0)], "latitude double, longitude double, depth double, prediction double")
    kept = ml.risk_from_predictions(df, 0.3).orderBy("latitude").collect()
    assert [(r["magnitude"], r["risk_pct"], r["risk_label"]) for r in kept] == [(4.5, 50.0, "moderate"),
                                                                                 (10.0, 100.0, "high")]


def _zones(spark, rows):
    return spark.createDataFrame(
        [(i, lat, lon, 1.0, 0.5, f) for i, lat, lon, f in rows],
        "id string, latitude double, longitude double, depth double, confidence double, "
        "features struct<activity:double,proximity:double,frequency:double,energy:double>")


def test_risk_grid_strict_match_and_smallest_id(spark):
    zones = _zones(spark, [("z2", 20.5, 40.0, (1.0, 1.0, 1.0, 1.0)), ("z1", 19.0, 49.9, (0.0, 0.0, 0.0, 0.0)),
                           ("z3", 25.0, 40.0, (1.0, 1.0, 1.0, 1.0)), ("z4", 0.0, 0.0, (1.0, None, 1.0, 1.0))])
    grid = {(r["lat"], r["lon"]): r for r in risk.risk_grid(risk.score_risk_zones(zones)).collect()}
    assert len(grid) == 105
    assert grid[(20, 40)]["zone_id"] == "z1" and grid[(20, 40)]["risk_level"] == "low"
    assert grid[(30, 40)]["zone_id"] is None and grid[(0, 0)]["zone_id"] is None
    assert grid[(0, 0)]["predicted_magnitude"] == 4.0 and grid[(0, 0)]["risk_score"] == 0.0


def test_top_products_keep_ties(spark):
    # Made-up shop rows: two products tied in Paris, an unknown product winning in Lyon.
    buyers = spark.createDataFrame([(1, "Paris", dt.date(2020, 1, 1)), (2, "Lyon", dt.date(2020, 1, 1)),
                                    (3, None, dt.date(2020, 1, 1))], "client_id long, localisation string, "
                                                                     "date_inscription date")
    products = spark.createDataFrame([(10, "a", 1.0, None, dt.date(2020, 1, 1)), (11, "b", 2.0, "x", dt.date(2020, 1, 1))],
                                     "produit_id long, nom string, prix double, image_path string, date_ajout date")
    purchases = spark.createDataFrame([(1, 1, 10), (2, 1, 11), (3, 2, 99), (4, 2, 99), (5, 2, 10), (6, 3, 10),
                                       (7, None, 10)], "transaction_id long, client_id long, produit_id long")
    rows = shop.top_product_per_location(purchases, buyers, products).orderBy("produit_id").collect()
    assert [(r["localisation"], r["produit_id"], r["sales"]) for r in rows] == [("Paris", 10, 1), ("Paris", 11, 1)]


def test_regularize_interpolates(spark):
    daily = spark.createDataFrame([("s", dt.date(2020, 1, 1), 1.0), ("s", dt.date(2020, 1, 4), 4.0)],
                                  "series string, day date, value double")
    rows = timeseries.regularize_daily(daily).orderBy("day").collect()
    assert [r["value"] for r in rows] == [1.0, 2.0, 3.0, 4.0]
    assert [r["filled"] for r in rows] == [False, True, True, False]


def test_event_list_limit_keeps_the_newest(spark, sf001):
    from tracelake.sources.tables import read_table
    gold = read_table(spark, sf001, "feature_windows")
    full = events.strongest_daily_events(gold).orderBy(F.col("window_start").desc(), "lat", "lon").collect()
    top = events.strongest_daily_events(gold, limit=5).orderBy(F.col("window_start").desc(), "lat", "lon").collect()
    assert top == full[:5]
    assert events.strongest_daily_events(gold, limit=5000).count() == min(len(full), 5000)


def test_correlation_edges(spark):
    from tracelake.operators import stats
    # Made-up rows: a is constant, b and c are perfectly anti-correlated, c has a NULL.
    df = spark.createDataFrame([(1.0, 1.0, -1.0), (1.0, 2.0, -2.0), (1.0, 3.0, None), (1.0, 4.0, -4.0)],
                               "a double, b double, c double")
    r = {(row["x"], row["y"]): row["r"] for row in stats.feature_correlation(df, ["a", "b", "c"]).collect()}
    assert len(r) == 9 and r[("a", "a")] == 1.0
    assert r[("a", "b")] is None and r[("b", "a")] is None
    assert abs(r[("b", "c")] + 1.0) < 1e-12 and r[("b", "c")] == r[("c", "b")]


def test_busiest_station_ties(spark):
    # Made-up events: A and B tie on count; B's oldest event is later, so B wins.
    rows = [("A", dt.datetime(2010, 1, 1)), ("A", dt.datetime(2012, 1, 1)),
            ("B", dt.datetime(2011, 1, 1)), ("B", dt.datetime(2011, 6, 1)), ("C", dt.datetime(2015, 1, 1))]
    ev = spark.createDataFrame(rows, "station string, window_start timestamp")
    assert [tuple(r) for r in events.busiest_station(ev).collect()] == [("B", 2)]
    same = spark.createDataFrame([("Z", dt.datetime(2011, 1, 1)), ("Y", dt.datetime(2011, 1, 1))],
                                 "station string, window_start timestamp")
    assert [tuple(r) for r in events.busiest_station(same).collect()] == [("Y", 1)]
    empty = spark.createDataFrame([], "station string, window_start timestamp")
    assert events.busiest_station(empty).count() == 0


def test_station_position_ties(spark):
    # Made-up events: S moved; its two newest events share a start, so the lower latitude wins.
    t = dt.datetime(2012, 5, 1)
    rows = [("S", 10.0, 5.0, dt.datetime(2010, 1, 1)), ("S", 30.0, 1.0, t), ("S", 20.0, 9.0, t),
            ("R", 1.0, 2.0, t), ("R", 1.0, 1.0, t)]
    ev = spark.createDataFrame(rows, "station string, lat double, lon double, window_start timestamp")
    got = {r["station"]: (r["lat"], r["lon"]) for r in events.station_positions(ev).collect()}
    assert got == {"S": (20.0, 9.0), "R": (1.0, 1.0)}


def test_risk_zone_ranking_and_unscored(spark):
    full = (1.0, 1.0, 1.0, 1.0)
    zones = _zones(spark, [("b", 1.0, 1.0, full), ("a", 2.0, 2.0, full), ("c", 3.0, 3.0, (0.7, 0.7, 0.7, 0.7)),
                           ("d", 4.0, 4.0, (0.1, 0.1, 0.1, 0.1)), ("e", 5.0, 5.0, None)])
    scored = risk.score_risk_zones(zones)
    top = [(r["rank"], r["id"]) for r in risk.top_risk_zones(scored, 10).orderBy("rank").collect()]
    assert top == [(1, "a"), (2, "b"), (3, "c")]
    s = risk.risk_zone_summary(scored).first()
    assert (s["total_zones"], s["high"], s["medium"], s["low"], s["unscored"]) == (5, 3, 0, 1, 1)
    assert s["max_predicted_magnitude"] == 8.0


def test_alert_sheets_are_the_newest_events(spark, sf001):
    from tracelake.sources.tables import read_table
    ev = events.strongest_daily_events(read_table(spark, sf001, "feature_windows"), min_mag=None, max_depth=None)
    newest = ev.orderBy(F.col("window_start").desc(), "lat", "lon").limit(3).collect()
    sheets = events.alert_sheets(ev, 3).orderBy("position").collect()
    assert [s["position"] for s in sheets] == [1, 2, 3]
    assert [(s["window_id"], s["lat"], s["lon"]) for s in sheets] == [(n["window_id"], n["lat"], n["lon"]) for n in newest]


def test_station_codes_stay_exact_text(spark):
    from tracelake.operators import catalog
    # Made-up codes: leading zeros, case and spaces all matter.
    traces = spark.createDataFrame([("007",), ("7",), ("abc",), ("ABC",), ("ABC ",), (None,)], "station string")
    gold = spark.createDataFrame([("007", [1.0]), ("X", None)], "station string, waveform_normalized array<double>")
    got = sorted((r["layer"], r["station"]) for r in catalog.list_stations(traces, gold).collect())
    assert got == sorted([("traces", "007"), ("traces", "7"), ("traces", "abc"), ("traces", "ABC"),
                          ("traces", "ABC "), ("windows", "007"), ("windows", "X"),
                          ("windows_with_waveform", "007")])
