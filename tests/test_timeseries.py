"""Decomposition and forecast properties on made-up daily series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from tracelake.operators import timeseries


def test_stl_parts_sum_and_recover_a_weekly_cycle(spark):
    # Made-up series: slow trend + weekly cycle + small noise.
    n = 364
    rng = np.random.default_rng(1)
    week = np.array([3.0, -1.0, 0.5, -2.0, 1.0, 0.0, -1.5])
    values = 10 + 0.01 * np.arange(n) + np.tile(week, n // 7) + rng.normal(scale=0.1, size=n)
    start = dt.date(2010, 1, 4)
    rows = [("s", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(values)]
    rows += [("flat", start + dt.timedelta(days=i), 2.0) for i in range(30)]
    daily = spark.createDataFrame(rows, "series string, day date, value double")
    out = timeseries.stl_decompose(daily).toPandas()
    for _, r in out.iterrows():
        assert abs(r.trend + r.seasonal + r.resid - r.observed) < 1e-9
    s = out[out.series == "s"].sort_values("day")
    seasonal = s.seasonal.to_numpy()[28:-28]
    planted = np.tile(week - week.mean(), n // 7)[28:-28]
    assert np.corrcoef(seasonal, planted)[0, 1] > 0.95
    flat = out[out.series == "flat"]
    assert np.allclose(flat.trend, 2.0) and np.allclose(flat.seasonal, 0.0, atol=1e-9)


def test_missing_days_come_from_the_observed_ones_alone(spark):
    day = lambda k: dt.date(2020, 1, k)
    rows = [("a", day(1), 1.0), ("a", day(3), None), ("a", day(4), 4.0), ("b", day(2), None), ("b", day(4), 2.0), ("b", day(6), None), ("c", day(9), 5.0)]
    out = timeseries.regularize_daily(spark.createDataFrame(rows, "series string, day date, value double"))
    assert sorted((r.series, r.day.day, r.value, r.filled) for r in out.collect()) == [
        ("a", 1, 1.0, False), ("a", 2, 2.0, True), ("a", 3, 3.0, True), ("a", 4, 4.0, False), ("b", 2, None, True), ("b", 3, None, True),
        ("b", 4, 2.0, False), ("b", 5, None, True), ("b", 6, None, True), ("c", 9, 5.0, False)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.index("Generate") < plan.index("Window")     # made after the last sort


def test_forecast_without_history_starts_after_today(spark):
    empty = spark.createDataFrame([], "series string, day date, value double")
    rows = timeseries.baseline_forecast(empty, today="2020-05-01").orderBy("k").collect()
    assert len(rows) == 30 and rows[0]["day"] == dt.date(2020, 5, 2) and rows[0]["value"] == 0.0
    assert rows[29]["value"] == 0.29


def test_linear_decompose_short_series_keeps_values(spark):
    daily = spark.createDataFrame([("s", dt.date(2020, 1, 1), 5.0), ("s", dt.date(2020, 1, 3), 7.0)],
                                  "series string, day date, value double")
    rows = timeseries.linear_decompose(daily).orderBy("day").collect()
    assert [r["trend"] for r in rows] == [5.0, 7.0]
    assert rows[1]["seasonal"] == round(0.5 * np.sin(2 * np.pi / 365), 4)


def test_dashboard_turns_missing_values_into_zero(spark):
    daily = spark.createDataFrame([("*", dt.date(2020, 1, 1), None), ("*", dt.date(2020, 1, 2), 4.0)],
                                  "series string, day date, value double")
    rows = timeseries.history_with_forecast(daily, timeseries.baseline_forecast(daily)).collect()
    hist = sorted((r["day"], r["value"]) for r in rows if r["type"] == "history")
    assert hist == [(dt.date(2020, 1, 1), 0.0), (dt.date(2020, 1, 2), 4.0)]
    assert sum(r["type"] == "forecast" for r in rows) == 30


def test_anomaly_bands_are_centred_on_zero(spark):
    # Made-up residuals with a large positive mean: the bands stay symmetric around zero.
    resid = [10.0] * 20 + [13.0]
    dec = spark.createDataFrame([("s", dt.date(2020, 1, 1) + dt.timedelta(days=i), r) for i, r in enumerate(resid)],
                                "series string, day date, resid double")
    rows = timeseries.residual_anomalies(dec).collect()
    sigma = float(np.std(resid))
    assert all(abs(r["sigma"] - sigma) < 1e-9 and r["upper"] == -r["lower"] for r in rows)
    assert all(r["is_anomaly"] for r in rows)
