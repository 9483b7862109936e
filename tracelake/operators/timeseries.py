"""Daily amplitude series: decomposition, gap filling, anomalies and forecasts.

A daily series is a long table ``(series, day, value)``.  Series ``'*'``
covers all stations and every station code is its own series, so all series
are built by one grouping-sets aggregation and processed together, each
operator partitioning by ``series``.  A series holds at most one row per
calendar day, so per-series windows stay bounded whatever the data volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ALL_STATIONS = "*"


def daily_amplitude(traces: DataFrame, per_station: bool = True) -> DataFrame:
    """Mean ``max_amplitude`` and trace count per UTC day, overall ('*') and per station."""
    t = traces.select("station", F.to_date("starttime").alias("day"), "max_amplitude")
    if per_station:
        g = t.groupingSets([["day"], ["station", "day"]], "station", "day")
        series = F.when(F.grouping("station") == 1, F.lit(ALL_STATIONS)).otherwise(F.col("station"))
        agg = g.agg(series.alias("series"), F.avg("max_amplitude").alias("value"),
                    F.count(F.lit(1)).alias("n_traces"))
    else:
        agg = t.groupBy("day").agg(F.lit(ALL_STATIONS).alias("series"), F.avg("max_amplitude").alias("value"),
                                   F.count(F.lit(1)).alias("n_traces"))
    return agg.select("series", "day", "value", "n_traces")


def linear_decompose(daily: DataFrame, max_days: int = 365) -> DataFrame:
    """Line + fixed yearly sine + residual over each series' first ``max_days`` observed days.

    trend is the least-squares line of value on the 0-based index i (the value
    itself when n <= 2); seasonal = round(0.5 sin(2 pi i / 365), 4);
    resid = round(value - trend - seasonal, 4).
    """
    order = Window.partitionBy("series").orderBy("day")
    whole = Window.partitionBy("series")
    kept = (daily.withColumn("i", (F.row_number().over(order) - 1).cast("int"))
            .filter(F.col("i") < max_days))
    fitted = (kept.withColumn("_n", F.count(F.lit(1)).over(whole))
              .withColumn("_b", F.regr_slope(F.col("value"), F.col("i").cast("double")).over(whole))
              .withColumn("_a", F.regr_intercept(F.col("value"), F.col("i").cast("double")).over(whole)))
    trend = F.when(F.col("_n") > 2, F.col("_a") + F.col("_b") * F.col("i")).otherwise(F.col("value"))
    seasonal = F.round(F.lit(0.5) * F.sin(F.lit(2 * math.pi) * F.col("i") / F.lit(365.0)), 4)
    return (fitted.withColumn("observed", F.col("value")).withColumn("trend", trend)
            .withColumn("seasonal", seasonal)
            .withColumn("resid", F.round(F.col("value") - F.col("trend") - F.col("seasonal"), 4))
            .select("series", "day", "i", "observed", "trend", "seasonal", "resid"))


def residual_anomalies(decomposed: DataFrame, k: float = 3.0) -> DataFrame:
    """Flag residuals beyond ``k`` population deviations from zero, per series."""
    sigma = F.stddev_pop("resid").over(Window.partitionBy("series"))
    return (decomposed.withColumn("sigma", sigma)
            .withColumn("upper", F.lit(k) * F.col("sigma")).withColumn("lower", -F.lit(k) * F.col("sigma"))
            .withColumn("is_anomaly", (F.col("resid") > F.col("upper")) | (F.col("resid") < F.col("lower")))
            .select("series", "day", "resid", "sigma", "upper", "lower", "is_anomaly"))


def regularize_daily(daily: DataFrame) -> DataFrame:
    """Every day between a series' first and last day; gaps filled by linear interpolation."""
    order = Window.partitionBy("series").orderBy("day")
    # Only observed days are sorted; each one then gives the missing days up to the next.  Days without a
    # value count as missing, but may be the first or last of their series.
    edge = F.lag("day").over(order).isNull() | F.lead("day").over(order).isNull()
    known = (daily.select("series", "day", "value", edge.alias("_edge")).filter(F.col("value").isNotNull() | F.col("_edge"))
             .withColumn("_next", F.lead("day").over(order)).withColumn("_nv", F.lead("value").over(order)))
    days = F.sequence("day", F.greatest("day", F.coalesce(F.date_sub("_next", 1), F.col("day"))))
    full = known.select("series", F.col("day").alias("_pd"), "value", "_next", "_nv", F.explode(days).alias("day"))
    interp = F.col("value") + (F.col("_nv") - F.col("value")) * F.datediff("day", "_pd") / F.datediff("_next", "_pd")
    observed = (F.col("day") == F.col("_pd")) & F.col("value").isNotNull()
    return full.select("series", "day", F.when(F.col("day") == F.col("_pd"), F.col("value")).otherwise(interp).alias("value"),
                       (~observed).alias("filled"))


def baseline_forecast(daily: DataFrame, horizon: int = 30, drift: float = 0.01, today=None) -> DataFrame:
    """``horizon`` days after the last observed day: mean of daily means + drift * k.

    With no history the forecast starts the day after ``today`` at mean 0.
    """
    stats = daily.agg(F.avg("value").alias("_m"), F.max("day").alias("_last"))
    start = F.coalesce(F.col("_last"), F.lit(today).cast("date") if today is not None else F.current_date())
    return (stats.select(F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("k"),
                         F.coalesce(F.col("_m"), F.lit(0.0)).alias("_m"), start.alias("_last"))
            .select(F.col("k").cast("int"), F.date_add("_last", F.col("k") + 1).alias("day"),
                    F.round(F.col("_m") + F.lit(drift) * F.col("k"), 4).alias("value")))


def history_with_forecast(daily: DataFrame, forecast: DataFrame) -> DataFrame:
    """History and forecast stacked as (day, value, type); NULL values become 0."""
    hist = daily.select("day", F.coalesce("value", F.lit(0.0)).alias("value"), F.lit("history").alias("type"))
    fc = forecast.select("day", F.coalesce("value", F.lit(0.0)).alias("value"), F.lit("forecast").alias("type"))
    return hist.unionByName(fc)


# ---------------------------------------------------------------------------
# Seasonal-trend decomposition by LOESS (Cleveland et al., 1990), per series.

STL_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("observed", T.DoubleType()), T.StructField("trend", T.DoubleType()),
    T.StructField("seasonal", T.DoubleType()), T.StructField("resid", T.DoubleType()),
    T.StructField("seasonal_fitted", T.BooleanType()),
])


def _tricube_kernel(span: int) -> np.ndarray:
    half = (span - 1) / 2.0
    d = np.abs(np.arange(span) - half) / (half * 1.0000001)
    w = np.where(d < 1, (1 - d ** 3) ** 3, 0.0)
    return w / w.sum()


def _loess(y: np.ndarray, span: int, xs: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Local linear fit with tricube weights over the ``span`` nearest points, at positions ``xs``.

    With an odd span and no robustness weights, a point whose window is
    symmetric (an interior point) is a fixed weighted mean of its neighbours,
    so those are computed at once as a convolution; only the points near the
    ends are fitted one by one.
    """
    n = len(y)
    half = (span - 1) // 2
    if weights is None and span % 2 == 1 and n >= span and span > 1:
        xs = np.asarray(xs, dtype=float)
        interior = (xs == np.round(xs)) & (xs >= half) & (xs <= n - 1 - half)
        out = np.empty(len(xs))
        if interior.any():
            smooth = np.convolve(y, _tricube_kernel(span)[::-1], mode="valid")
            out[interior] = smooth[xs[interior].astype(int) - half]
        rest = ~interior
        if rest.any():
            out[rest] = _loess_points(y, span, xs[rest], None)
        return out
    return _loess_points(y, span, xs, weights)


def _loess_points(y: np.ndarray, span: int, xs: np.ndarray, weights: np.ndarray | None) -> np.ndarray:
    """Point-by-point local linear fit (ends, even spans, short series)."""
    n = len(y)
    x = np.arange(n, dtype=float)
    q = min(span, n)
    out = np.empty(len(xs))
    rw = np.ones(n) if weights is None else weights
    for j, x0 in enumerate(xs):
        lo = int(min(max(np.floor(x0 - (q - 1) / 2.0), 0), n - q))
        hi = lo + q
        xx = x[lo:hi]
        h = max(x0 - x[lo], x[hi - 1] - x0)
        if span > n:
            h += (span - n) / 2.0
        d = np.abs(xx - x0) / max(h * 1.0000001, 1e-12)
        w = np.where(d < 1, (1 - d ** 3) ** 3, 0.0) * rw[lo:hi]
        sw = w.sum()
        if sw <= 0:
            out[j] = y[lo:hi].mean()
            continue
        w = w / sw
        xm = (w * xx).sum()
        var = (w * (xx - xm) ** 2).sum()
        ym = (w * y[lo:hi]).sum()
        if var > 1e-12 * max(1.0, (xx[-1] - xx[0]) ** 2):
            slope = (w * (xx - xm) * (y[lo:hi] - ym)).sum() / var
            out[j] = ym + slope * (x0 - xm)
        else:
            out[j] = ym
    return out


def _moving_average(x: np.ndarray, w: int) -> np.ndarray:
    c = np.cumsum(np.insert(x, 0, 0.0))
    return (c[w:] - c[:-w]) / w


def stl(values: np.ndarray, period: int = 7, seasonal: int = 13, trend: int | None = None,
        low_pass: int | None = None, inner: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (trend, seasonal, resid) of the STL inner loop without robustness weights.

    A series of less than two periods has a trend but no seasonal part.
    """
    y = np.asarray(values, dtype=float)
    n = len(y)
    if trend is None:
        trend = int(np.ceil(1.5 * period / (1 - 1.5 / seasonal)))
        trend += (trend % 2 == 0)
    if low_pass is None:
        low_pass = period + 1
        low_pass += (low_pass % 2 == 0)
    if n < 2 * period:
        tr = _loess(y, trend, np.arange(n, dtype=float)) if n else y.copy()
        return tr, np.zeros(n), y - tr
    tr = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        detr = y - tr
        cycle = np.empty(n + 2 * period)
        for s in range(period):
            sub = detr[s::period]
            m = len(sub)
            xs = np.arange(-1, m + 1, dtype=float)
            sm = _loess(sub, seasonal, xs)
            idx = s + period * np.arange(m + 2)
            cycle[idx] = sm
        lp = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        lp = _loess(lp, low_pass, np.arange(n, dtype=float))
        season = cycle[period:period + n] - lp
        tr = _loess(y - season, trend, np.arange(n, dtype=float))
    return tr, season, y - tr - season


def stl_decompose(regular: DataFrame, period: int = 7, seasonal: int = 13) -> DataFrame:
    """STL of each regular (gap-free) daily series into trend, weekly seasonal and residual.

    ``seasonal_fitted`` is false for series of less than two weeks, which have no seasonal part.
    Runs one pandas group per series on the executors; a series is bounded by
    the number of calendar days it spans.
    """
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        tr, se, re = stl(pdf["value"].to_numpy(dtype=float), period=period, seasonal=seasonal)
        return pd.DataFrame({"series": pdf["series"].to_numpy(), "day": pdf["day"].to_numpy(),
                             "observed": pdf["value"].to_numpy(dtype=float), "trend": tr,
                             "seasonal": se, "resid": re, "seasonal_fitted": len(pdf) >= 2 * period})

    return regular.select("series", "day", "value").groupBy("series").applyInPandas(fit, schema=STL_SCHEMA)


DAILY_CTE = """
daily AS (
  SELECT '*' AS series, CAST(starttime AS DATE) AS day, avg(max_amplitude) AS value, count(*) AS n_traces
  FROM traces GROUP BY 2
  UNION ALL
  SELECT station, CAST(starttime AS DATE), avg(max_amplitude), count(*) FROM traces GROUP BY 1, 2)
"""

DAILY_AMPLITUDE_SQL = "WITH " + DAILY_CTE + """
SELECT series, day, value, n_traces::BIGINT AS n_traces FROM daily
"""

DECOMPOSE_CTE = DAILY_CTE + """
, k AS (SELECT series, day, value, (row_number() OVER (PARTITION BY series ORDER BY day) - 1) AS i FROM daily),
f AS (
  SELECT *, count(*) OVER (PARTITION BY series) AS n,
         regr_slope(value, i) OVER (PARTITION BY series) AS b,
         regr_intercept(value, i) OVER (PARTITION BY series) AS a
  FROM k WHERE i < 365),
d AS (
  SELECT series, day, i, value AS observed,
         CASE WHEN n > 2 THEN a + b * i ELSE value END AS trend,
         round(0.5 * sin(2 * pi() * i / 365.0), 4) AS seasonal
  FROM f)
"""

LINEAR_DECOMPOSE_SQL = "WITH " + DECOMPOSE_CTE + """
SELECT series, day, i::INTEGER AS i, observed, trend, seasonal, round(observed - trend - seasonal, 4) AS resid
FROM d
"""

RESIDUAL_ANOMALIES_SQL = "WITH " + DECOMPOSE_CTE + """
, r AS (SELECT series, day, round(observed - trend - seasonal, 4) AS resid FROM d),
s AS (SELECT *, stddev_pop(resid) OVER (PARTITION BY series) AS sigma FROM r)
SELECT series, day, resid, sigma, 3 * sigma AS upper, -3 * sigma AS lower,
       (resid > 3 * sigma OR resid < -3 * sigma) AS is_anomaly
FROM s
"""

REGULARIZE_DAILY_SQL = "WITH " + DAILY_CTE + """
, b AS (SELECT series, min(day) AS d0, max(day) AS d1 FROM daily GROUP BY series),
g AS (SELECT series, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
j AS (
  SELECT g.series, g.day, daily.value,
         max(CASE WHEN daily.value IS NOT NULL THEN g.day END) OVER (PARTITION BY g.series ORDER BY g.day
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
         min(CASE WHEN daily.value IS NOT NULL THEN g.day END) OVER (PARTITION BY g.series ORDER BY g.day
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd
  FROM g LEFT JOIN daily ON g.series = daily.series AND g.day = daily.day),
v AS (
  SELECT j.*, p.value AS pv, q.value AS nv FROM j
  LEFT JOIN daily p ON p.series = j.series AND p.day = j.pd
  LEFT JOIN daily q ON q.series = j.series AND q.day = j.nd)
SELECT series, day,
       CASE WHEN value IS NOT NULL THEN value ELSE pv + (nv - pv) * (day - pd) / (nd - pd) END AS value,
       value IS NULL AS filled
FROM v
"""

BASELINE_FORECAST_SQL = """
WITH h AS (SELECT CAST(starttime AS DATE) AS day, avg(max_amplitude) AS value FROM traces GROUP BY 1),
s AS (SELECT avg(value) AS m, max(day) AS last FROM h)
SELECT k::INTEGER AS k, CAST(last + (k + 1) * INTERVAL 1 DAY AS DATE) AS day, round(m + 0.01 * k, 4) AS value
FROM s, range(0, 30) t(k)
"""

AMPLITUDE_FORECAST_DASHBOARD_SQL = """
WITH h AS (SELECT CAST(starttime AS DATE) AS day, avg(max_amplitude) AS value FROM traces GROUP BY 1),
s AS (SELECT avg(value) AS m, max(day) AS last FROM h)
SELECT day, coalesce(value, 0.0) AS value, 'history' AS type FROM h
UNION ALL
SELECT CAST(last + (k + 1) * INTERVAL 1 DAY AS DATE), coalesce(round(m + 0.01 * k, 4), 0.0), 'forecast'
FROM s, range(0, 30) t(k)
"""
