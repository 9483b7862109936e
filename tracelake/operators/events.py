"""Strongest daily events and the alert views built on them.

An *event* is, per site (lat, lon) and UTC day, the feature window with the
highest mean amplitude; ties go to the lower station code, then the lower
depth, then the earlier window start.  The pick is a grouped ``min_by`` on a
struct ordering key, which Spark aggregates partially on the map side before
the shuffle, so one hot site never sends all its windows to a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import scoring

EVENT_COLUMNS = [
    "lat", "lon", "day", "station", "window_id", "window_start", "window_end",
    "start_time_utc", "signal_unit", "depth", "hour", "sampling_rate_ds",
    "mean_amplitude", "std_dev_amplitude", "count_peaks", "mag",
]


def strongest_order_key() -> Column:
    """Ordering key whose minimum is the strongest window of a group."""
    return F.struct(
        (-F.col("mean_amplitude")).alias("neg_amp"), F.col("station"), F.col("depth"),
        F.col("window_start"),
    )


def strongest_per_group(gold: DataFrame, keys: list[str], carry: list[str]) -> DataFrame:
    """Per ``keys``, the row with the highest mean amplitude (strongest order)."""
    return (gold.groupBy(*keys)
            .agg(F.min_by(F.struct(*[F.col(c) for c in carry]), strongest_order_key()).alias("_e"))
            .select(*keys, "_e.*"))


def strongest_daily_events(gold: DataFrame, min_mag: float | None = 2.0,
                           max_depth: float | None = 300.0, station: str | None = None,
                           day=None, year: int | None = None, min_peaks: int | None = None,
                           min_mean_amplitude: float | None = None, limit: int | None = None) -> DataFrame:
    """Filter first, then keep the strongest window per (lat, lon, day).

    Every bound is inclusive and optional (``None`` means no predicate).  The
    filters are plain column predicates, so they reach the Parquet scan.
    With ``limit`` only the newest events are kept, by a top-k.
    """
    conds = []
    if min_mag is not None:
        conds.append(F.col("mag") >= min_mag)
    if max_depth is not None:
        conds.append(F.col("depth") <= max_depth)
    if station is not None:
        conds.append(F.col("station") == station)
    if day is not None:
        conds.append(F.col("day") == F.lit(day).cast("date"))
    if year is not None:
        conds.append(F.year("day") == year)
    if min_peaks is not None:
        conds.append(F.col("count_peaks") >= min_peaks)
    if min_mean_amplitude is not None:
        conds.append(F.col("mean_amplitude") >= min_mean_amplitude)
    filtered = gold
    for c in conds:
        filtered = filtered.filter(c)
    carry = [c for c in EVENT_COLUMNS if c not in ("lat", "lon", "day")]
    events = strongest_per_group(filtered, ["lat", "lon", "day"], carry).select(*EVENT_COLUMNS)
    if limit is not None:
        events = newest_events(events, limit).drop("position")
    return events


def newest_events(events: DataFrame, limit: int) -> DataFrame:
    """The newest ``limit`` events with a 1-based position (top-k, not a sort of everything)."""
    order = [F.col("window_start").desc(), F.col("lat").asc(), F.col("lon").asc()]
    top = events.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def alert_kpis(events: DataFrame) -> DataFrame:
    """Number of events, events with magnitude >= 5, and mean magnitude (0 if none)."""
    return events.agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("mag") >= 5.0).alias("n_critical"),
        F.coalesce(F.avg("mag"), F.lit(0.0)).alias("avg_mag"),
    )


def busiest_station(events: DataFrame) -> DataFrame:
    """Station with the most events; ties to the one whose oldest event is latest, then lower code."""
    per = events.groupBy("station").agg(F.count(F.lit(1)).alias("n_events"),
                                        F.min("window_start").alias("_oldest"))
    return (per.orderBy(F.col("n_events").desc(), F.col("_oldest").desc(), F.col("station").asc())
            .limit(1).select("station", "n_events"))


def station_positions(events: DataFrame) -> DataFrame:
    """One position per station: that of its newest event (ties: lower lat, then lon)."""
    key = F.struct((-F.unix_micros("window_start")).alias("t"), F.col("lat"), F.col("lon"))
    return (events.groupBy("station")
            .agg(F.min_by(F.struct("lat", "lon", "window_start"), key).alias("_p"))
            .select("station", "_p.lat", "_p.lon", "_p.window_start"))


def alert_sheets(events: DataFrame, k: int = 100) -> DataFrame:
    """The newest ``k`` events with danger level, Mercalli grade and response tier."""
    top = newest_events(events, k)
    mag = F.col("mag")
    return top.select(
        F.col("position").cast("int"), "window_id", "station", "window_start", "lat", "lon",
        "depth", "mag", scoring.danger_level(mag).alias("danger_level"),
        scoring.mercalli(mag).alias("mercalli"), scoring.response_tier(mag).cast("int").alias("response_tier"),
    )


def event_severity(gold: DataFrame) -> DataFrame:
    """Danger level, response tier and Mercalli grade for every window."""
    mag = F.col("mag")
    return gold.select(
        "station", "lat", "lon", "depth", "window_start", "mag",
        scoring.danger_level(mag).alias("danger_level"),
        scoring.response_tier(mag).cast("int").alias("response_tier"),
        scoring.mercalli(mag).alias("mercalli"),
    )


def window_amplitude_labels(gold: DataFrame) -> DataFrame:
    """Display labels per window: amplitude text, amplitude ratio and its band."""
    ratio = scoring.amplitude_ratio(F.col("mean_amplitude"), F.col("std_dev_amplitude"))
    return gold.select(
        "station", "lat", "lon", "depth", "window_start",
        scoring.amplitude_text(F.col("mean_amplitude")).alias("amplitude_text"),
        ratio.alias("amplitude_ratio"), scoring.ratio_band(ratio).alias("ratio_band"),
    )


# Reference SQL (DuckDB) for the queries above, over views named like the tables.
STRONGEST_EVENTS_CTE = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lon, day
                               ORDER BY mean_amplitude DESC, station, depth, window_start) AS rn
  FROM feature_windows {where}
), events AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
"""

STRONGEST_DAILY_EVENTS_SQL = "WITH " + STRONGEST_EVENTS_CTE.format(
    where="WHERE mag >= 2.0 AND depth <= 300.0") + """
SELECT lat, lon, day, station, window_id, window_start, window_end, start_time_utc, signal_unit,
       depth, hour, sampling_rate_ds, mean_amplitude, std_dev_amplitude, count_peaks, mag
FROM events
"""

ALERT_KPIS_SQL = "WITH " + STRONGEST_EVENTS_CTE.format(where="") + """
SELECT count(*)::BIGINT AS n_events, count(*) FILTER (WHERE mag >= 5.0)::BIGINT AS n_critical,
       coalesce(avg(mag), 0.0)::DOUBLE AS avg_mag
FROM events
"""

BUSIEST_STATION_SQL = "WITH " + STRONGEST_EVENTS_CTE.format(where="") + """
SELECT station, count(*)::BIGINT AS n_events FROM events GROUP BY station
ORDER BY n_events DESC, min(window_start) DESC, station LIMIT 1
"""

STATION_POSITIONS_SQL = "WITH " + STRONGEST_EVENTS_CTE.format(where="") + """
, r AS (SELECT station, lat, lon, window_start,
               row_number() OVER (PARTITION BY station ORDER BY window_start DESC, lat, lon) AS k
        FROM events)
SELECT station, lat, lon, window_start FROM r WHERE k = 1
"""

ALERT_SHEETS_SQL = "WITH " + STRONGEST_EVENTS_CTE.format(where="") + """
, top AS (SELECT *, row_number() OVER (ORDER BY window_start DESC, lat, lon) AS position FROM events)
SELECT position::INTEGER AS position, window_id, station, window_start, lat, lon, depth, mag,
       CASE WHEN mag >= 6 THEN 'critical' WHEN mag >= 4 THEN 'high' ELSE 'low' END AS danger_level,
       CASE WHEN mag >= 8 THEN 'XII' WHEN mag >= 7 THEN 'X' WHEN mag >= 6 THEN 'VIII'
            WHEN mag >= 5 THEN 'VI' WHEN mag >= 4 THEN 'IV' WHEN mag >= 3 THEN 'II' ELSE 'I' END AS mercalli,
       (CASE WHEN mag >= 6 THEN 3 WHEN mag >= 4 THEN 2 ELSE 1 END)::INTEGER AS response_tier
FROM top WHERE position <= 100
"""

EVENT_SEVERITY_SQL = """
SELECT station, lat, lon, depth, window_start, mag,
       CASE WHEN mag >= 6 THEN 'critical' WHEN mag >= 4 THEN 'high' ELSE 'low' END AS danger_level,
       (CASE WHEN mag >= 6 THEN 3 WHEN mag >= 4 THEN 2 ELSE 1 END)::INTEGER AS response_tier,
       CASE WHEN mag >= 8 THEN 'XII' WHEN mag >= 7 THEN 'X' WHEN mag >= 6 THEN 'VIII'
            WHEN mag >= 5 THEN 'VI' WHEN mag >= 4 THEN 'IV' WHEN mag >= 3 THEN 'II' ELSE 'I' END AS mercalli
FROM feature_windows
"""

WINDOW_AMPLITUDE_LABELS_SQL = """
WITH b AS (
  SELECT station, lat, lon, depth, window_start, mean_amplitude AS v, mean_amplitude * 1e6 AS um,
         CASE WHEN std_dev_amplitude > 0 THEN abs(mean_amplitude) / std_dev_amplitude END AS amplitude_ratio
  FROM feature_windows)
SELECT station, lat, lon, depth, window_start,
       CASE WHEN v IS NULL OR isnan(v) OR isinf(v) THEN 'N/A'
            WHEN um < 0.001 THEN printf('%.2f', round(um * 1000, 2)) || ' nm'
            WHEN um < 1 THEN printf('%.4f', round(um, 4)) || ' µm'
            ELSE printf('%.3f', round(um, 3)) || ' µm' END AS amplitude_text,
       amplitude_ratio,
       CASE WHEN amplitude_ratio IS NULL OR isnan(amplitude_ratio) OR isinf(amplitude_ratio) THEN NULL
            WHEN amplitude_ratio > 10 THEN 'high' WHEN amplitude_ratio > 5 THEN 'medium'
            ELSE 'low' END AS ratio_band
FROM b
"""
