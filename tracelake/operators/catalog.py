"""Site catalogue, maps, summaries and lookups over the trace and window layers.

A *site* is a distinct (lat, lon): the station position stored with each
trace.  Every grouping here is a hash aggregate with map-side partial
aggregation, so a busy site is pre-reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions.scoring import site_event_id
from tracelake.operators.ordering import page, sequence_by_bucket, with_totals
from tracelake.session import checkpoint_root


def event_catalog(traces: DataFrame) -> DataFrame:
    """One row per site: id, earliest start, deepest depth, peak amplitude, magnitude, counts."""
    return (traces.groupBy("lat", "lon").agg(
        F.min("starttime").alias("time"), F.max("depth").alias("depth"),
        F.max("max_amplitude").alias("peak_amplitude"), F.max("mag").alias("mag"),
        F.count(F.lit(1)).alias("n_traces"), F.count_distinct("station").alias("n_stations"))
        .select(site_event_id(F.col("lat"), F.col("lon")).alias("event_id"), "time",
                F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "depth",
                "peak_amplitude", "mag", "n_traces", "n_stations"))


def catalog_page(traces: DataFrame, page_number: int = 1, limit: int = 10,
                 min_mag: float | None = None, max_mag: float | None = None,
                 min_depth: float | None = None, max_depth: float | None = None,
                 min_lat: float | None = None, max_lat: float | None = None,
                 min_lon: float | None = None, max_lon: float | None = None) -> DataFrame:
    """One page of the site catalogue, newest first, with total and page count.

    Bounds are inclusive and apply after grouping; the total counts every
    matching site, independently of the page.  The matching catalogue (one
    row per site) is checkpointed to the shared folder, so the trace layer is
    aggregated once for both the page and the total.
    """
    cat = event_catalog(traces)
    for col, lo, hi in (("mag", min_mag, max_mag), ("depth", min_depth, max_depth),
                        ("latitude", min_lat, max_lat), ("longitude", min_lon, max_lon)):
        if lo is not None:
            cat = cat.filter(F.col(col) >= lo)
        if hi is not None:
            cat = cat.filter(F.col(col) <= hi)
    checkpoint_root(cat.sparkSession)
    cat = cat.checkpoint()
    rows = page(cat, [F.col("time").desc(), F.col("event_id").asc()], page_number, limit)
    out = with_totals(rows, cat, limit)
    return out.select("position", "event_id", "time", "latitude", "longitude", "depth", "mag",
                      "peak_amplitude", "total", "total_pages")


def risk_map(traces: DataFrame, min_lat=None, max_lat=None, min_lon=None, max_lon=None,
             start_year: int | None = None, end_year: int | None = None,
             min_intensity: float | None = None, limit: int | None = None) -> DataFrame:
    """Per site: strongest amplitude and number of distinct stations, strongest first.

    Box and year bounds act before grouping (the year bounds become a range on
    ``starttime`` so they reach the scan); ``min_intensity`` bounds the site
    maximum after grouping.  Sites are ranked within ranges of amplitude, so no
    task ranks them all.
    """
    t = traces
    if min_lat is not None:
        t = t.filter(F.col("lat") >= min_lat)
    if max_lat is not None:
        t = t.filter(F.col("lat") <= max_lat)
    if min_lon is not None:
        t = t.filter(F.col("lon") >= min_lon)
    if max_lon is not None:
        t = t.filter(F.col("lon") <= max_lon)
    if start_year is not None:
        t = t.filter(F.col("starttime") >= F.make_timestamp(F.lit(start_year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    if end_year is not None:
        t = t.filter(F.col("starttime") < F.make_timestamp(F.lit(end_year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    sites = t.groupBy("lat", "lon").agg(F.max("max_amplitude").alias("max_amplitude"),
                                        F.count_distinct("station").alias("station_count"))
    if min_intensity is not None:
        sites = sites.filter(F.col("max_amplitude") >= min_intensity)
    order = [F.col("max_amplitude").desc(), F.col("lat").asc(), F.col("lon").asc()]
    if limit is not None:
        ranked = page(sites, order, 1, limit).withColumnRenamed("position", "rank")
    else:
        step = F.floor(F.nanvl(F.log2(F.greatest("max_amplitude", F.lit(1e-300))), F.lit(2000.0)) * 64)
        ranked = sequence_by_bucket(sites, [], F.coalesce(step, F.lit(-100_000)), order, False, "rank")
    return ranked.select("lat", "lon", "max_amplitude", "station_count", F.col("rank").cast("int"))


def risk_map_approx(traces: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per site: exact max amplitude and a sketch-based distinct station estimate.

    Uses a mergeable HyperLogLog sketch (about 1.6 % standard error at
    lg_config_k = 12), which counts small sets exactly, so very large trace
    layers never hold the set of station codes per site.
    """
    return traces.groupBy("lat", "lon").agg(
        F.max("max_amplitude").alias("max_amplitude"),
        F.hll_sketch_estimate(F.hll_sketch_agg("station", lg_config_k)).cast("long").alias("station_count_est"))


def silver_summary(traces: DataFrame) -> DataFrame:
    """Trace count, mean and max magnitude (2 decimals), days covered; zeros when empty."""
    return traces.agg(
        F.count(F.lit(1)).alias("total_traces"),
        F.coalesce(F.round(F.avg("mag"), 2), F.lit(0.0)).alias("avg_mag"),
        F.coalesce(F.round(F.max("mag"), 2), F.lit(0.0)).alias("max_mag"),
        F.coalesce(F.datediff(F.max(F.to_date("starttime")), F.min(F.to_date("starttime"))), F.lit(0))
        .cast("int").alias("days_covered"))


def list_stations(traces: DataFrame, gold: DataFrame) -> DataFrame:
    """Distinct station codes per layer: traces, windows, windows with a waveform."""
    a = traces.filter(F.col("station").isNotNull()).select(F.lit("traces").alias("layer"), "station").distinct()
    b = gold.filter(F.col("station").isNotNull()).select(F.lit("windows").alias("layer"), "station").distinct()
    c = (gold.filter(F.col("waveform_normalized").isNotNull() & F.col("station").isNotNull())
         .select(F.lit("windows_with_waveform").alias("layer"), "station").distinct())
    return a.unionByName(b).unionByName(c)


HISTORY_COLUMNS = ["station", "network", "starttime", "endtime", "sampling_rate", "npts", "max_amplitude",
                   "mag", "lat", "lon", "depth", "signal_unit"]


def station_history(traces: DataFrame, station: str | None = None) -> DataFrame:
    """Every trace of a station (or of each), oldest first, with a 1-based ``seq``.

    The sequence is numbered per (station, day) in parallel and offset by the
    counts of earlier days, so a station with a huge history is not numbered
    in a single task.
    """
    t = traces.select(*HISTORY_COLUMNS)
    if station is not None:
        t = t.filter(F.col("station") == station)
    order = [F.col("starttime").asc(), F.col("network").asc(), F.col("endtime").asc(), F.col("sampling_rate").asc(),
             F.col("npts").asc(), F.col("max_amplitude").asc(), F.col("mag").asc(), F.col("lat").asc(),
             F.col("lon").asc(), F.col("depth").asc(), F.col("signal_unit").asc()]
    seq = sequence_by_bucket(t, ["station"], F.to_date("starttime"), order, True, "seq")
    return seq.select("station", "seq", *HISTORY_COLUMNS[1:])


GOLD_STATS_COLUMNS = ["station", "hour", "lat", "lon", "depth", "window_start", "window_end",
                      "mean_amplitude", "std_dev_amplitude", "count_peaks", "mag", "start_time_utc",
                      "signal_unit", "sampling_rate_ds", "day", "window_id"]


def gold_window_stats(gold: DataFrame, station: str | None = None, min_depth: float | None = 5.0,
                      max_depth: float | None = 150.0, min_amplitude: float | None = 100.0,
                      min_peaks: int | None = 1, day=None, limit: int | None = None) -> DataFrame:
    """Windows passing the filters, without the waveform array, newest first.

    ``position`` ranks by window_start descending, then station, lat, lon,
    depth.  Without a limit the positions are computed bucket by bucket (per
    day) so the whole result is never ranked in one task.
    """
    g = gold.select(*GOLD_STATS_COLUMNS)
    if station is not None:
        g = g.filter(F.col("station") == station)
    if min_depth is not None:
        g = g.filter(F.col("depth") >= min_depth)
    if max_depth is not None:
        g = g.filter(F.col("depth") <= max_depth)
    if min_amplitude is not None:
        g = g.filter(F.col("mean_amplitude") >= min_amplitude)
    if min_peaks is not None:
        g = g.filter(F.col("count_peaks") >= min_peaks)
    if day is not None:
        g = g.filter(F.col("day") == F.lit(day).cast("date"))
    order = [F.col("window_start").desc(), F.col("station").asc(), F.col("lat").asc(),
             F.col("lon").asc(), F.col("depth").asc()]
    if limit is not None:
        out = page(g, order, 1, limit)
    else:
        out = sequence_by_bucket(g, [], F.to_date("window_start"), order, False, "position") \
            .withColumn("position", F.col("position").cast("int"))
    return out.select("position", *GOLD_STATS_COLUMNS)


WAVEFORM_LOOKUP_COLUMNS = ["station", "window_start", "window_end", "start_time_utc", "signal_unit",
                           "sampling_rate_ds", "mean_amplitude", "std_dev_amplitude", "count_peaks",
                           "mag", "depth", "waveform_normalized"]


def waveform_by_id(gold: DataFrame, ids: DataFrame) -> DataFrame:
    """One window per requested ``window_id``: the strongest, then lowest lat, lon, depth.

    ``ids`` is a DataFrame with a ``window_id`` column; it is applied as a
    semi-join, so any number of ids can be resolved in one pass.  If it has a
    ``day`` column too, only those days of the layer are read.
    """
    keys = [c for c in ("window_id", "day") if c in ids.columns]
    wanted = gold.join(ids.select(*keys).distinct(), on=keys, how="left_semi")
    key = F.struct((-F.col("mean_amplitude")).alias("a"), F.col("lat"), F.col("lon"), F.col("depth"))
    return (wanted.groupBy("window_id")
            .agg(F.min_by(F.struct(*WAVEFORM_LOOKUP_COLUMNS), key).alias("_w"),
                 F.count(F.lit(1)).alias("n_rows_with_id"))
            .select("window_id", "_w.*", "n_rows_with_id"))


def window_ids_of_year(gold: DataFrame, year: int) -> DataFrame:
    """Distinct window ids of one calendar year with their day (a range on ``day``, so it prunes partitions)."""
    return (gold.filter((F.col("day") >= F.lit(f"{year}-01-01").cast("date"))
                        & (F.col("day") <= F.lit(f"{year}-12-31").cast("date")))
            .select("window_id", "day").distinct())


def latest_waveforms(gold: DataFrame, station: str | None = None, limit: int = 50) -> DataFrame:
    """Per station, the ``limit`` newest windows that carry a waveform."""
    g = gold.filter(F.col("waveform_normalized").isNotNull())
    if station is not None:
        g = g.filter(F.col("station") == station)
    w = Window.partitionBy("station").orderBy(F.col("window_start").desc(), F.col("lat").asc(),
                                              F.col("lon").asc(), F.col("depth").asc())
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= limit)
            .select("station", "rank", "lat", "lon", "depth", "window_start", "start_time_utc",
                    "signal_unit", "sampling_rate_ds", "mean_amplitude", "count_peaks",
                    "waveform_normalized"))


# Reference SQL (DuckDB) for the queries above, over views named like the tables.
EVENT_CATALOG_SQL = """
SELECT md5(printf('%.6f|%.6f', lat, lon)) AS event_id, min(starttime) AS time, lat AS latitude,
       lon AS longitude, max(depth) AS depth, max(max_amplitude) AS peak_amplitude, max(mag) AS mag,
       count(*)::BIGINT AS n_traces, count(DISTINCT station)::BIGINT AS n_stations
FROM traces GROUP BY lat, lon
"""

CATALOG_PAGE_SQL = """
WITH c AS (
  SELECT md5(printf('%.6f|%.6f', lat, lon)) AS event_id, min(starttime) AS time, lat AS latitude,
         lon AS longitude, max(depth) AS depth, max(mag) AS mag, max(max_amplitude) AS peak_amplitude
  FROM traces GROUP BY lat, lon),
m AS (SELECT * FROM c WHERE mag >= 3.0 AND depth <= 100.0),
r AS (SELECT *, row_number() OVER (ORDER BY time DESC, event_id) AS position FROM m)
SELECT position::INTEGER AS position, event_id, time, latitude, longitude, depth, mag, peak_amplitude,
       (SELECT count(*) FROM m)::BIGINT AS total,
       ceil((SELECT count(*) FROM m) / 10.0)::BIGINT AS total_pages
FROM r WHERE position BETWEEN 11 AND 20
"""

RISK_MAP_SQL = """
WITH s AS (SELECT lat, lon, max(max_amplitude) AS max_amplitude,
                  count(DISTINCT station)::BIGINT AS station_count FROM traces GROUP BY lat, lon)
SELECT lat, lon, max_amplitude, station_count,
       (row_number() OVER (ORDER BY max_amplitude DESC, lat, lon))::INTEGER AS rank
FROM s
"""

SILVER_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_traces, coalesce(round(avg(mag), 2), 0.0) AS avg_mag,
       coalesce(round(max(mag), 2), 0.0) AS max_mag,
       coalesce(max(CAST(starttime AS DATE)) - min(CAST(starttime AS DATE)), 0)::INTEGER AS days_covered
FROM traces
"""

LIST_STATIONS_SQL = """
SELECT DISTINCT 'traces' AS layer, station FROM traces WHERE station IS NOT NULL
UNION ALL SELECT DISTINCT 'windows', station FROM feature_windows WHERE station IS NOT NULL
UNION ALL SELECT DISTINCT 'windows_with_waveform', station FROM feature_windows
          WHERE waveform_normalized IS NOT NULL AND station IS NOT NULL
"""

STATION_HISTORY_SQL = """
SELECT station,
       row_number() OVER (PARTITION BY station ORDER BY starttime, network, endtime, sampling_rate, npts,
                          max_amplitude, mag, lat, lon, depth, signal_unit)::BIGINT AS seq,
       network, starttime, endtime, sampling_rate, npts, max_amplitude, mag, lat, lon, depth, signal_unit
FROM traces
"""

GOLD_WINDOW_STATS_SQL = """
SELECT (row_number() OVER (ORDER BY window_start DESC, station, lat, lon, depth))::INTEGER AS position,
       station, hour, lat, lon, depth, window_start, window_end, mean_amplitude, std_dev_amplitude,
       count_peaks, mag, start_time_utc, signal_unit, sampling_rate_ds, day, window_id
FROM feature_windows
WHERE depth >= 5.0 AND depth <= 150.0 AND mean_amplitude >= 100.0 AND count_peaks >= 1
"""

WAVEFORM_BY_ID_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY window_id ORDER BY mean_amplitude DESC, lat, lon, depth) AS k,
         count(*) OVER (PARTITION BY window_id) AS n
  FROM feature_windows WHERE year(day) = 2011)
SELECT window_id, station, window_start, window_end, start_time_utc, signal_unit, sampling_rate_ds,
       mean_amplitude, std_dev_amplitude, count_peaks, mag, depth, waveform_normalized,
       n::BIGINT AS n_rows_with_id
FROM r WHERE k = 1
"""

LATEST_WAVEFORMS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY window_start DESC, lat, lon, depth) AS rank
  FROM feature_windows WHERE waveform_normalized IS NOT NULL)
SELECT station, rank::INTEGER AS rank, lat, lon, depth, window_start, start_time_utc, signal_unit,
       sampling_rate_ds, mean_amplitude, count_peaks, waveform_normalized
FROM r WHERE rank <= 50
"""


LAYER_VIEWS = ("silver", "gold", "gold_stats", "gold_waveform")


def register_layer_views(traces: DataFrame, gold: DataFrame) -> DataFrame:
    """Register the layer views for SQL users and return (view, rows) for each.

    ``silver`` and ``gold`` are the layers, ``gold_stats`` is the feature layer
    without its waveform arrays (so SQL over it never reads them), and
    ``gold_waveform`` holds the windows that carry a waveform.
    """
    traces.createOrReplaceTempView("silver")
    gold.createOrReplaceTempView("gold")
    gold.drop("waveform_normalized").createOrReplaceTempView("gold_stats")
    gold.filter(F.col("waveform_normalized").isNotNull()).createOrReplaceTempView("gold_waveform")
    spark = gold.sparkSession
    counts = [spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view"), "rows")
              for v in LAYER_VIEWS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LAYER_VIEWS_SQL = """
SELECT 'silver' AS view, count(*)::BIGINT AS rows FROM traces
UNION ALL SELECT 'gold', count(*) FROM feature_windows
UNION ALL SELECT 'gold_stats', count(*) FROM feature_windows
UNION ALL SELECT 'gold_waveform', count(*) FROM feature_windows WHERE waveform_normalized IS NOT NULL
"""


def station_activity_heatmap(traces: DataFrame) -> DataFrame:
    """Trace counts per station and UTC hour of day, silent hours included (24 rows per station)."""
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    counts = traces.groupBy("station", F.hour("starttime").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return (counts.select("station").distinct().select("station", hours).join(counts, ["station", "hour"], "left")
            .select("station", "hour", F.coalesce("n", F.lit(0)).cast("long").alias("n_traces")))


STATION_ACTIVITY_HEATMAP_SQL = """
SELECT s.station, h.hour::INTEGER AS hour, count(t.station)::BIGINT AS n_traces
FROM (SELECT DISTINCT station FROM traces) s CROSS JOIN (SELECT unnest(range(24)) AS hour) h
LEFT JOIN traces t ON t.station = s.station AND hour(t.starttime) = h.hour
GROUP BY 1, 2
"""
