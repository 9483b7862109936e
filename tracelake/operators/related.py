"""Windows recorded by other stations at about the same time.

A band join on ``|t1 - t2| <= tolerance`` has no equality key, and Spark
would plan it as a nested loop.  Here both sides get a time bucket of width
``tolerance``; each candidate is copied into its own bucket and the two
neighbouring ones, and the join is an equi-join on the bucket followed by
the exact predicate.  The probe keeps its own bucket as the join key, so the
join output is already partitioned by probe bucket and the per-probe ranking
runs without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelake.functions import scoring
from tracelake.functions.waveform import effective_rate, time_axis, with_zscore_or_unchanged
from tracelake.operators.events import strongest_per_group

WINDOW_KEY = ["station", "lat", "lon", "depth", "window_start"]


def band_pairs(probes: DataFrame, candidates: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Ordered pairs (probe, candidate) at different stations within ``tolerance_s``.

    Probe columns are prefixed ``p_``, candidate columns ``c_``; ``_b`` is the
    probe's time bucket (the partitioning of the result).
    """
    width = tolerance_s * 1_000_000
    p = probes.select([F.col(c).alias(f"p_{c}") for c in probes.columns]) \
        .withColumn("_b", F.floor(F.unix_micros("p_window_start") / width).cast("long"))
    c = candidates.select([F.col(x).alias(f"c_{x}") for x in candidates.columns])
    own = F.floor(F.unix_micros("c_window_start") / width).cast("long")
    c = c.withColumn("_b", F.explode(F.array(own - 1, own, own + 1)))
    dt = F.abs(F.unix_micros("c_window_start") - F.unix_micros("p_window_start"))
    return p.join(c, on="_b", how="inner").filter((F.col("p_station") != F.col("c_station")) & (dt <= width))


def with_processed_waveform(gold: DataFrame) -> DataFrame:
    """Add ``waveform_z``, ``peak_z`` and ``n_samples`` (z-score, or unchanged when flat)."""
    return with_zscore_or_unchanged(gold, "waveform_normalized", "waveform_z", "peak_z", "n_samples")


def process_waveforms(gold: DataFrame) -> DataFrame:
    """Z-scored waveform, time axis, peak score and band for every window (no band-pass)."""
    g = gold.select(*WINDOW_KEY, "waveform_normalized", "sampling_rate_ds")
    z = with_processed_waveform(g)
    rate = effective_rate(F.col("sampling_rate_ds"))
    return z.select(
        *WINDOW_KEY, "waveform_z", time_axis(F.col("n_samples"), rate).alias("time_seconds"), "peak_z",
        scoring.ratio_band(F.col("peak_z")).alias("peak_band"), F.col("n_samples").cast("int"),
        F.lit(False).alias("filter_applied"))


def related_events(gold: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """For every window, the windows at other stations within ``tolerance_s``, strongest first."""
    probes = gold.select(*WINDOW_KEY)
    cands = gold.select(*WINDOW_KEY, "window_id", "mean_amplitude", "std_dev_amplitude", "mag")
    pairs = band_pairs(probes, cands, tolerance_s)
    w = Window.partitionBy("_b", *[f"p_{k}" for k in WINDOW_KEY]).orderBy(
        F.col("c_mean_amplitude").desc(), *[F.col(f"c_{k}").asc() for k in WINDOW_KEY])
    ratio = scoring.amplitude_ratio(F.col("c_mean_amplitude"), F.col("c_std_dev_amplitude"))
    return pairs.select(
        *[F.col(f"p_{k}").alias(f"probe_{k}") for k in WINDOW_KEY],
        *[F.col(f"c_{k}").alias(k) for k in WINDOW_KEY],
        F.col("c_window_id").alias("window_id"), F.col("c_mean_amplitude").alias("mean_amplitude"),
        F.col("c_mag").alias("mag"),
        scoring.haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("c_lat"), F.col("c_lon")).alias("distance_km"),
        ratio.alias("amplitude_ratio"), scoring.ratio_band(ratio).alias("ratio_band"),
        F.row_number().over(w).cast("int").alias("rank"))


def compare_waveforms(gold: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Every related pair with both z-scored waveforms, time axes, peaks and distance.

    Each window is z-scored once before the join; time axes are rebuilt from
    the sample count and rate after it, so they never travel through the
    shuffle.
    """
    z = with_processed_waveform(gold.select(*WINDOW_KEY, "waveform_normalized", "sampling_rate_ds")) \
        .drop("waveform_normalized")
    pairs = band_pairs(z, z, tolerance_s)
    return pairs.select(
        *[F.col(f"p_{k}").alias(f"probe_{k}") for k in WINDOW_KEY],
        *[F.col(f"c_{k}").alias(k) for k in WINDOW_KEY],
        F.col("p_waveform_z").alias("probe_z"),
        time_axis(F.col("p_n_samples"), effective_rate(F.col("p_sampling_rate_ds"))).alias("probe_t"),
        F.col("p_peak_z").alias("probe_peak"),
        F.col("c_waveform_z").alias("other_z"),
        time_axis(F.col("c_n_samples"), effective_rate(F.col("c_sampling_rate_ds"))).alias("other_t"),
        F.col("c_peak_z").alias("other_peak"),
        scoring.haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("c_lat"), F.col("c_lon")).alias("distance_km"))


def related_station_analysis(gold: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Per strongest daily event, the windows other stations recorded within a minute.

    Peak scores are computed once per window (a scalar), so neither the event
    pick nor the band join moves waveform arrays.
    """
    scored = with_processed_waveform(gold).drop("waveform_z", "n_samples").withColumnRenamed("peak_z", "peak")
    events = strongest_per_group(scored, ["lat", "lon", "day"], ["station", "depth", "window_start", "peak"])
    cands = scored.select(*WINDOW_KEY, "mean_amplitude", "std_dev_amplitude", "peak")
    pairs = band_pairs(events, cands, tolerance_s)
    w = Window.partitionBy("_b", "p_lat", "p_lon", "p_day").orderBy(
        F.col("c_mean_amplitude").desc(), *[F.col(f"c_{k}").asc() for k in WINDOW_KEY])
    return pairs.select(
        F.col("p_lat").alias("probe_lat"), F.col("p_lon").alias("probe_lon"), F.col("p_day").alias("probe_day"),
        F.col("p_station").alias("probe_station"), F.col("p_window_start").alias("probe_window_start"),
        *[F.col(f"c_{k}").alias(k) for k in WINDOW_KEY],
        F.row_number().over(w).cast("int").alias("rank"),
        F.col("c_mean_amplitude").alias("mean_amplitude"),
        scoring.haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("c_lat"), F.col("c_lon")).alias("distance_km"),
        scoring.amplitude_ratio(F.col("c_mean_amplitude"), F.col("c_std_dev_amplitude")).alias("amplitude_ratio"),
        F.col("p_peak").alias("probe_peak"), F.col("c_peak").alias("other_peak"))


RELATED_EVENTS_SQL = """
WITH p AS (SELECT station, lat, lon, depth, window_start FROM feature_windows),
c AS (SELECT station, lat, lon, depth, window_start, window_id, mean_amplitude, std_dev_amplitude, mag
      FROM feature_windows),
j AS (
  SELECT p.station AS probe_station, p.lat AS probe_lat, p.lon AS probe_lon, p.depth AS probe_depth,
         p.window_start AS probe_window_start, c.*,
         2 * 6371.0 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0))) AS distance_km
  FROM p JOIN c ON p.station <> c.station
       AND abs(epoch_us(c.window_start) - epoch_us(p.window_start)) <= 60000000,
  LATERAL (SELECT sin(radians(c.lat - p.lat) / 2) * sin(radians(c.lat - p.lat) / 2)
                + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - p.lon) / 2) * sin(radians(c.lon - p.lon) / 2) AS a))
SELECT probe_station, probe_lat, probe_lon, probe_depth, probe_window_start, station, lat, lon, depth,
       window_start, window_id, mean_amplitude, mag, distance_km,
       CASE WHEN std_dev_amplitude > 0 THEN abs(mean_amplitude) / std_dev_amplitude END AS amplitude_ratio,
       CASE WHEN std_dev_amplitude > 0 THEN
         CASE WHEN abs(mean_amplitude) / std_dev_amplitude > 10 THEN 'high'
              WHEN abs(mean_amplitude) / std_dev_amplitude > 5 THEN 'medium' ELSE 'low' END END AS ratio_band,
       (row_number() OVER (PARTITION BY probe_station, probe_lat, probe_lon, probe_depth, probe_window_start
                          ORDER BY mean_amplitude DESC, station, lat, lon, depth, window_start))::INTEGER AS rank
FROM j
"""

# Rounding in the reference SQL follows Spark's round: half up on the value's decimal text.
PROCESSED_CTE = """
pb AS (
  SELECT station, lat, lon, depth, window_start, day, mean_amplitude, std_dev_amplitude,
         coalesce(waveform_normalized, []::DOUBLE[]) AS x,
         CASE WHEN sampling_rate_ds IS NULL OR sampling_rate_ds = 0 THEN 100.0 ELSE sampling_rate_ds END AS rate
  FROM feature_windows),
ps AS (SELECT *, len(x) AS n, list_avg(x) AS m, sqrt(list_aggregate(x, 'var_pop')) AS sd FROM pb),
proc AS (
  SELECT *, CASE WHEN n > 0 AND sd > 1e-12 THEN list_transform(x, lambda v: (v - m) / sd) ELSE x END AS wz,
         list_transform(range(n), lambda i: round(CAST(i / rate AS VARCHAR)::DECIMAL(38, 12), 4)::DOUBLE) AS t
  FROM ps),
pk AS (SELECT *, round(CAST(coalesce(list_max(list_transform(wz, lambda v: abs(v))), 0.0) AS VARCHAR)::DECIMAL(38, 12), 4)::DOUBLE AS peak
        FROM proc)
"""

PROCESS_WAVEFORMS_SQL = "WITH " + PROCESSED_CTE + """
SELECT station, lat, lon, depth, window_start, wz AS waveform_z, t AS time_seconds, peak AS peak_z,
       CASE WHEN peak > 10 THEN 'high' WHEN peak > 5 THEN 'medium' ELSE 'low' END AS peak_band,
       n::INTEGER AS n_samples, false AS filter_applied
FROM pk
"""

COMPARE_WAVEFORMS_SQL = "WITH " + PROCESSED_CTE + """
SELECT p.station AS probe_station, p.lat AS probe_lat, p.lon AS probe_lon, p.depth AS probe_depth,
       p.window_start AS probe_window_start, c.station, c.lat, c.lon, c.depth, c.window_start,
       p.wz AS probe_z, p.t AS probe_t, p.peak AS probe_peak, c.wz AS other_z, c.t AS other_t, c.peak AS other_peak,
       2 * 6371.0 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0))) AS distance_km
FROM pk p JOIN pk c ON p.station <> c.station
     AND abs(epoch_us(c.window_start) - epoch_us(p.window_start)) <= 60000000,
LATERAL (SELECT sin(radians(c.lat - p.lat) / 2) * sin(radians(c.lat - p.lat) / 2)
              + cos(radians(p.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - p.lon) / 2) * sin(radians(c.lon - p.lon) / 2) AS a)
"""

RELATED_STATION_ANALYSIS_SQL = "WITH " + PROCESSED_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lat, lon, day
                               ORDER BY mean_amplitude DESC, station, depth, window_start) AS k
  FROM pk),
ev AS (SELECT * FROM ranked WHERE k = 1),
j AS (
  SELECT e.lat AS probe_lat, e.lon AS probe_lon, e.day AS probe_day, e.station AS probe_station,
         e.window_start AS probe_window_start, c.station, c.lat, c.lon, c.depth, c.window_start,
         c.mean_amplitude,
         2 * 6371.0 * atan2(sqrt(least(greatest(a, 0.0), 1.0)), sqrt(1 - least(greatest(a, 0.0), 1.0))) AS distance_km,
         CASE WHEN c.std_dev_amplitude > 0 THEN abs(c.mean_amplitude) / c.std_dev_amplitude END AS amplitude_ratio,
         e.peak AS probe_peak, c.peak AS other_peak
  FROM ev e JOIN pk c ON e.station <> c.station
       AND abs(epoch_us(c.window_start) - epoch_us(e.window_start)) <= 60000000,
  LATERAL (SELECT sin(radians(c.lat - e.lat) / 2) * sin(radians(c.lat - e.lat) / 2)
                + cos(radians(e.lat)) * cos(radians(c.lat)) * sin(radians(c.lon - e.lon) / 2) * sin(radians(c.lon - e.lon) / 2) AS a))
SELECT probe_lat, probe_lon, probe_day, probe_station, probe_window_start, station, lat, lon, depth, window_start,
       (row_number() OVER (PARTITION BY probe_lat, probe_lon, probe_day
                          ORDER BY mean_amplitude DESC, station, lat, lon, depth, window_start))::INTEGER AS rank,
       mean_amplitude, distance_km, amplitude_ratio, probe_peak, other_peak
FROM j
"""
