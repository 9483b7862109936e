"""Jobs over the trace layer: catalogue, maps, summaries, histories, daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tracelake import schemas
from tracelake.operators import catalog, earthquakes, features, layers, search, signal_features, snr, timeseries
from tracelake.session import fresh_dir
from tracelake.sources import catalogs, waveform_files
from tracelake.sources.tables import read_layer, read_table


def _traces(spark, data_dir):
    return read_table(spark, data_dir, "traces")


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per site of the trace layer."""
    return catalog.event_catalog(_traces(spark, data_dir))


def catalog_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 2 (10 rows) of sites with magnitude >= 3 and depth <= 100, newest first."""
    return catalog.catalog_page(_traces(spark, data_dir), page_number=2, limit=10, min_mag=3.0, max_depth=100.0)


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved catalogue search, its 200 newest matching sites."""
    return search.catalog_search(read_table(spark, data_dir, "saved_searches"), _traces(spark, data_dir), 200)


def risk_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, strongest amplitude and distinct stations, ranked."""
    return catalog.risk_map(_traces(spark, data_dir))


def risk_map_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, strongest amplitude and a sketch estimate of distinct stations."""
    return catalog.risk_map_approx(_traces(spark, data_dir))


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline numbers of the trace layer."""
    return catalog.silver_summary(_traces(spark, data_dir))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's traces, oldest first, numbered."""
    return catalog.station_history(_traces(spark, data_dir))


def rolling_amplitude_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 60 s station statistics, z-score and peak flag of every trace."""
    return features.rolling_amplitude_zscore(_traces(spark, data_dir))


def normalize_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detrended, z-scored samples of every trace."""
    from tracelake.functions.waveform import with_detrended_zscore
    t = _traces(spark, data_dir).select("network", "station", "starttime", "waveform_samples")
    return with_detrended_zscore(t, "waveform_samples", "waveform_normalized").select(
        "network", "station", "starttime", "waveform_normalized")


def _daily(spark, data_dir, per_station=True):
    return timeseries.daily_amplitude(_traces(spark, data_dir), per_station=per_station)


def daily_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean peak amplitude per day, overall and per station."""
    return _daily(spark, data_dir)


def linear_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line + yearly sine + residual of every daily series."""
    return timeseries.linear_decompose(_daily(spark, data_dir))


def residual_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual days beyond three standard deviations, per series."""
    return timeseries.residual_anomalies(timeseries.linear_decompose(_daily(spark, data_dir)))


def regularize_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily series with interpolated missing days."""
    return timeseries.regularize_daily(_daily(spark, data_dir))


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL (weekly) of every regularised daily series."""
    return timeseries.stl_decompose(timeseries.regularize_daily(_daily(spark, data_dir)))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-day baseline forecast of the overall daily mean amplitude."""
    return timeseries.baseline_forecast(_daily(spark, data_dir, per_station=False))


def amplitude_forecast_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall daily history stacked with its thirty-day forecast."""
    daily = _daily(spark, data_dir, per_station=False)
    return timeseries.history_with_forecast(daily, timeseries.baseline_forecast(daily))


def station_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace counts of every station for each hour of the day."""
    return catalog.station_activity_heatmap(read_table(spark, data_dir, "traces"))


def window_snr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal-to-noise ratio of every feature window, from its strongest trace."""
    return snr.window_snr(read_table(spark, data_dir, "traces"))


def signal_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, duration and dominant frequency of every feature window's strongest trace."""
    return signal_features.signal_feature_set(_traces(spark, data_dir))


def audit_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: rows of each layer, files without trace, missing and stale windows."""
    decoded = waveform_files.decode_waveform_files(read_table(spark, data_dir, "waveform_files")).where("status = 'SUCCESS'")
    return layers.audit_layers(decoded, _traces(spark, data_dir), read_table(spark, data_dir, "feature_windows"))


def compact_trace_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the trace layer without repeated deliveries and return it read back."""
    path = fresh_dir(spark, "compacted-traces")
    layers.write_compacted(_traces(spark, data_dir), path)
    columns = [*schemas.TRACES.fields, T.StructField("copies", T.LongType())]
    return read_layer(spark, path, T.StructType(columns)).select(*[c.name for c in columns])


def label_traces_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trace with the catalogued earthquake whose waves it recorded."""
    events = catalogs.upsert_feed_events(read_table(spark, data_dir, "feed_features"))
    return earthquakes.label_traces(_traces(spark, data_dir), earthquakes.strong_earthquakes(events))
