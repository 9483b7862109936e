"""Serving jobs over the feature-window layer: events, alerts, lookups, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracelake.operators import alignment, catalog, earthquakes, events, related, search
from tracelake.sources.tables import read_table


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_windows")


def strongest_daily_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day, the strongest window with magnitude >= 2 and depth <= 300."""
    return events.strongest_daily_events(_gold(spark, data_dir), min_mag=2.0, max_depth=300.0)


def _all_events(spark, data_dir):
    return events.strongest_daily_events(_gold(spark, data_dir), min_mag=None, max_depth=None)


def alert_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline alert numbers over all strongest daily events."""
    return events.alert_kpis(_all_events(spark, data_dir))


def busiest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station that is strongest at the most site-days."""
    return events.busiest_station(_all_events(spark, data_dir))


def station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One map position per station from its newest event."""
    return events.station_positions(_all_events(spark, data_dir))


def alert_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest events as alert sheets."""
    return events.alert_sheets(_all_events(spark, data_dir), 100)


def alert_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved civil-protection search, up to 500 newest matching events each."""
    return search.alert_search(read_table(spark, data_dir, "saved_searches"), _gold(spark, data_dir), 500)


def event_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Danger level, response tier and Mercalli grade of every window."""
    return events.event_severity(_gold(spark, data_dir))


def window_amplitude_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display labels (amplitude text, ratio, band) of every window."""
    return events.window_amplitude_labels(_gold(spark, data_dir))


def gold_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows with depth 5-150, mean amplitude >= 100 and a peak, newest first."""
    return catalog.gold_window_stats(_gold(spark, data_dir), min_depth=5.0, max_depth=150.0,
                                     min_amplitude=100.0, min_peaks=1)


def waveform_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every window id of 2011 to one window with its waveform."""
    gold = _gold(spark, data_dir)
    return catalog.waveform_by_id(gold, catalog.window_ids_of_year(gold, 2011))


def latest_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, its 50 newest windows that carry a waveform."""
    return catalog.latest_waveforms(_gold(spark, data_dir), limit=50)


def related_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every window, the windows of other stations within 60 s."""
    return related.related_events(_gold(spark, data_dir), 60)


def compare_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both z-scored waveforms of every related pair."""
    return related.compare_waveforms(_gold(spark, data_dir), 60)


def related_station_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest daily events with the windows other stations recorded within a minute."""
    return related.related_station_analysis(_gold(spark, data_dir), 60)


def process_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored waveform, time axis and peak score of every window."""
    return related.process_waveforms(_gold(spark, data_dir))


def list_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct station codes per layer."""
    return catalog.list_stations(read_table(spark, data_dir, "traces"), _gold(spark, data_dir))


def bandpass_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-phase 0.5-10 Hz Butterworth band-pass of every stored waveform, then z-score."""
    from tracelake.operators import signal
    return signal.bandpass_waveforms(_gold(spark, data_dir), 0.5, 10.0, 4)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the numeric window columns as (x, y, r) rows."""
    from tracelake.operators import stats
    return stats.feature_correlation(_gold(spark, data_dir))


def register_layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver, gold, gold_stats and gold_waveform views; return their row counts."""
    return catalog.register_layer_views(read_table(spark, data_dir, "traces"), _gold(spark, data_dir))


def align_related_waveforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best correlation and delay of the waveforms of every related pair of windows."""
    return alignment.align_related_waveforms(_gold(spark, data_dir), 60)


def associate_earthquakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per earthquake that the feature windows recorded, at however many stations."""
    return earthquakes.associate_earthquakes(_gold(spark, data_dir))
