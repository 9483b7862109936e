"""Declared schemas of the stored tables.

Tables are always read with these schemas: no inference, so a station code
such as ``007`` stays text even when it becomes a partition folder name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw drop folder, as Spark's binaryFile source lists it (with the column
# names of the stored listing table).
WAVEFORM_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# The trace (Silver) layer: one decoded waveform file per row.
TRACES = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("starttime", T.TimestampType()),
    T.StructField("endtime", T.TimestampType()),
    T.StructField("sampling_rate", T.DoubleType()),
    T.StructField("npts", T.IntegerType()),
    T.StructField("max_amplitude", T.DoubleType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("signal_unit", T.StringType()),
    T.StructField("waveform_samples", T.ArrayType(T.DoubleType())),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

# The feature-window (Gold) layer: one row per station, position, depth and
# ten-minute window.
FEATURE_WINDOWS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("mean_amplitude", T.DoubleType()),
    T.StructField("std_dev_amplitude", T.DoubleType()),
    T.StructField("count_peaks", T.LongType()),
    T.StructField("mag", T.DoubleType()),
    T.StructField("start_time_utc", T.TimestampType()),
    T.StructField("signal_unit", T.StringType()),
    T.StructField("sampling_rate_ds", T.DoubleType()),
    T.StructField("waveform_normalized", T.ArrayType(T.DoubleType())),
    T.StructField("day", T.DateType()),
    T.StructField("window_id", T.StringType()),
])

QUAKE_CATALOG = T.StructType([
    T.StructField("time", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("mag", T.StringType()),
    T.StructField("place", T.StringType()),
    T.StructField("id", T.StringType()),
])

FEED_PROPERTIES = T.StructType([
    T.StructField("mag", T.DoubleType()),
    T.StructField("place", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("updated", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("tsunami", T.IntegerType()),
    T.StructField("sig", T.IntegerType()),
    T.StructField("net", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("magType", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("title", T.StringType()),
])

FEED_GEOMETRY = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("coordinates", T.ArrayType(T.DoubleType())),
])

FEED_FEATURES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("properties", FEED_PROPERTIES),
    T.StructField("geometry", FEED_GEOMETRY),
    T.StructField("fetched_at", T.TimestampType()),
])

RISK_FEATURES = T.StructType([
    T.StructField("activity", T.DoubleType()),
    T.StructField("proximity", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
])

RISK_ZONES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("depth", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("features", RISK_FEATURES),
])

SAVED_SEARCHES = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

BUYERS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("localisation", T.StringType()),
    T.StructField("date_inscription", T.DateType()),
])

PRODUCTS = T.StructType([
    T.StructField("produit_id", T.LongType()),
    T.StructField("nom", T.StringType()),
    T.StructField("prix", T.DoubleType()),
    T.StructField("image_path", T.StringType()),
    T.StructField("date_ajout", T.DateType()),
])

PURCHASES = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("produit_id", T.LongType()),
])

TABLES = {
    "waveform_files": WAVEFORM_FILES,
    "archive_files": WAVEFORM_FILES,
    "traces": TRACES,
    "feature_windows": FEATURE_WINDOWS,
    "quake_catalog": QUAKE_CATALOG,
    "feed_features": FEED_FEATURES,
    "risk_zones": RISK_ZONES,
    "saved_searches": SAVED_SEARCHES,
    "buyers": BUYERS,
    "products": PRODUCTS,
    "purchases": PURCHASES,
}
