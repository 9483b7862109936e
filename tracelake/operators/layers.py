"""Upkeep of the layers: what each holds against the others, and a trace layer without repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.operators.features import WINDOW_SECONDS

TRACE_KEY = ["network", "station", "starttime"]
WINDOW_KEY = ["station", "lat", "lon", "depth", "window_start"]


def _counted(one: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    """How many rows of each table have every ``key``: columns ``n_one`` and ``n_other``."""
    rows = one.select(*key, F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        other.select(*key, F.lit(0).alias("a"), F.lit(1).alias("b")))
    return rows.groupBy(*key).agg(F.sum("a").alias("n_one"), F.sum("b").alias("n_other"))


def audit_layers(files: DataFrame, traces: DataFrame, windows: DataFrame) -> DataFrame:
    """Per station and month: rows of each layer, and what one layer has and the next lacks.

    ``files`` are decoded files with the columns of ``TRACE_KEY``.  Both comparisons count narrow rows
    before their shuffle, so no join is needed and a busy station is spread by its start times.
    """
    heard = _counted(files, traces, TRACE_KEY).select(
        "station", F.col("starttime").alias("at"), F.col("n_one").alias("n_files"), F.col("n_other").alias("n_traces"),
        F.when(F.col("n_other") == 0, F.col("n_one")).alias("files_without_trace"))
    start = F.timestamp_seconds(F.floor(F.unix_micros("starttime") / (WINDOW_SECONDS * 1_000_000)) * WINDOW_SECONDS)
    built = _counted(traces.withColumn("window_start", start), windows, WINDOW_KEY).select(
        "station", F.col("window_start").alias("at"), F.col("n_other").alias("n_windows"),
        F.when(F.col("n_other") == 0, 1).alias("missing_windows"), F.when(F.col("n_one") == 0, F.col("n_other")).alias("stale_windows"))
    counts = ["n_files", "n_traces", "n_windows", "files_without_trace", "missing_windows", "stale_windows"]
    return (heard.unionByName(built, allowMissingColumns=True)
            .groupBy("station", F.year("at").alias("year"), F.month("at").alias("month"))
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts]))


def write_compacted(traces: DataFrame, path: str) -> None:
    """Write each distinct trace once to the new folder ``path``, with the number of its ``copies``.

    Spark merges small parts of a month and splits large ones, so a month has few files and no task a
    whole busy month.  The layer that is read stays as it is.
    """
    once = traces.groupBy(*traces.columns).agg(F.count(F.lit(1)).alias("copies"))
    once.hint("rebalance", F.col("year"), F.col("month")).write.partitionBy("year", "month").parquet(path)
