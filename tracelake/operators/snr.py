"""Signal-to-noise ratio of each feature window's strongest trace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.operators.features import WINDOW_SECONDS


def detrended(samples: np.ndarray) -> np.ndarray:
    """The samples minus their least-squares line; what only rounding leaves counts as zero."""
    x = np.arange(len(samples)) - (len(samples) - 1) / 2
    y = samples - samples.mean()
    y = y - x * (x @ y) / (x @ x or 1.0)
    y[np.abs(y) < 1e-9 * np.abs(samples).max()] = 0.0
    return y


def onset_and_snr(samples: np.ndarray) -> tuple[int | None, float | None]:
    """Where the event starts, and its mean energy against that before, in decibels.

    The onset is where the energy so far lags most behind a steady growth.
    Both are None for fewer than three samples and where no onset stands out
    or nothing precedes it.
    """
    n = len(samples)
    if n < 3:
        return None, None
    y = detrended(samples)
    energy = np.cumsum(y * y)
    lag = energy[:-1] - energy[-1] * np.arange(1, n) / n
    k = int(np.argmin(lag)) + 1
    if not lag[k - 1] < 0 or energy[k - 1] == 0:
        return None, None
    return k, float(10 * np.log10((energy[-1] - energy[k - 1]) / (n - k) / (energy[k - 1] / k)))


@F.pandas_udf(T.StructType([T.StructField("onset_index", T.IntegerType()), T.StructField("snr_db", T.DoubleType())]))
def _onset_and_snr(samples: pd.Series) -> pd.DataFrame:
    found = [onset_and_snr(np.asarray(x, float)) if x is not None else (None, None) for x in samples]
    return pd.DataFrame({"onset_index": pd.array([f[0] for f in found], "Int32"), "snr_db": [f[1] for f in found]})


def window_snr(traces: DataFrame) -> DataFrame:
    """One row per ten-minute feature window: onset and signal-to-noise ratio of its strongest trace.

    Each map task keeps one waveform per window before the shuffle.
    """
    strongest = F.struct("max_amplitude", "starttime", "signal_unit", "sampling_rate", "waveform_samples")
    bucket = F.floor(F.unix_micros("starttime") / (WINDOW_SECONDS * 1_000_000)).cast("long")
    windows = (traces.groupBy("station", "lat", "lon", "depth", bucket.alias("bucket")).agg(F.max(strongest).alias("top"))
               .withColumn("window_start", F.timestamp_seconds(F.col("bucket") * WINDOW_SECONDS))
               .withColumn("found", _onset_and_snr("top.waveform_samples")))
    return windows.select("station", "lat", "lon", "depth", "window_start",
                          F.concat("station", F.lit("_"), F.date_format("window_start", "yyyyMMddHHmmss")).alias("window_id"),
                          F.col("top.starttime").alias("start_time_utc"), "found.onset_index", "found.snr_db")
