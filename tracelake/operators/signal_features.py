"""Energy, duration and dominant frequency of each feature window's strongest trace."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.waveform import downsampled_rate, effective_rate
from tracelake.operators.features import WINDOW_SECONDS
from tracelake.operators.snr import detrended

MEASURES = ["energy", "duration", "frequency"]


def energy_duration_frequency(samples: np.ndarray | None, rate: float) -> tuple[float | None, float | None, float | None]:
    """Energy, time between 5 % and 95 % of it, and the frequency with the largest amplitude.

    A trace on a straight line has neither energy nor duration, and no frequency; without samples all are None.
    """
    if samples is None or not len(samples):
        return None, None, None
    y = detrended(np.asarray(samples, float))
    energy = np.cumsum(y * y)
    if energy[-1] == 0:
        return 0.0, 0.0, None
    first, last = np.searchsorted(energy, energy[-1] * np.array([0.05, 0.95]))
    k = 1 + int(np.argmax(np.abs(np.fft.rfft(y))[1:]))
    return float(energy[-1] / rate), float((last - first) / rate), k * rate / len(y)


@F.pandas_udf(T.StructType([T.StructField(x, T.DoubleType()) for x in MEASURES]))
def _measured(samples: pd.Series, rate: pd.Series) -> pd.DataFrame:
    found = [energy_duration_frequency(x, r) for x, r in zip(samples, rate)]
    return pd.DataFrame(found, columns=MEASURES, dtype=float)


def signal_feature_set(traces: DataFrame) -> DataFrame:
    """One row per ten-minute feature window, measured on its strongest trace.

    Each map task keeps one waveform per window before the shuffle.
    """
    strongest = F.struct("max_amplitude", "starttime", "signal_unit",
                         effective_rate(downsampled_rate(F.col("npts"), F.col("sampling_rate"))).alias("rate"), "waveform_samples")
    bucket = F.floor(F.unix_micros("starttime") / (WINDOW_SECONDS * 1_000_000)).cast("long")
    windows = (traces.groupBy("station", "lat", "lon", "depth", bucket.alias("bucket"))
               .agg(F.max(strongest).alias("top"), F.max("mag").alias("mag"))
               .withColumn("window_start", F.timestamp_seconds(F.col("bucket") * WINDOW_SECONDS))
               .withColumn("found", _measured("top.waveform_samples", "top.rate")))
    return windows.select("station", "lat", "lon", "depth", "window_start",
                          F.concat("station", F.lit("_"), F.date_format("window_start", "yyyyMMddHHmmss")).alias("window_id"),
                          "mag", F.col("top.max_amplitude").alias("peak_amplitude"), "found.*")
