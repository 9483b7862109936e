"""How alike two stations recorded the same moment, by cross-correlation of their waveforms.

Pairs are found on narrow rows; only then does each pair fetch its two waveforms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelake.functions import scoring
from tracelake.functions.waveform import effective_rate
from tracelake.operators.related import WINDOW_KEY, band_pairs

EQUAL = 1e-9


def at_rate(x: np.ndarray, rate: float, wanted: float) -> np.ndarray:
    """A waveform read every ``1 / wanted`` seconds from its first sample up to its last, between samples linearly."""
    if rate == wanted or not len(x):
        return x
    count = int((len(x) - 1) * wanted / rate + EQUAL) + 1
    return np.interp(np.arange(count) * (rate / wanted), np.arange(len(x)), x)


def best_shift(a: np.ndarray, b: np.ndarray) -> tuple[float, int] | None:
    """Largest correlation of ``a[i]`` with ``b[i + k]`` over all shifts k at which they overlap, and that k.

    Of shifts that are as good, the smallest counts, then the negative one.  None if either is flat zero.
    """
    scale = np.sqrt((a @ a) * (b @ b)) if len(a) and len(b) else 0.0
    if not scale > 0:
        return None
    size = 1 << (len(a) + len(b) - 2).bit_length()
    whole = np.fft.irfft(np.fft.rfft(a, size).conj() * np.fft.rfft(b, size), size) if size > 1 else a * b
    shifts = np.arange(1 - len(a), len(b))
    found = whole[shifts % size] / scale
    best = min(shifts[found >= found.max() - EQUAL], key=lambda k: (abs(k), k))
    return float(found.max()), int(best)


def align_related_waveforms(gold: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Best correlation and delay of each pair of windows that two stations recorded within ``tolerance_s``.

    ``lag_seconds`` is how much later the second station has the same signal.  Both are null for a
    waveform that is missing, empty or flat.  The window key is unique; copies of a window count once.
    """
    narrow = gold.select(*WINDOW_KEY).distinct()
    pairs = band_pairs(narrow, narrow, tolerance_s).where("p_station < c_station").drop("_b")
    waves = gold.dropDuplicates(WINDOW_KEY).select(*WINDOW_KEY, F.struct(
        F.unix_micros("start_time_utc").alias("start"), effective_rate(F.col("sampling_rate_ds")).alias("rate"), F.col("waveform_normalized").alias("x")).alias("wave"))
    for side in "pc":
        pairs = pairs.join(waves.select(*(F.col(k).alias(f"{side}_{k}") for k in WINDOW_KEY), F.col("wave").alias(f"{side}_wave")), [f"{side}_{k}" for k in WINDOW_KEY])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for one, other in zip(batch.column("p_wave"), batch.column("c_wave")):
                sides = [(wave["rate"].as_py(), wave["start"].as_py(), np.array(wave["x"].as_py() or [], float)) for wave in (one, other)]
                rate = min(r for r, _, _ in sides)
                best = best_shift(*(at_rate(x, r, rate) for r, _, x in sides))
                found.append(best and (best[0], (sides[1][1] - sides[0][1]) / 1e6 + best[1] / rate))
            values = [pa.array([f and f[k] for f in found], pa.float64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keys), *values], [*keys, "correlation", "lag_seconds"])

    keys = [f"{side}_{k}" for side in "pc" for k in WINDOW_KEY]
    kinds = ", ".join(f"{name} {kind}" for name, kind in pairs.select(*keys).dtypes)
    found = pairs.select(*keys, "p_wave", "c_wave").mapInArrow(run, f"{kinds}, correlation double, lag_seconds double")
    return found.select(*(F.col(f"{side}_{k}").alias(f"{name}_{k}") for side, name in (("p", "a"), ("c", "b")) for k in WINDOW_KEY), "correlation", "lag_seconds",
                        scoring.haversine_km(F.col("p_lat"), F.col("p_lon"), F.col("c_lat"), F.col("c_lon")).alias("distance_km"))
