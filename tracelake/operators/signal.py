"""Zero-phase Butterworth band-pass of stored waveforms.

The filter is designed per row (its sampling rate sets the normalised band
edges) and applied forward then backward with odd-reflected padding and
steady-state initial conditions.  Many rows are filtered together: the
recursion runs once over the longest row with every row's coefficients as a
matrix, so the Python loop is per sample position, not per row.  How many is
bounded by their samples, so memory doesn't depend on the size of a batch.  Z-scoring and the peak afterwards are Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelake.functions.waveform import with_zscore_or_unchanged

PAD = 27
SAMPLES_AT_ONCE = 500_000      # rows filtered together, times the longest of them


def butter_bandpass(order: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Digital Butterworth band-pass for edges as fractions of Nyquist, as second-order sections.

    Analog prototype poles, pre-warped edges, low-pass to band-pass
    transform, then the bilinear transform (sample rate 2 in normalised
    units).  Returns numerators and denominators, one row of three for each
    section: a single polynomial of twice the order loses its precision where
    the band is narrow.
    """
    m = np.arange(-order + 1, order, 2)
    p = -np.exp(1j * np.pi * m / (2 * order))
    fs2 = 4.0
    warped = fs2 * np.tan(np.pi * np.array([low, high]) / 2.0)
    bw = warped[1] - warped[0]
    wo = np.sqrt(warped[0] * warped[1])
    half = p * bw / 2
    root = np.sqrt(half ** 2 - wo ** 2)
    poles = np.concatenate([half + root, half - root])
    gain = np.real(bw ** order * fs2 ** order / np.prod(fs2 - poles))
    poles = (fs2 + poles) / (fs2 - poles)
    above = poles[poles.imag > 1e-14]
    real = np.sort(poles[np.abs(poles.imag) <= 1e-14].real)
    a = np.array([(1.0, -2 * q.real, abs(q) ** 2) for q in above]
                 + [(1.0, -(u + v), u * v) for u, v in zip(real[::2], real[1::2])])
    b = np.tile((1.0, 0.0, -1.0), (order, 1)) * gain ** (1 / order)
    return b, a


def steady_state(b: np.ndarray, a: np.ndarray) -> np.ndarray:
    """Initial state of each section for a constant input of 1 to the first."""
    state, level = np.empty((len(b), 2)), 1.0
    for k, (n, d) in enumerate(zip(b, a)):
        out = level * n.sum() / d.sum()
        state[k] = out - n[0] * level, n[2] * level - d[2] * out
        level = out
    return state


def _filter(b: np.ndarray, a: np.ndarray, x: np.ndarray, z: np.ndarray) -> np.ndarray:
    """All sections after one another over rows: b, a (rows, sections, 3); x (rows, L); z (rows, sections, 2)."""
    y = np.ascontiguousarray(x.T)
    for k in range(b.shape[1]):
        (b0, b1, b2), (_, a1, a2) = b[:, k].T, a[:, k].T
        z0, z1 = z[:, k].T
        for t in range(len(y)):
            v = y[t]
            out = b0 * v + z0
            z0 = b1 * v + z1 - a1 * out
            z1 = b2 * v - a2 * out
            y[t] = out
    return y.T


def _reverse_rows(x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Reverse the first ``lengths[i]`` values of each row (the rest is padding)."""
    j = np.arange(x.shape[1])[None, :]
    idx = np.clip(lengths[:, None] - 1 - j, 0, x.shape[1] - 1)
    return np.take_along_axis(x, idx, axis=1)


def filtfilt_rows(rows: list[np.ndarray], b: np.ndarray, a: np.ndarray) -> list[np.ndarray]:
    """Zero-phase filtering of rows of different lengths (each longer than the padding)."""
    lengths = np.array([len(r) + 2 * PAD for r in rows])
    width = int(lengths.max())
    ext = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        left = 2 * r[0] - r[PAD:0:-1]
        right = 2 * r[-1] - r[-2:-PAD - 2:-1]
        ext[i, :lengths[i]] = np.concatenate([left, r, right])
    zi = np.stack([steady_state(b[i], a[i]) for i in range(len(rows))])
    fwd = _filter(b, a, ext, zi * ext[:, :1, None])
    rev = _reverse_rows(fwd, lengths)
    bwd = _filter(b, a, rev, zi * rev[:, :1, None])
    out = _reverse_rows(bwd, lengths)
    return [out[i, PAD:lengths[i] - PAD].copy() for i in range(len(rows))]


def band_edges(rate: float | None, lowcut: float, highcut: float) -> tuple[float, float]:
    r = 100.0 if rate is None or rate == 0 or np.isnan(rate) else float(rate)
    nyq = r / 2.0
    return lowcut / nyq, min(highcut / nyq, 0.99)


def bounded_parts(batch: pa.RecordBatch, column: str, limit: int = SAMPLES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """A batch in parts whose rows, padded to the longest list in ``column``, hold at most ``limit`` values (or one row)."""
    start = longest = 0
    for i, n in enumerate(pc.fill_null(pc.list_value_length(batch.column(column)), 0).to_pylist()):
        longest = max(longest, n + 2 * PAD)
        if i > start and (i + 1 - start) * longest > limit:
            yield batch.slice(start, i - start)
            start, longest = i, n + 2 * PAD
    if batch.num_rows:
        yield batch.slice(start)


def _bandpass_batches(lowcut: float, highcut: float, order: int, keys: list[str]):
    def run(batches):
        for batch in (part for whole in batches for part in bounded_parts(whole, "_x")):
            data = batch.to_pydict()
            xs = data["_x"]
            rates = data["_rate"]
            out: list = [None] * len(xs)
            applied = [False] * len(xs)
            reason: list = [None] * len(xs)
            todo, coeff_b, coeff_a = [], [], []
            for i, (x, rate) in enumerate(zip(xs, rates)):
                lo, hi = band_edges(rate, lowcut, highcut)
                if x is None or len(x) == 0:
                    reason[i] = "empty"
                    out[i] = x
                elif not (0 < lo < hi):
                    reason[i] = "band"
                    out[i] = x
                elif len(x) <= PAD:
                    reason[i] = "short"
                    out[i] = x
                else:
                    b, a = butter_bandpass(order, lo, hi)
                    todo.append(i)
                    coeff_b.append(b)
                    coeff_a.append(a)
            if todo:
                res = filtfilt_rows([np.asarray(xs[i], dtype=float) for i in todo],
                                    np.stack(coeff_b), np.stack(coeff_a))
                for i, y in zip(todo, res):
                    out[i] = y
                    applied[i] = True
            cols = {k: data[k] for k in keys}
            cols["_bp"] = out
            cols["filter_applied"] = applied
            cols["reason"] = reason
            fields = [batch.schema.field(k) for k in keys] + [
                pa.field("_bp", pa.list_(pa.float64())), pa.field("filter_applied", pa.bool_()),
                pa.field("reason", pa.string())]
            yield pa.RecordBatch.from_pydict(cols, schema=pa.schema(fields))
    return run


def bandpass_waveforms(gold: DataFrame, lowcut: float = 0.5, highcut: float = 10.0, order: int = 4) -> DataFrame:
    """Band-passed, z-scored waveform of every window, with peak score and validity reason."""
    keys = ["station", "lat", "lon", "depth", "window_start"]
    src = gold.select(*keys, F.col("waveform_normalized").alias("_x"), F.col("sampling_rate_ds").alias("_rate"))
    out_schema = T.StructType([f for f in src.schema.fields if f.name not in ("_x", "_rate")] + [
        T.StructField("_bp", T.ArrayType(T.DoubleType())), T.StructField("filter_applied", T.BooleanType()),
        T.StructField("reason", T.StringType())])
    filtered = src.mapInArrow(_bandpass_batches(lowcut, highcut, order, keys), out_schema)
    z = with_zscore_or_unchanged(filtered, "_bp", "_z", "peak_z", "_n")
    return z.select(*keys, F.when(F.col("_bp").isNotNull(), F.col("_z")).alias("waveform_bp"), "peak_z",
                    "filter_applied", "reason")

