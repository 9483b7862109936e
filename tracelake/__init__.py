"""tracelake: seismic waveform analytics on Apache Spark.

Waveform files are decoded into a trace table, traces are aggregated into
ten-minute feature windows, and DataFrame operators answer catalogue, alert,
signal, time-series, risk and regression questions over those tables.
Every operator takes and returns Spark DataFrames; nothing is collected to
the Spark driver except single-row summaries and model weights.
"""

__version__ = "0.1.0"
