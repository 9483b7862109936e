"""Column expressions: waveform arrays, scores and labels, search phrases.

Everything here builds native Spark expressions (no Python per row), so the
work stays inside the JVM and is applied to whole tables.
"""
