"""Readers and writers: stored tables, waveform files, catalogues and feeds."""
