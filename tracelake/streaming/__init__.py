"""Structured Streaming jobs: waveform ingestion, decode status and feed upserts."""
