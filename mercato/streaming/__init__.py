"""Structured Streaming jobs with exactly-once, per-batch sinks."""
