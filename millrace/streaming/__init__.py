"""Structured Streaming jobs.

`job` runs and resumes jobs, `ingest` writes streams to sinks, and the other modules incrementally update
result tables. No job sets a watermark, because telemetry can arrive days late and must still be processed.
"""
