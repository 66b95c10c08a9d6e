"""Restartable Structured Streaming jobs.

Each job is a `StreamJob` that consumes Parquet files from an inbox directory. The `stream_*`
functions replay a stored table through a job and return its result.
"""
