"""Batch jobs that write tables and reports.

Each job takes a SparkSession, the input data directory and an optional `out_dir`. Jobs are
idempotent: rerunning with the same `out_dir` is always safe, even after a failure.
"""
