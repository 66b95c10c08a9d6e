"""Data analysis on Spark: data quality checks, aggregations, statistics, streaming and ML."""

__version__ = "0.3.0"
