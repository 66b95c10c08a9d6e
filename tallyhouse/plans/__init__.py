"""Read-only analyses of the input tables. Each takes a SparkSession and the data directory."""
