"""Model training. All training passes over the data run on Spark; only parameters are collected."""
