"""Shopper segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.numeric import varies
from tallyhouse.models.clustering import k_means
from tallyhouse.sinks.stored import save_table
from tallyhouse.sources.catalog import read_validated
from tallyhouse.sources.scratch import checkpointed, resolve_output_dir


def standardize_features(
    df: DataFrame, id_col: str, features: Mapping[str, Column]
) -> DataFrame:
    """Return `id_col` and the z-score of each feature. Constant features are set to 0."""
    raw_features = checkpointed(df.select(id_col, *alias_columns(features)))
    stats = raw_features.agg(
        *[
            F.struct(F.avg(name), F.when(varies(name), F.stddev_samp(name)))
            for name in features
        ]
    ).first()
    return raw_features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )


def shopper_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_segments: int = 4,
    as_of: date = date(2025, 1, 1),
) -> DataFrame:
    """Cluster shoppers by recency, frequency and spend, and save each segment's centroid and size.

    Frequency and spend are log-transformed so that a few outliers do not form their own segments.
    """
    shoppers = (
        read_validated(spark, data_dir, "purchases")
        .filter(F.isnotnull("shopper_id") & (F.col("total_cents") > 0))
        .groupBy("shopper_id")
        .agg(
            F.to_date(F.max("placed_ts")).alias("last_on"),
            F.count("*").alias("n"),
            F.sum(F.col("total_cents").cast("double")).alias("cents"),
        )
    )
    features = {
        "z_recency": F.datediff(F.lit(as_of), "last_on"),
        "z_frequency": F.log("n"),
        "z_spend": F.log("cents"),
    }
    scaled_features = standardize_features(shoppers, "shopper_id", features)
    segmented = k_means(scaled_features, list(features), n_segments).withColumnRenamed(
        "cluster_no", "segment_no"
    )
    segments = segmented.groupBy("segment_no").agg(
        F.count("*").alias("n_shoppers"),
        *[F.avg(name).alias(name) for name in features],
    )
    save_table(
        segments, f"{resolve_output_dir(spark, out_dir, 'shopper_segments')}/segments"
    )
    return segmented
