"""Pairwise combinations of set members, for outputs that have one row per pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TILE_WIDTH = 128


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode `array_col` into one row per element pair (`a`, `b`), where `a` precedes `b`.

    Other columns are preserved. Use only on pre-aggregated sets of categories, not on raw rows.
    Long arrays are split into tiles and rebalanced across partitions, so no row produces more than
    `TILE_WIDTH` squared pairs.
    """
    other_cols = [column for column in df.columns if column != array_col]
    array, size = F.col(array_col), F.size(array_col)

    def explode_tile_starts(start: Column) -> Column:
        return F.explode(F.sequence(start, size, F.lit(TILE_WIDTH)))

    short_arrays = df.filter(size.between(2, TILE_WIDTH)).select(
        *other_cols,
        array.alias("_left"),
        array.alias("_right"),
        F.lit(True).alias("_same"),
    )
    tiles = (
        df.filter(size > TILE_WIDTH)
        .withColumn("_row", explode_tile_starts(F.lit(1)))
        .withColumn("_column", explode_tile_starts(F.col("_row")))
        .select(
            *other_cols,
            F.slice(array, F.col("_row"), TILE_WIDTH),
            F.slice(array, F.col("_column"), TILE_WIDTH),
            F.col("_row") == F.col("_column"),
        )
        .hint("rebalance")
    )
    elements_after_a = F.slice("_right", F.col("_index") + 2, TILE_WIDTH)
    b_elements = F.when(F.col("_same"), elements_after_a).otherwise(F.col("_right"))
    return (
        short_arrays.union(tiles)
        .select("*", F.posexplode("_left").alias("_index", "a"))
        .select(*other_cols, "a", F.explode(b_elements).alias("b"))
    )
