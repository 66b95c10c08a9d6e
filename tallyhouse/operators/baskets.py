"""Market basket analysis: pairwise association rules and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_values
from tallyhouse.operators.pairs import explode_pairs
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals


def collect_item_sets(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Return one row per basket with its sorted, distinct `items`.

    Partial aggregation deduplicates before the shuffle, reducing any basket to its distinct items.
    """
    return (
        df.filter(F.col(item_col).isNotNull())
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .select("items")
    )


def pair_associations(df: DataFrame, basket_col: str, item_col: str) -> DataFrame:
    """Compute association metrics for co-occurring items `a` < `b`: `n_baskets`, `support`,
    `confidence_ab` (a -> b), `confidence_ba` (b -> a) and `lift`.

    Identical baskets are grouped first and their pairs are aggregated map-side, so each task
    shuffles each distinct pair at most once.
    """
    basket_counts = checkpointed(
        collect_item_sets(df, basket_col, item_col).groupBy("items").count()
    )
    item_counts = (
        basket_counts.select(F.explode("items").alias("item"), "count")
        .groupBy("item")
        .agg(F.sum("count"))
    )
    pairs = (
        explode_pairs(basket_counts, "items")
        .groupBy("a", "b")
        .agg(F.sum("count").alias("n_baskets"))
    )
    for side in "ab":
        pairs = join_group_values(pairs, item_counts.toDF(side, f"n_{side}"), [side])
    n_both, n_a, n_b, n_all = map(F.col, ["n_baskets", "n_a", "n_b", "n_all"])
    return pairs.withColumn("n_all", basket_counts.agg(F.sum("count")).scalar()).select(
        "a",
        "b",
        n_both,
        (n_both / n_all).alias("support"),
        (n_both / n_a).alias("confidence_ab"),
        (n_both / n_b).alias("confidence_ba"),
        (n_both / n_a / (n_b / n_all)).alias("lift"),
    )


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: Fraction,
    min_baskets: int = 1,
) -> DataFrame:
    """Find all itemsets, of any size, that meet both `min_support` and `min_baskets`.

    Returns `items`, `set_size`, `n_baskets` and `support`. FP-growth avoids enumerating the
    subsets of each basket.
    """
    baskets, (n_all,) = checkpointed_with_totals(
        collect_item_sets(df, basket_col, item_col), F.count("*")
    )
    min_count = max(math.ceil(min_support * n_all), min_baskets, 1)
    if n_all < min_count:
        itemsets = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FPGrowth converts the support back to a count by rounding up. Subtract 0.5 so that
        # floating-point error cannot push the threshold to the next integer.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / n_all,
            numPartitions=shuffle_partitions(df.sparkSession),
        )
        itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("items"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_baskets"),
        F.try_divide("freq", F.lit(n_all)).alias("support"),
    )
