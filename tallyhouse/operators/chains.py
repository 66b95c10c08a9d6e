"""Pointer chain traversal in O(log n) iterations, without loading a whole chain into one task."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_values
from tallyhouse.sources.scratch import checkpointed_with_totals


def follow_chains(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `keys` and `node` of every node reachable from a start node in one or more hops.

    Each row links a `node` to a `target` with the same keys, and `reached` marks the start nodes.
    Links must be acyclic with at most one row per node, and chains from two starts must not meet.

    Uses pointer jumping: after n iterations a pointer spans 2^n hops and the first 2^n nodes of
    each chain are known. Pointers past the end of a chain are dropped, so the data keeps shrinking.
    """
    reachable_dfs = [links.select(*keys, "node").limit(0)]
    while True:
        links, (n_active,) = checkpointed_with_totals(links, F.count_if("reached"))
        if n_active == 0:
            return reduce(DataFrame.union, reachable_dfs)
        reachable_dfs.append(
            links.filter("reached").select(*keys, F.col("target").alias("node"))
        )
        next_hops = links.select(*keys, "node", "target").toDF(
            *keys, "target", "further"
        )
        newly_reached = reachable_dfs[-1].withColumn("hit", F.lit(True))
        links = (
            join_group_values(
                join_group_values(links, next_hops, [*keys, "target"]),
                newly_reached,
                [*keys, "node"],
                "left",
            )
            .select(*keys, "node", "further", F.coalesce("hit", "reached"))
            .toDF(*keys, "node", "target", "reached")
        )
