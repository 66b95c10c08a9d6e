"""Record linkage: group records that are transitively connected by shared identifiers."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_group_values, with_group_aggregates
from tallyhouse.sources.scratch import checkpointed, checkpointed_with_totals

log = logging.getLogger(__name__)


def link_records(
    df: DataFrame, id_col: str, identifiers: Sequence[Column]
) -> DataFrame:
    """Return each record's `group_id` (the minimum ID in its connected component) and `group_size`.

    Two records are linked if they match on any of the `identifiers`; nulls never match.
    Each record is linked only to the minimum ID with the same identifier, so an identifier shared
    by n records produces n - 1 edges rather than one for every pair.
    """
    node_identifiers = df.select(
        F.col(id_col).alias("node"),
        F.posexplode(F.array(*identifiers)).alias("kind", "identifier"),
    ).filter(F.col("identifier").isNotNull())
    shared_identifiers = (
        node_identifiers.groupBy("kind", "identifier")
        .agg(F.min("node").alias("lower"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    edges = join_group_values(
        node_identifiers, shared_identifiers, ["kind", "identifier"]
    )
    roots = connected_components(edges.select("node", "lower")).toDF(id_col, "group_id")

    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = (
        df.select(id_col)
        .join(roots, id_col, "left")
        .withColumn("group_id", F.coalesce("group_id", id_col))
    )
    return join_group_values(members, sizes, ["group_id"], "left").fillna(
        1, ["group_size"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to `lower`, the minimum node of its component. The minimum itself is omitted.

    `edges` has two columns of node IDs. Implements the alternating large-star/small-star algorithm
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In practice the number
    of iterations is logarithmic in the graph's diameter. The edge count never grows, and a node's
    neighbours are only brought together by a `min` aggregation and a join.
    """
    src, dst = map(F.col, edges.columns)
    current_edges = checkpointed(
        edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower"))
        .distinct()
    )
    while True:
        next_edges = _small_star(_large_star(current_edges))
        current_edges, (n_moved,) = checkpointed_with_totals(
            next_edges, F.count_if("moved")
        )
        log.info("moved %d links", n_moved)
        if n_moved == 0:
            return current_edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower")).toDF("lower", "lowest")
    return join_group_values(edges, min_neighbours, ["lower"], "left").select(
        "node",
        F.coalesce("lowest", "lower").alias("lower"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the node's minimum neighbour."""
    is_rerouted = F.col("lower") != F.col("lowest")
    node = F.when(is_rerouted, F.col("lower")).otherwise(F.col("node"))
    return (
        with_group_aggregates(edges, ["node"], lowest=F.min("lower"))
        .select(
            node.alias("node"), "lowest", (F.col("moved") | is_rerouted).alias("moved")
        )
        .groupBy("node", F.col("lowest").alias("lower"))
        .agg(F.bool_or("moved").alias("moved"))
    )
