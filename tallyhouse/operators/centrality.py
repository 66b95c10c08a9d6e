"""Graph centrality with PageRank."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.operators.joins import compute_salt_count
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import cached, checkpointed, checkpointed_with_totals

log = logging.getLogger(__name__)


def pagerank(
    nodes: DataFrame, moves: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its weighted in-degree `n_in`, out-degree `n_out` and `pagerank`.

    `nodes` has one column and the edge list `moves` has two, source and target. Both may contain
    duplicates, and duplicate edges add weight. The random walk follows an edge with probability
    `damping`. Otherwise, and from dangling nodes, it teleports to a random node. Iteration stops
    when no rank's relative change exceeds `tolerance`.

    Edges are partitioned once, salted to spread hubs across tasks. Iterations shuffle only ranks.
    """
    edges = checkpointed(moves.toDF("node", "target").groupBy("node", "target").count())
    endpoints = nodes.toDF("node")
    for endpoint_col, degree_col in (("target", "n_in"), ("node", "n_out")):
        counts = edges.select(endpoint_col, "count").toDF("node", degree_col)
        endpoints = endpoints.unionByName(counts, allowMissingColumns=True)
    degrees = [
        sum_or_zero(degree_col).alias(degree_col) for degree_col in ("n_in", "n_out")
    ]
    # Ranks are scaled to a mean of 1 and normalised only at the end.
    ranks = endpoints.groupBy("node").agg(
        *degrees, F.lit(1.0).alias("rank"), F.lit(0.0).alias("last")
    )
    rank = F.col("rank")
    has_out_edges = F.col("n_out") > 0
    max_change = F.max(F.abs(F.col("last") / rank - 1))
    aggregates = F.count("*"), sum_or_zero(F.when(has_out_edges, rank)), max_change
    n_salts = compute_salt_count(edges, "node")
    salted_key = record(node="node", salt=F.pmod(F.hash("target"), n_salts)).alias(
        "slot"
    )
    salted_edges = edges.select(salted_key, "target", "count")
    with cached(
        salted_edges.repartition(shuffle_partitions(moves.sparkSession), "slot")
    ) as partitioned_edges:
        partitioned_edges.count()
        while True:
            ranks, (n_nodes, non_dangling_mass, change) = checkpointed_with_totals(
                ranks, *aggregates
            )
            log.info("ranks changed by up to %s", change)
            if n_nodes == 0 or change <= tolerance:
                break
            inflows = _inflows(partitioned_edges, ranks.filter(has_out_edges), n_salts)
            new_rank = damping * sum_or_zero("inflow") + (
                1 - damping * non_dangling_mass / n_nodes
            )
            ranks = (
                ranks.unionByName(inflows, allowMissingColumns=True)
                .groupBy("node")
                .agg(*degrees, new_rank.alias("rank"), F.max(rank).alias("last"))
            )
    return ranks.select(
        "node", "n_in", "n_out", (rank / max(n_nodes, 1)).alias("pagerank")
    )


def _inflows(placed: DataFrame, ranks: DataFrame, n_salts: Column) -> DataFrame:
    """Compute the rank that each partitioned edge in `placed` contributes to its target `node`."""
    salted_ranks = ranks.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    shares = salted_ranks.select(
        F.struct("node", "salt"), F.col("rank") / F.col("n_out")
    )
    # Shuffle even a small rank table: a broadcast would go through the driver on every iteration.
    joined = placed.join(shares.toDF("slot", "share").hint("shuffle_hash"), "slot")
    return joined.select("target", F.col("count") * F.col("share")).toDF(
        "node", "inflow"
    )
