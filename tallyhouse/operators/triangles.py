"""Triangle counting for skewed graphs, where hub nodes are adjacent to nearly all other nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import record
from tallyhouse.functions.numeric import sum_or_zero
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import checkpointed


def triangle_counts(nodes: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Compute `n_neighbours`, `n_triangles` and the `clustering` coefficient for each `node`.

    `nodes` has one column and `raw_edges` has two. Edge direction, duplicates, self-loops and null
    endpoints are ignored. `clustering` is null for nodes with fewer than two neighbours.

    Each edge is stored in the adjacency list of its lower-degree endpoint (Schank and Wagner,
    2005). With m edges, no list exceeds sqrt(2m) entries, and a hub's list is nearly empty. Each
    triangle is found once, by intersecting the lists of its two lower-ranked nodes, without
    enumerating pairs of neighbours.
    """
    a, b = map(F.col, raw_edges.columns)
    edges = (
        raw_edges.filter(a != b)
        .select(F.least(a, b), F.greatest(a, b))
        .toDF("a", "b")
        .distinct()
    )
    edges = checkpointed(edges)
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = checkpointed(
        endpoints.groupBy("node").agg(F.count("*").alias("n_neighbours"))
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    ranks = [
        record(degree=f"{endpoint}_degree", node=endpoint) for endpoint in ("a", "b")
    ]
    out_neighbours = F.sort_array(F.collect_list(F.greatest(*ranks)))["node"]
    adjacency = checkpointed(
        edges.groupBy(F.least(*ranks)["node"]).agg(out_neighbours).toDF("first", "own")
    )

    remaining_neighbours = F.slice("own", F.col("index") + 2, F.size("own"))
    candidates = (
        adjacency.select("*", F.posexplode("own").alias("index", "second"))
        .select("first", "second", remaining_neighbours.alias("beyond"))
        .filter(F.size("beyond") > 0)
    )
    triangles = lookup_join(
        candidates, adjacency.toDF("second", "own"), "second"
    ).select("first", "second", F.array_intersect("beyond", "own").alias("thirds"))
    vertices = F.posexplode(F.concat(F.array("first", "second"), "thirds")).alias(
        "index", "node"
    )
    n_triangles = (
        F.when(F.col("index") < 2, F.col("n_thirds")).otherwise(1).alias("n_triangles")
    )
    partial_counts = triangles.select(
        F.size("thirds").alias("n_thirds"), vertices
    ).select("node", n_triangles)

    degree = F.col("n_neighbours").cast("double")
    return (
        nodes.toDF("node")
        .unionByName(degrees, allowMissingColumns=True)
        .unionByName(partial_counts, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[sum_or_zero(name).alias(name) for name in ("n_neighbours", "n_triangles")]
        )
        .withColumn(
            "clustering", F.try_divide(2 * F.col("n_triangles"), degree * (degree - 1))
        )
    )
