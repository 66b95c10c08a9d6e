"""Test triangle counting and PageRank on graphs with a high-degree hub node."""

import random
import re
from itertools import combinations

import pytest

from tallyhouse.operators import centrality, joins
from tallyhouse.operators.triangles import triangle_counts
from tallyhouse.sources.literal import literal_frame
from tests.support import assert_rows, get_final_plan


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_triangle_counts_match_brute_force(frame, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    rng = random.Random(0)
    edges = [(rng.randrange(80), rng.randrange(80)) for _ in range(300)]
    edges += [(40, node) for node in range(95)] + list(
        combinations(range(70, 78), 2)
    ) * 2
    neighbours = {
        n: {a + b - n for a, b in edges if n in (a, b) and a != b} for n in range(100)
    }

    def compute_expected_row(node):
        is_closed = [b in neighbours[a] for a, b in combinations(neighbours[node], 2)]
        return (
            node,
            len(neighbours[node]),
            sum(is_closed),
            sum(is_closed) / len(is_closed) if is_closed else None,
        )

    nodes_df = frame(zip([*neighbours, 0]), "id long")
    result_df = triangle_counts(
        nodes_df, frame([*edges, (None, 1)], "one long, other long")
    )
    assert_rows(result_df, map(compute_expected_row, neighbours))


def test_pagerank_iteration_does_not_shuffle_edges(spark, monkeypatch):
    def capture_plan(*args):
        plans.append(get_final_plan(original_inflows(*args)))
        return original_inflows(*args)

    session = spark.newSession()
    original_inflows = centrality._inflows
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(centrality, "_inflows", capture_plan)
    edges_df = literal_frame(
        session, [(0, leaf) for leaf in range(1, 100)], "a long, b long"
    )
    ranks_df = centrality.pagerank(
        session.range(100), edges_df, damping=0.5, tolerance=1e-8
    )
    hub_rank = 1 / 100.5
    assert_rows(
        ranks_df,
        [
            (0, 0, 99, hub_rank),
            *[(leaf, 1, 0, (1 - hub_rank) / 99) for leaf in range(1, 100)],
        ],
    )
    join_to_edge_scan = re.search(
        "ShuffledHashJoin.*?InMemoryTableScan", plans[0], re.DOTALL
    )[0]
    assert "Exchange" not in join_to_edge_scan and "Sort" not in join_to_edge_scan


def test_pagerank_iterations_do_not_broadcast_ranks(spark, frame, monkeypatch):
    def capture_plan(*args):
        plans.append(get_final_plan(original_inflows(*args)))
        return original_inflows(*args)

    original_inflows, plans = centrality._inflows, []
    monkeypatch.setattr(centrality, "_inflows", capture_plan)
    ring_edges_df = frame(
        [(node, (node + 1) % 10) for node in range(10)], "a long, b long"
    )
    ranks_df = centrality.pagerank(spark.range(10), ring_edges_df)
    assert_rows(ranks_df, [(node, 1, 1, 0.1) for node in range(10)])
    assert plans and not any("Broadcast" in plan for plan in plans)
