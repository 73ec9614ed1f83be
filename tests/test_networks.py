import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import run_sql
from tests.helpers import collect_sorted_rows, table
from tillwatch.operators.networks import connected_networks, weighted_pagerank
from tillwatch.queries.insights import (
    customer_merchant_importance,
    regular_customer_networks,
)

EDGES_SCHEMA = "merchant string, customer string, weight bigint"
EDGES_SQL = """
    SELECT replace(merchant, '''', '') AS m, replace(customer, '''', '') AS c, count(*)
    FROM raw_transactions WHERE m <> '' AND c <> '' GROUP BY ALL
"""


def load_edges(data_dir: str) -> list[tuple]:
    return [tuple(edge.values()) for edge in run_sql(EDGES_SQL, data_dir).to_pylist()]


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(Counter)
    for merchant, customer, weight in edges:
        adjacency["merchant", merchant]["customer", customer] = weight
        adjacency["customer", customer]["merchant", merchant] = weight
    return adjacency


def compute_expected_networks(edges) -> list[tuple]:
    adjacency, rows = build_adjacency(edges), []
    unvisited = set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited & adjacency[node].keys()
            unvisited -= discovered
            component += discovered
        merchants = [
            node_id for node_type, node_id in component if node_type == "merchant"
        ]
        rows += [
            (*node, min(merchants), len(merchants), len(component) - len(merchants))
            for node in component
        ]
    return sorted(rows)


def compute_expected_importance(edges, iterations: int) -> dict:
    adjacency = build_adjacency(edges)
    degrees = {node: weights.total() for node, weights in adjacency.items()}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(scores)
            + 0.85 * sum(scores[src] * w / degrees[src] for src, w in weights.items())
            for node, weights in adjacency.items()
        }
    return scores


def collect_scores(df) -> dict:
    return {(node_type, node_id): score for node_type, node_id, score in df.collect()}


def test_connected_components_handle_long_chain_hub_and_ids_shared_across_node_types(
    spark,
):
    merchants = [f"M{number:03}" for number in random.Random(8).sample(range(200), 200)]
    chain_edges = [
        (merchants[i + offset], f"C{i}", 1) for i in range(199) for offset in (0, 1)
    ]
    hub_edges = [("hub", f"H{number}", 1) for number in range(50)]
    edges = chain_edges + hub_edges + [("a", "b", 1), ("b", "a", 1)]
    components_df = connected_networks(table(spark, edges, EDGES_SCHEMA))
    assert collect_sorted_rows(components_df) == compute_expected_networks(edges)


def test_sharding_a_hub_does_not_change_pagerank_scores(spark):
    rng = random.Random(9)
    edges = [
        (merchant, str(c), rng.randint(1, 9))
        for c in range(60)
        for merchant in ("hub", str(c % 7))
    ]
    scores = collect_scores(
        weighted_pagerank(
            table(spark, edges, EDGES_SCHEMA), iterations=3, shard_links=8
        )
    )
    assert scores == pytest.approx(compute_expected_importance(edges, 3), rel=1e-12)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_jobs_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges = load_edges(data_dir)
    regular_edges = [edge for edge in edges if edge[2] >= 80]
    assert collect_sorted_rows(
        regular_customer_networks(spark, data_dir)
    ) == compute_expected_networks(regular_edges)
    scores = collect_scores(customer_merchant_importance(spark, data_dir))
    assert scores == pytest.approx(compute_expected_importance(edges, 10), rel=1e-10)
    assert sum(scores.values()) == pytest.approx(1)
