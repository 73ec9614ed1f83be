"""Graph algorithms on the bipartite payment network of merchants and customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillwatch.operators.joins import null_safe_join
from tillwatch.schemas import PAIR_KEY
from tillwatch.scratch import materialize

MERCHANT, CUSTOMER = "merchant", "customer"

# Nodes with more edges than this are split into shards of roughly this size.
LINKS_PER_SHARD = 100_000

_NODE_KEY = ["node_kind", "node_id"]
_ITERATIONS_PER_CHECKPOINT = 5


def build_payment_edges(silver: DataFrame) -> DataFrame:
    """Return one edge per merchant-customer pair with non-empty IDs, with its transaction count as `weight`."""
    return (
        silver.filter("merchant != '' AND customer != ''")
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("weight"))
    )


def _bidirectional_edges(edges: DataFrame, *columns: str) -> DataFrame:
    stack_expr = (
        f"stack(2, '{MERCHANT}', merchant, customer, '{CUSTOMER}', customer, merchant)"
    )
    return edges.selectExpr(f"{stack_expr} AS (node_kind, node_id, other_id)", *columns)


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges from a `node` to a `lower` one, link each node directly to the minimum node of its component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten paths geometrically, so long chains need few iterations.
    """
    while True:
        edges = materialize(edges.distinct())
        neighbourhoods = materialize(
            edges.selectExpr(
                "stack(2, node, lower, lower, node) AS (centre, neighbour)"
            )
            .groupBy("centre")
            .agg(
                expr("least(centre, min(neighbour)) AS lowest"),
                expr("count(*) > 1 AND min(neighbour) < centre AS is_unsettled"),
            )
        )
        if neighbourhoods.filter("is_unsettled").isEmpty():
            return edges
        large_stars = (
            edges.join(neighbourhoods, col("lower") == col("centre"))
            .select("node", col("lowest").alias("lower"))
            .distinct()
        )
        roots = large_stars.groupBy("node").agg(F.min("lower").alias("root"))
        edges = null_safe_join(large_stars, roots, ["node"]).selectExpr(
            "if(lower = root, node, lower) AS node", "root AS lower"
        )


def connected_networks(payment_edges: DataFrame) -> DataFrame:
    """Return each node with its connected component's size and `network_id`, the component's minimum merchant ID.

    Customers only act as bridges between merchants, so the algorithm runs on a much smaller merchant-only
    graph that links each customer's merchants to the one with the minimum ID.
    """
    payment_edges = materialize(payment_edges)
    min_merchants = materialize(
        payment_edges.groupBy("customer").agg(F.min("merchant").alias("home"))
    )
    merchant_edges = (
        payment_edges.join(min_merchants, "customer")
        .filter("merchant != home")
        .selectExpr("merchant AS node", "home AS lower")
    )
    merchants = payment_edges.selectExpr(
        f"'{MERCHANT}' AS node_kind", "merchant AS node_id", "merchant AS node"
    ).distinct()
    customers = min_merchants.selectExpr(
        f"'{CUSTOMER}' AS node_kind", "customer AS node_id", "home AS node"
    )
    labelled_nodes = materialize(
        merchants.union(customers)
        .join(label_connected_components(merchant_edges), "node", "left")
        .select(*_NODE_KEY, coalesce("lower", "node").alias("network_id"))
    )
    component_sizes = labelled_nodes.groupBy("network_id").agg(
        count_if(col("node_kind") == MERCHANT).alias("merchant_count"),
        count_if(col("node_kind") == CUSTOMER).alias("customer_count"),
    )
    return null_safe_join(labelled_nodes, component_sizes, ["network_id"])


def weighted_pagerank(
    payment_edges: DataFrame,
    *,
    iterations: int = 10,
    damping: float = 0.85,
    shard_links: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank for merchants and customers. The scores sum to 1.

    Edges are bidirectional, so the aggregation that computes a node's new score also yields its total
    weight and degree, and each iteration needs one join and one aggregation. To limit skew, the edges of a
    high-degree node, such as a retail chain, are salted across shards and its score is replicated to each.
    """
    edges = _bidirectional_edges(materialize(payment_edges), "weight")
    node_aggs = [
        F.sum("weight").alias("total_weight"),
        ceil(count("*") / shard_links).alias("shards"),
    ]
    nodes = materialize(edges.groupBy(_NODE_KEY).agg(*node_aggs))
    uniform_score = 1 / max(nodes.count(), 1)

    hubs = materialize(nodes.filter("shards > 1").select(*_NODE_KEY, "shards"))
    shard = pmod(xxhash64("other_id"), coalesce("shards", lit(1)))
    edges = edges.join(hubs, _NODE_KEY, "left").select(
        *_NODE_KEY, shard.alias("shard"), "other_id", "weight"
    )

    incoming_score = F.sum(col("offer") * col("weight"))
    new_score = ((1 - damping) * uniform_score + damping * incoming_score).alias(
        "importance"
    )
    scores = nodes.withColumn("importance", lit(uniform_score))
    for iteration in range(1, iterations + 1):
        contributions = scores.selectExpr(
            *_NODE_KEY,
            "explode(sequence(0L, shards - 1)) AS shard",
            "importance / total_weight AS offer",
        )
        scores = (
            edges.join(contributions, [*_NODE_KEY, "shard"])
            .groupBy(
                _opposite_node_kind().alias("node_kind"),
                col("other_id").alias("node_id"),
            )
            .agg(*node_aggs, new_score)
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.select(*_NODE_KEY, "importance")


def _opposite_node_kind() -> Column:
    return when(col("node_kind") == MERCHANT, CUSTOMER).otherwise(MERCHANT)
