"""Iterative graph algorithms. Lineage is truncated by checkpointing to the shared workspace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtally.operators.joins import skew_safe_join
from airtally.workspace import store, checkpoint_and_count

_CHECKPOINT_INTERVAL = 5


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's leader: the node with the smallest hash among it and its neighbours."""
    hashed_endpoints = (
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*hashed_endpoints).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _map_to_representatives(
    df: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    lookup = leaders.selectExpr(f"node AS {column}", "leader AS _leader")
    joined = skew_safe_join(df, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def _store_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return checkpoint_and_count(undirected.distinct(), "edges")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return `(node, component, component_size)` for the graph with edges `(a, b)`.

    A component is identified by its smallest node. Nodes may be of any orderable type, and
    self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into a
    neighbour chosen by hash, and contracted edges are dropped. The graph shrinks by a constant
    factor per iteration regardless of its shape, so even a long chain takes a logarithmic number
    of iterations. Each hash seed is used for two iterations, which is enough to collapse a hub.
    No adjacency lists are built.
    """
    edges, edge_count = _store_edges(input_edges)
    leader_mappings = [_leaders(edges, seed=0)]
    while edge_count:
        edges, edge_count = _store_edges(
            _map_to_representatives(
                _map_to_representatives(edges, "a", leader_mappings[-1]),
                "b",
                leader_mappings[-1],
            )
        )
        if edge_count:
            leader_mappings.append(_leaders(edges, seed=len(leader_mappings) // 2))

    labels = leader_mappings.pop()
    while leader_mappings:
        labels = _map_to_representatives(leader_mappings.pop(), "leader", labels)
    labels = store(labels, "labels")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_safe_join(labels, components, ["leader"]).drop("leader")


def _build_transition_matrix(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Build the sparse PageRank transition matrix `(node, target, share)`.

    Rank from teleportation and dangling nodes is distributed uniformly. To avoid all-to-all
    edges, a virtual null node holds the per-node amount of that rank. Its outgoing transitions
    are the sum of the transitions of all real nodes.
    """
    edge_transitions = skew_safe_join(edges, nodes, {"source": "node"}).select(
        "node", "target", (F.expr("weight / weight_out") * damping).alias("share")
    )
    teleport_share = (
        F.when(F.col("weight_out") > 0, 1 - damping).otherwise(1.0) / node_count
    )
    node_transitions = edge_transitions.union(
        nodes.select("node", F.lit(None), teleport_share)
    )
    null_node_transitions = node_transitions.groupBy("target").agg(
        F.sum("share").alias("share")
    )
    return node_transitions.unionByName(null_node_transitions, allowMissingColumns=True)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over the edges `(source, target, weight)`.

    Returns `(node, weight_in, weight_out, rank)`. Nodes must not be null. Ranks are initialised
    uniformly and always sum to 1.
    """
    edges = store(edges, "edges")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, into, out)"
    )
    weight_totals = F.sum("into").alias("weight_in"), F.sum("out").alias("weight_out")
    nodes, node_count = checkpoint_and_count(
        endpoints.groupBy("node").agg(*weight_totals), "nodes"
    )
    if not node_count:
        return nodes.withColumn("rank", F.lit(0.0))

    transitions = store(
        _build_transition_matrix(edges, nodes, node_count, damping), "transitions"
    )
    null_node = transitions.filter("node IS NULL AND target IS NULL")
    ranks = null_node.select("node", F.lit(1 / node_count).alias("held"))
    for iteration in range(1, iterations + 1):
        contributions = skew_safe_join(transitions, ranks, ["node"], nulls_match=True)
        ranks = contributions.groupBy(F.expr("target AS node")).agg(
            F.expr("sum(held * share) AS held")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
            ranks = store(ranks, "ranks")

    base_rank = ranks.filter("node IS NULL").agg(F.sum("held")).scalar()
    rank = F.coalesce("held", F.lit(0.0)) + base_rank
    return (
        skew_safe_join(nodes, ranks, ["node"], "left")
        .withColumn("rank", rank)
        .drop("held")
    )
