"""Community detection on weighted graphs using the Louvain method (Blondel et al., 2008) with parallel node moves."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import top_k_per_group
from spinlake.workspace import materialize

# Fraction of non-singleton nodes that may move per iteration. If all moved at once, neighbours would oscillate.
_MOVE_FRACTION = 0.7

# Modularity changes below this are treated as floating-point error.
_EPSILON = 1e-12


def find_communities(edges: DataFrame, min_gain: float = 0.08) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community``, which is identified by its smallest node.

    ``edges`` is undirected, with columns ``a``, ``b`` and ``weight``. Nodes iteratively move to the neighbouring
    community with the highest modularity gain, then each community is contracted into one node. Iterations and levels
    continue while the relative modularity gain exceeds ``min_gain``. The final modularity is never negative.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    graph = materialize(
        symmetric_edges.groupBy("node", "other").agg(F.sum("weight").alias("weight"))
    )
    members = nodes = _init_singleton_communities(graph)
    total_degree, modularity = _compute_modularity(nodes)

    seeds = count()
    while True:
        assignment, estimate = nodes, modularity
        for seed in seeds:
            assignment = materialize(
                _reassign_nodes(graph, assignment, total_degree, seed)
            )
            # Estimate the new modularity from the per-node gains to avoid another pass over the edges.
            prev_estimate = estimate
            estimate = (
                modularity
                + (assignment.agg(F.sum("gain")).first()[0] or 0) / total_degree
            )
            if estimate - prev_estimate <= min_gain * abs(estimate) + _EPSILON:
                break
        labels = assignment.select("node", "community")
        labelled_edges = lookup_join(
            lookup_join(graph, labels, "node"),
            labels.toDF("other", "other_community"),
            "other",
        )
        graph = materialize(
            labelled_edges.groupBy("community", "other_community")
            .sum("weight")
            .toDF(*graph.columns)
        )
        nodes = _init_singleton_communities(graph)
        gain = _compute_modularity(nodes)[1] - modularity
        if gain > 0:
            modularity += gain
            members = lookup_join(
                members, labels.toDF("community", "parent"), "community"
            ).selectExpr("node", "degree", "parent AS community")
        if gain <= min_gain * abs(modularity) + _EPSILON:
            break

    if modularity < 0:
        members = members.withColumn("community", lit(0))
    community_ids = members.groupBy("community").agg(F.min("node").alias("name"))
    return lookup_join(members, community_ids, "community").selectExpr(
        "node", "degree", "name AS community"
    )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    """Assign each node to its own community, with its self-loop weight as ``inside``."""
    internal_weight = expr("sum(if(node = other, weight, 0)) AS inside")
    nodes = graph.groupBy("node").agg(F.sum("weight").alias("degree"), internal_weight)
    return nodes.withColumn("community", col("node"))


def _compute_modularity(nodes: DataFrame) -> tuple[float, float]:
    """Return the total degree and the modularity, treating each node as its own community."""
    total_degree, internal_weight, sum_squares = nodes.selectExpr(
        "double(sum(degree))", "sum(inside)", "sum(pow(degree, 2))"
    ).first()
    return (
        (total_degree, internal_weight / total_degree - sum_squares / total_degree**2)
        if total_degree
        else (1.0, 0.0)
    )


def _reassign_nodes(
    graph: DataFrame, assignment: DataFrame, total_degree: float, seed: int
) -> DataFrame:
    """Run one iteration of moves. Many tasks sum a hub's edge weights per community, and each proposes its best."""
    neighbours = assignment.selectExpr("node AS other", "community AS option")
    community_weights = (
        lookup_join(graph.filter("node != other"), neighbours, "other")
        .select("node", "option", "weight")
        .unionByName(
            assignment.selectExpr("node", "community AS option", "0 AS weight")
        )
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = assignment.groupBy("community").agg(F.sum("degree").alias("volume"))
    current_df = (
        lookup_join(assignment, volumes, "community")
        .withColumn("alone", expr("volume = degree"))
        .drop("volume")
    )
    candidates = lookup_join(
        lookup_join(community_weights, volumes.toDF("option", "volume"), "option"),
        current_df,
        "node",
    )

    # A singleton only moves to a higher-volume community (ties broken by id), so two singletons never swap.
    can_move = (
        "if(alone, volume > degree OR volume = degree AND option < community,"
        f" xxhash64({seed}, node) / pow(2, 64) + 0.5 < {_MOVE_FRACTION})"
    )
    gain = f"weight - degree / {total_degree!r}D * (volume - if(option = community, degree, 0))"
    allowed_moves = candidates.filter(f"option = community OR {can_move}").withColumn(
        "gain", expr(gain)
    )
    best_moves = top_k_per_group(
        allowed_moves, ["node"], [desc("gain"), "option"], 1, "choice"
    )
    return best_moves.selectExpr("node", "degree", "option AS community", "gain")
