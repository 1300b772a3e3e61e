"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, least, lit, struct, xxhash64

from spinlake.operators.joins import lookup_join
from spinlake.workspace import materialize

_HOPS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that has an edge (``a``, ``b``) to a different node.

    A component is identified by one of its nodes. In each iteration, every node points to its first neighbour in a
    new random order. Pointer chains quickly end in a two-node cycle, and all nodes that reach it are merged. This
    shrinks any graph by a constant factor, so even a long path takes a logarithmic number of iterations, each cheaper
    than the last.
    """
    symmetric_edges = edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    edges = materialize(symmetric_edges.distinct())
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        labelled_edges = lookup_join(
            lookup_join(edges, mapping, "node"),
            mapping.toDF("other", "other_component"),
            "other",
        )
        contracted_edges = labelled_edges.selectExpr(
            "component AS node", "other_component AS other"
        )
        edges = materialize(contracted_edges.filter("node != other").distinct())

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        joined_df = lookup_join(
            mapping, components.toDF("component", "onward"), "component", "left"
        )
        components = joined_df.select(
            "node", coalesce("onward", "component").alias("component")
        )
    return components


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_neighbour = F.min(struct(xxhash64(lit(seed), "other"), "other"))["other"]
    pointers = edges.groupBy("node").agg(min_neighbour.alias("ahead"))
    traversal_df = pointers
    for _ in range(_HOPS):
        traversal_df = lookup_join(
            traversal_df.selectExpr("node", "ahead AS here"),
            pointers.toDF("here", "ahead"),
            "here",
        )
    return traversal_df.select("node", least("here", "ahead").alias("component"))
