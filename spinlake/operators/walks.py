"""Random walks on weighted graphs, implemented as iterative joins between scores and edges.

The edges are partitioned once and cached, so each step shuffles only scores. A hub's edges are salted into buckets
of about ``HUB_EDGE_THRESHOLD`` edges, and its score is replicated to each bucket.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    when,
)

from spinlake.operators.joins import lookup_join
from spinlake.workspace import run_concurrently, materialize

HUB_EDGE_THRESHOLD = 500_000

# Checkpoint scores after this many joins to bound both plan size and recomputation after an executor failure.
_JOINS_PER_CHECKPOINT = 4
_POOL_NODE_ID = -1
_ENDPOINT_FIELDS = ("id", "parts", "total")


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations, from uniform initial scores.

    ``edges`` has one row per ``source`` and ``target`` with its ``weight``; a null target only declares the source
    as a node. Dangling nodes (those without outgoing edges) distribute their score evenly across all nodes.
    """
    edges = materialize(edges)
    links = edges.filter("target IS NOT NULL")
    out_weights = edges.selectExpr(
        "source AS node", "if(target IS NULL, 0, weight) AS weight"
    )
    nodes = _index_nodes(
        out_weights.union(links.selectExpr("target", "0")), "node", hub_edges
    )
    num_nodes, num_dangling = nodes.agg(count("*"), expr("count_if(total = 0)")).first()

    # A virtual pool node holds the total score of the dangling nodes, avoiding a global sum in each iteration:
    # it links evenly to all nodes, and every contribution to a dangling node is also sent to the pool.
    pool_node = expr(
        f"struct({_POOL_NODE_ID}L AS id, {num_nodes // hub_edges + 1} AS parts, {num_nodes}D AS total)"
    )
    pool_links = nodes.select(
        pool_node.alias("source"),
        struct(*_ENDPOINT_FIELDS).alias("target"),
        lit(1).alias("weight"),
    )
    destinations = when(col("target.total") == 0, array("target", pool_node)).otherwise(
        array("target")
    )
    all_links = (
        _join_endpoints(links, nodes, nodes)
        .unionByName(pool_links)
        .withColumn("target", explode(destinations))
    )

    uniform_score = when(col("id") == _POOL_NODE_ID, num_dangling).otherwise(1) / max(
        num_nodes, 1
    )
    pool_row = edges.sparkSession.range(1, numPartitions=1).select(
        inline(array(pool_node))
    )
    scores = (
        nodes.select(*_ENDPOINT_FIELDS)
        .union(pool_row)
        .withColumn("score", uniform_score)
    )
    with _cache_partitioned_links(all_links) as cached_links:
        for iteration in range(1, iterations + 1):
            propagated = _propagate_scores(scores, cached_links, ["score"])
            scores = propagated.withColumn(
                "score", damping * col("score") + (1 - damping) * uniform_score
            )
            if iteration % _JOINS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "id").select("node", "score")


def random_walk_with_restart(
    edges: DataFrame,
    seeds: int,
    iterations: int,
    restart: float,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Run a random walk with restart probability ``restart`` from each of the top ``seeds`` sources by total weight.

    ``edges`` is a bipartite graph with one row per ``source`` and ``target`` and its ``weight``. Each iteration goes
    from sources to targets and back. The result has ``seed``, ``node`` (a source) and ``score``. All seeds are
    processed together, with one score column per seed.
    """
    edges = materialize(edges)
    index_jobs = [
        lambda: _index_nodes(edges, "source", hub_edges),
        lambda: _index_nodes(edges, "target", hub_edges),
    ]
    sources, targets = run_concurrently(edges.sparkSession, index_jobs)
    seed_rows = sources.orderBy(desc("total"), "node").take(seeds)
    if not seed_rows:
        return sources.selectExpr("node AS seed", "node", "0D AS score").limit(0)

    seed_indicators = {
        f"score_{index}": f"double(id = {seed.id})"
        for index, seed in enumerate(seed_rows)
    }
    restart_exprs = {
        name: (1 - restart) * col(name) + restart * expr(indicator)
        for name, indicator in seed_indicators.items()
    }
    seed_nodes = sources.filter(col("id").isin([seed.id for seed in seed_rows]))
    scores = seed_nodes.withColumns(
        {name: expr(indicator) for name, indicator in seed_indicators.items()}
    )

    links = materialize(_join_endpoints(edges, sources, targets))
    reversed_links = links.selectExpr("target AS source", "source AS target", "weight")
    with _cache_partitioned_links(links) as forward, _cache_partitioned_links(
        reversed_links
    ) as backward:
        for iteration in range(1, iterations + 1):
            scores = _propagate_scores(
                _propagate_scores(scores, forward, seed_indicators),
                backward,
                seed_indicators,
            ).withColumns(restart_exprs)
            if 2 * iteration % _JOINS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores)

    scores_by_seed = map_from_arrays(
        lit([seed.node for seed in seed_rows]), array(*seed_indicators)
    )
    unpivoted = sources.join(scores, "id").select(
        "node", explode(scores_by_seed).alias("seed", "score")
    )
    return unpivoted.select("seed", "node", "score")


def _index_nodes(edges: DataFrame, endpoint_col: str, hub_edges: int) -> DataFrame:
    """Return each ``node`` in ``endpoint_col`` with a numeric ``id``, ``total`` weight and salt count (``parts``)."""
    nodes = edges.groupBy(col(endpoint_col).alias("node")).agg(
        expr("double(sum(weight)) AS total"),
        expr(f"int(count_if(weight > 0) div {hub_edges} + 1) AS parts"),
    )
    # Materialize so that the generated IDs are stable across actions.
    return materialize(nodes.withColumn("id", monotonically_increasing_id()))


def _join_endpoints(
    edges: DataFrame, sources: DataFrame, targets: DataFrame
) -> DataFrame:
    """Replace each edge's endpoint labels with structs of ``id``, ``parts`` and ``total``."""
    for endpoint_col, nodes in {"source": sources, "target": targets}.items():
        node_lookup = nodes.select(
            "node", struct(*_ENDPOINT_FIELDS).alias(endpoint_col)
        )
        edges = lookup_join(
            edges.withColumnRenamed(endpoint_col, "node"), node_lookup, "node"
        ).drop("node")
    return edges


@contextmanager
def _cache_partitioned_links(links: DataFrame) -> Iterator[DataFrame]:
    """Yield cached, salted links with transition probabilities (``share``), partitioned for ``_propagate_scores``."""
    salted = links.selectExpr(
        "source.id AS source_id",
        "pmod(hash(target.id), source.parts) AS part",
        "target.id AS id",
        "target.parts AS parts",
        "weight / source.total AS share",
    )
    cached = (
        salted.repartition("source_id", "part")
        .sortWithinPartitions("source_id", "part")
        .persist()
    )
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def _propagate_scores(
    scores: DataFrame, links: DataFrame, score_cols: Collection[str]
) -> DataFrame:
    """Propagate ``score_cols`` one hop along the links and sum the contributions to each node."""
    replicated = scores.selectExpr(
        "id AS source_id", "explode(sequence(0, parts - 1)) AS part", *score_cols
    )
    weighted_sums = [expr(f"sum(share * {name}) AS {name}") for name in score_cols]
    return (
        links.join(replicated, ["source_id", "part"])
        .groupBy("id", "parts")
        .agg(*weighted_sums)
    )
