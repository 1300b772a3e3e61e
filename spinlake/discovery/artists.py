"""Related artists: association rules, artist radio and community detection."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spinlake.analytics.sessions import moves
from spinlake.operators.communities import find_communities
from spinlake.operators.cooccurrence import SharedGroups
from spinlake.operators.joins import lookup_join
from spinlake.operators.walks import random_walk_with_restart
from spinlake.warehouse import staging
from spinlake.workspace import materialize


def mine_association_rules(
    events: DataFrame, min_baskets: int = 3, support_divisor: int = 500
) -> DataFrame:
    """Mine association rules with one or two antecedent artists, treating each session as a basket.

    An itemset is frequent if it occurs in at least ``min_baskets`` baskets and its relative support is at least
    ``1 / support_divisor``.
    """
    listens = staging.listens(events.filter("session_id IS NOT NULL AND artist != ''"))
    baskets = materialize(
        listens.selectExpr(
            "concat(session_id, ':', user_id) AS group", "artist AS label"
        ).distinct()
    )
    num_baskets = baskets.select("group").distinct().count()
    cooccurrence = SharedGroups.of(
        baskets, max(min_baskets, math.ceil(num_baskets / support_divisor))
    )
    pairs = materialize(cooccurrence.pairs())

    rule_columns = "(given_1, given_2, item)"
    rules = pairs.selectExpr(
        f"stack(2, a, NULL, b, b, NULL, a) AS {rule_columns}", "shared"
    ).unionByName(
        cooccurrence.triples(pairs).selectExpr(
            f"stack(3, a, b, c, a, c, b, b, c, a) AS {rule_columns}", "shared"
        )
    )
    labels = cooccurrence.items.select("item", "label")
    pair_antecedents = lookup_join(
        lookup_join(pairs, labels.toDF("a", "one"), "a"), labels.toDF("b", "other"), "b"
    ).selectExpr(
        "a AS given_1",
        "b AS given_2",
        "least(one, other) AS artist_1",
        "greatest(one, other) AS artist_2",
        "shared AS given_baskets",
    )
    single_antecedents = cooccurrence.items.selectExpr(
        "item AS given_1", "label AS artist_1", "size AS given_baskets"
    )
    antecedents = pair_antecedents.unionByName(
        single_antecedents, allowMissingColumns=True
    )
    return lookup_join(
        lookup_join(rules, antecedents, ["given_1", "given_2"]),
        cooccurrence.items,
        "item",
    ).selectExpr(
        "artist_1",
        "artist_2",
        "label AS consequent",
        "shared AS baskets",
        "shared / given_baskets AS confidence",
        f"shared / given_baskets / (size / {num_baskets}) AS lift",
    )


def build_artist_radio(
    listens: DataFrame,
    num_seeds: int = 10,
    iterations: int = 8,
    restart_prob: float = 0.3,
    min_score: float = 0.0005,
) -> DataFrame:
    """Score related artists by random walk with restart on the artist-user graph, from each most-played artist."""
    edges = (
        listens.filter("artist != ''")
        .groupBy("artist", "user_id")
        .count()
        .toDF("source", "target", "weight")
    )
    scores = random_walk_with_restart(edges, num_seeds, iterations, restart_prob)
    return scores.filter(col("score") >= min_score).toDF(
        "seed_artist", "artist", "score"
    )


def detect_artist_communities(events: DataFrame) -> DataFrame:
    """Detect communities in the artist transition graph, each labelled by its lexicographically smallest artist."""
    transition_counts = moves(events.filter(staging.is_play()), "artist").toDF(
        "a", "b", "weight"
    )
    return find_communities(
        transition_counts.filter("a != b AND '' NOT IN (a, b)")
    ).toDF("artist", "degree", "community")
