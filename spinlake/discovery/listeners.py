"""Related listeners: account linking, library similarity and nearest neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from spinlake.operators.components import connected_components
from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import top_k_per_group
from spinlake.operators.set_similarity import BandLayout, find_similar_sets
from spinlake.operators.vector_search import nearest_neighbours
from spinlake.recommend.model import normalize_user_factors
from spinlake.warehouse import staging
from spinlake.workspace import materialize


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users into connected components by shared session ID, each labelled by its smallest user ID."""
    user_sessions = materialize(
        events.filter(staging.has_user()).select(*staging.SESSION_KEY).distinct()
    )
    # Link each user to the session's smallest user ID, which connects them without generating all pairs.
    shared_sessions = (
        user_sessions.filter("session_id IS NOT NULL")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("b"), count("*").alias("users"))
        .filter("users > 1")
    )
    components = materialize(
        connected_components(
            lookup_join(user_sessions, shared_sessions, "session_id").selectExpr(
                "user_id AS a", "b"
            )
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        user_sessions.select("user_id")
        .distinct()
        .join(
            lookup_join(components, groups, "component").withColumnRenamed(
                "node", "user_id"
            ),
            "user_id",
            "left",
        )
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def find_similar_libraries(
    listens: DataFrame,
    threshold: float = 0.5,
    min_songs: int = 10,
    layout: BandLayout = BandLayout(),
) -> DataFrame:
    """Find user pairs whose song sets have Jaccard similarity >= ``threshold``. The LSH ``layout`` may miss a few."""
    libraries = listens.filter("song != ''").selectExpr(
        "user_id AS owner", "song AS item"
    )
    return find_similar_sets(libraries, threshold, min_songs, layout).toDF(
        "user_a", "user_b", "jaccard"
    )


def find_nearest_users(user_factors: DataFrame, k: int = 10) -> DataFrame:
    """Find each user's ``k`` approximate nearest neighbours in factor space, with exact cosine similarities."""
    user_vectors = normalize_user_factors(user_factors)
    user_lookup = user_vectors.select("user_idx", "user_id")
    neighbours = nearest_neighbours(
        user_vectors.withColumnRenamed("user_idx", "item"), k
    )
    user_pairs = lookup_join(
        neighbours, user_lookup.toDF("item", "neighbour_id"), "item"
    ).join(user_lookup.toDF("query", "user_id"), "query")
    ranked_pairs = top_k_per_group(
        user_pairs, ["query"], [desc("score"), "neighbour_id"], k, "neighbour_rank"
    )
    return ranked_pairs.selectExpr(
        "user_id", "neighbour_rank", "neighbour_id", "score AS cosine"
    )
