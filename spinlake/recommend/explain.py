"""Explain each recommendation with the most similar song in the user's listening history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spinlake.functions.vectors import norm
from spinlake.operators.joins import lookup_join, tiled_join
from spinlake.recommend.model import RANK, filter_valid_factors
from spinlake.workspace import run_concurrently, materialize


def explain_recommendations(
    snapshot: DataFrame, plays: DataFrame, song_factors: DataFrame, rank: int = RANK
) -> DataFrame:
    """For each recommendation, find the other song in the user's ``plays`` with the highest cosine similarity.

    Ties are broken by lowest ``song_idx``. Songs with a missing, invalid or zero vector are not matched on either side.
    """
    song_vectors = (
        filter_valid_factors(song_factors, rank)
        .withColumn("length", norm("features"))
        .filter("length > 0")
    )
    recommendations = snapshot.select("user_id", "song").distinct()
    join_inputs = [
        lookup_join(recommendations, song_vectors.drop("song_idx"), "song"),
        lookup_join(plays, song_vectors, "song").selectExpr(
            "user_id",
            "song AS heard",
            "play_count",
            "song_idx",
            "features AS other",
            "length AS other_length",
        ),
    ]
    # Both sides of the join can be skewed: a shared account may have many recommendations and a very long history.
    pairs = tiled_join(
        *run_concurrently(
            snapshot.sparkSession, [partial(materialize, df) for df in join_inputs]
        ),
        "user_id",
    )
    dot_product_sql = " + ".join(
        f"double(features[{i}]) * other[{i}]" for i in range(rank)
    )
    best_match_sql = f"max(struct(({dot_product_sql}) / (length * other_length) AS cosine, -song_idx, heard, play_count)) AS best"
    explanations = (
        pairs.filter("song != heard")
        .groupBy("user_id", "song")
        .agg(expr(best_match_sql))
    )
    return recommendations.join(explanations, ["user_id", "song"], "left").selectExpr(
        "user_id",
        "song",
        "best.heard AS because_song",
        "best.cosine",
        "best.play_count AS because_plays",
    )
