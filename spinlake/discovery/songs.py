"""Related songs: transitions, listener overlap, PageRank and embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, desc, expr

from spinlake.analytics.sessions import (
    moves,
    get_session_steps,
    with_transition_probability,
)
from spinlake.operators.cooccurrence import SharedGroups
from spinlake.operators.joins import lookup_join
from spinlake.operators.kernels import unit_projections
from spinlake.operators.ranking import with_global_index, top_k_per_group
from spinlake.operators.vector_search import nearest_neighbours
from spinlake.operators.walks import pagerank
from spinlake.recommend.model import AlsSettings, factorize, compute_gram_matrix
from spinlake.warehouse import staging
from spinlake.workspace import run_concurrently, materialize

EMBEDDING_SETTINGS = AlsSettings(rank=16, iterations=6, regularisation=0.1, alpha=10.0)


def get_autoplay_candidates(events: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` songs that most often follow each song in a session, for autoplay."""
    transition_counts = moves(events.filter(staging.is_play()), "song").filter(
        "song != next_song AND '' NOT IN (song, next_song)"
    )
    top_transitions = top_k_per_group(
        transition_counts, ["song"], [desc("moves"), "next_song"], k, "next_rank"
    )
    return with_transition_probability(
        top_transitions.select("song", "next_rank", "next_song", "moves"),
        transition_counts,
        "song",
    )


def find_similar_songs_by_audience(
    listens: DataFrame, k: int = 10, min_shared_listeners: int = 3
) -> DataFrame:
    """Return each song's top ``k`` matches by cosine similarity of listener sets, requiring ``min_shared_listeners``."""
    user_songs = materialize(
        listens.filter("song != ''")
        .selectExpr("user_id AS group", "song AS label")
        .distinct()
    )
    cooccurrence = SharedGroups.of(user_songs, min_shared_listeners)
    # Ties on shared listeners go to the higher index: the smaller audience, then the title that sorts first.
    pairs = cooccurrence.pairs(best=k).selectExpr(
        "stack(2, a, b, b, a) AS (item, other)", "shared"
    )
    candidates = cooccurrence.items.selectExpr(
        "item AS other", "label AS similar_song", "size AS other_size"
    )
    # For a given song, this sorts the same as cosine similarity. A single division of integer values keeps ties exact.
    similarity_desc = expr("shared * double(shared) / other_size").desc()
    top_matches = top_k_per_group(
        lookup_join(pairs, candidates, "other"),
        ["item"],
        [similarity_desc, "similar_song"],
        k,
        "similar_rank",
    )
    return lookup_join(top_matches, cooccurrence.items, "item").selectExpr(
        "label AS song",
        "similar_rank",
        "similar_song",
        "shared AS shared_listeners",
        "shared / sqrt(double(size) * other_size) AS cosine",
    )


def compute_song_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each song's PageRank in the graph of within-session song transitions."""
    transition_counts = moves(events.filter(staging.is_play()), "song")
    edges = transition_counts.selectExpr(
        "song AS source", "nullif(next_song, song) AS target", "moves AS weight"
    )
    return pagerank(edges, iterations).toDF("song", "score")


def train_embeddings(
    events: DataFrame, settings: AlsSettings = EMBEDDING_SETTINGS
) -> DataFrame:
    """Train a unit-length embedding for each song played in a session. Similar contexts yield similar vectors.

    Factorising the song-context co-occurrence matrix is analogous to skip-gram training (Levy and Goldberg,
    NIPS 2014), but keeps the vocabulary and the vectors distributed across the cluster.
    """
    context_counts = materialize(_count_contexts(events))
    song_index, context_index = run_concurrently(
        context_counts.sparkSession,
        [
            lambda: with_global_index(
                context_counts.groupBy("song").agg(F.sum("plays").alias("plays")),
                ["song"],
                "user",
            ),
            lambda: with_global_index(
                context_counts.select("kind", "label").distinct(),
                ["kind", "label"],
                "item",
            ),
        ],
    )
    indexed_counts = lookup_join(
        lookup_join(context_counts.drop("plays"), song_index, "song"),
        context_index,
        ["kind", "label"],
    )
    ratings = materialize(
        indexed_counts.selectExpr("user", "item", "float(log1p(meetings)) AS rating")
    )
    song_factors, context_factors = factorize(ratings, settings)

    # The ALS basis is arbitrary. Use one where two songs' cosine similarity equals that of their predicted contexts.
    eigenvalues, eigenvectors = np.linalg.eigh(
        compute_gram_matrix(context_factors, settings.rank)
    )
    basis = eigenvectors * np.sqrt(eigenvalues.clip(min=0))

    @arrow_udf("array<float>")
    def embed(features: pa.Array) -> pa.Array:
        return unit_projections(features, basis)

    factors = song_index.join(song_factors.withColumnRenamed("id", "user"), "user")
    return factors.select("song", "plays", embed("features").alias("embedding"))


def _count_contexts(events: DataFrame) -> DataFrame:
    """Count each song's co-occurrences with its own artists and with the artists and songs of adjacent plays.

    Artist contexts provide the signal for the many songs that were played only once or twice.
    """
    context_pairs_sql = """
        stack(5,
            song, 'artist', artist, 1,
            song, 'artist', next_artist, 0,
            song, 'song', next_song, 0,
            next_song, 'artist', artist, 0,
            next_song, 'song', song, 0
        ) AS (song, kind, label, own)
    """
    return (
        get_session_steps(
            events.filter(staging.is_play()), ["song", "artist"], ["song", "artist"]
        )
        .selectExpr(context_pairs_sql)
        .filter("song != '' AND (label != '' OR own = 1)")
        .groupBy("song", "kind", "label")
        .agg(count("*").alias("meetings"), F.sum("own").alias("plays"))
    )


def find_nearest_songs(embeddings: DataFrame, k: int = 10) -> DataFrame:
    """Find each song's ``k`` approximate nearest neighbours in ``embeddings``, with their cosine similarities."""
    song_vectors = with_global_index(
        embeddings.selectExpr("song", "embedding AS vector"), ["song"], "item"
    )
    song_lookup = song_vectors.select("item", "song")
    neighbours = lookup_join(
        nearest_neighbours(song_vectors, k),
        song_lookup.toDF("item", "radio_song"),
        "item",
    )
    return neighbours.join(song_lookup.toDF("query", "song"), "query").selectExpr(
        "song", "rank AS radio_rank", "radio_song", "score AS cosine"
    )
