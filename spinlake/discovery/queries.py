"""Query entry points that run the discovery jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.discovery import artists, listeners, songs
from spinlake.sources.dataset import Dataset
from spinlake.warehouse import staging


def next_song_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played immediately after each song.

    These are the candidates for autoplay.
    """
    return songs.get_autoplay_candidates(Dataset(spark, data_dir).events())


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar songs for each song, by listener overlap.

    Cosine similarity prevents the most popular songs from dominating the results.
    """
    return songs.find_similar_songs_by_audience(
        staging.listens(Dataset(spark, data_dir).events())
    )


def song_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank over within-session transitions.

    This identifies songs that are central to listening sequences, which play counts do not capture.
    """
    return songs.compute_song_pagerank(Dataset(spark, data_dir).events())


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each song from its session context.

    Embeddings provide a similarity measure even for rarely played songs.
    """
    return songs.train_embeddings(Dataset(spark, data_dir).events())


def song_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten approximate nearest neighbours by embedding.

    This covers the long tail, where songs have too few listeners in common to be compared.
    """
    return songs.find_nearest_songs(
        songs.train_embeddings(Dataset(spark, data_dir).events())
    )


def artist_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules that predict an artist from one or two others in the same session.

    The rules with the highest lift can be used to extend playlists.
    """
    return artists.mine_association_rules(Dataset(spark, data_dir).events())


def artist_radio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists related through shared listeners to each of the ten most-played artists.

    Random walk with restart keeps the results relevant to the seed artist.
    """
    return artists.build_artist_radio(
        staging.listens(Dataset(spark, data_dir).events())
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of artists that tend to be played consecutively in sessions.

    Events have no genre field, so the communities serve as a proxy.
    """
    return artists.detect_artist_communities(Dataset(spark, data_dir).events())


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to a group of accounts linked by shared session IDs.

    A group is probably one household or device.
    """
    return listeners.linked_accounts(Dataset(spark, data_dir).events())


def similar_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose song sets have a Jaccard similarity of at least 0.5.

    These pairs can indicate duplicate accounts or scripted listening.
    """
    return listeners.find_similar_libraries(
        staging.listens(Dataset(spark, data_dir).events())
    )


def taste_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten approximate nearest neighbours in the stored model.

    The neighbours' playlists are candidates for recommendation.
    """
    return listeners.find_nearest_users(Dataset(spark, data_dir).user_factors())
