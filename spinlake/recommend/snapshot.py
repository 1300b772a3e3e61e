"""The recommendation snapshot that the dashboard serves, and the jobs that publish it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import with_group_row_number
from spinlake.recommend import matrix
from spinlake.recommend.model import LIST_LENGTH, AlsSettings, FactorModel, Ratings
from spinlake.schemas import RECOMMENDATIONS
from spinlake.sources.served import ServedTable
from spinlake.workspace import run_concurrently, materialize, working_tables

# Maximum number of songs per user to rank in a single window partition.
WINDOW_TITLES = 1000

# A song's listeners are split across one salt bucket per this many artists.
_ARTISTS_PER_SALT = 16


def get_snapshot_table(spark: SparkSession, path: str) -> ServedTable:
    """Return the snapshot table at ``path``. Readers see the previous version until the new one is complete."""
    return ServedTable(spark, path, RECOMMENDATIONS, undoable=True)


@working_tables()
def train_and_publish(
    play_counts: DataFrame,
    snapshot: ServedTable,
    settings: AlsSettings = AlsSettings(),
    titles: int = LIST_LENGTH,
    all_artists: bool = True,
) -> int:
    """Train on active users' play counts, publish their top songs, and return the number of training rows.

    With ``all_artists``, each song gets one row per artist, so a user can have more than ``titles`` rows.
    Otherwise only its main artist is used. On failure, the previous snapshot is left in place.
    """
    plays, num_training_rows = matrix.training_plays(play_counts)

    def train_and_score() -> DataFrame:
        top_songs = FactorModel.fit(Ratings.of(plays), settings).top_songs(titles)
        return top_songs.withColumn("score", col("score").cast("float"))

    def build_artist_lookup() -> DataFrame:
        song_artists = (
            matrix.song_artists(plays) if all_artists else matrix.main_artists(plays)
        )
        return materialize(song_artists.select("song", "artist"))

    _publish(
        *run_concurrently(plays.sparkSession, [train_and_score, build_artist_lookup]),
        snapshot,
        titles,
    )
    return num_training_rows


@working_tables()
def republish_with_artists(
    scored: DataFrame, play_counts: DataFrame, snapshot: ServedTable
) -> DataFrame:
    """Publish scored songs with the current artists from active users' plays, and return the new snapshot.

    Songs that are no longer played are kept with a null artist. Any number of songs per user is supported.
    """
    song_scores = scored.groupBy("user_id", "song").agg(F.max("score").alias("score"))
    current_artists = matrix.song_artists(matrix.active_plays(play_counts)).select(
        "song", "artist"
    )
    song_artists = (
        scored.select("song").distinct().join(current_artists, "song", "left")
    )
    max_length_df = scored.groupBy("user_id").count().agg(F.max("count"))
    artist_lookup, (max_list_length,) = run_concurrently(
        scored.sparkSession, [lambda: materialize(song_artists), max_length_df.first]
    )
    _publish(song_scores, artist_lookup, snapshot, max_list_length or 0)
    return snapshot.read()


def _publish(
    song_scores: DataFrame,
    artist_lookup: DataFrame,
    snapshot: ServedTable,
    max_list_length: int,
) -> None:
    """Join ``song_scores`` to the materialized ``artist_lookup``, rank per user, and overwrite the snapshot."""
    recommendations = _join_artists(
        song_scores.select("user_id", "song", "score"), artist_lookup
    )
    order_by = [desc("score"), "song", "artist"]
    if max_list_length <= WINDOW_TITLES:
        ranked = recommendations.withColumn(
            "rec_rank",
            row_number().over(Window.partitionBy("user_id").orderBy(*order_by)),
        )
    else:
        ranked = with_group_row_number(
            recommendations, ["user_id"], order_by, "rec_rank"
        )
    snapshot.replace(ranked.select(*RECOMMENDATIONS.names))


def _join_artists(song_scores: DataFrame, artist_lookup: DataFrame) -> DataFrame:
    """Join songs to artists. AQE handles skew from popular songs; salting handles those that also have many artists."""
    num_partitions = song_scores.sparkSession.conf.get("spark.sql.shuffle.partitions")
    salt_counts = artist_lookup.groupBy("song").agg(
        expr(f"least(ceil(count(*) / {_ARTISTS_PER_SALT}), {num_partitions}) AS salts")
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return lookup_join(
            df, salt_counts.filter("salts > 1"), "song", "left"
        ).selectExpr(*df.columns, f"{salt_sql} AS salt")

    salted_scores = with_salt(
        song_scores, "pmod(xxhash64(user_id), coalesce(salts, 1))"
    )
    return lookup_join(
        salted_scores,
        with_salt(artist_lookup, "explode(sequence(0, coalesce(salts, 1) - 1))"),
        ["song", "salt"],
    )
