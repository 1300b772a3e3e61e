"""Recommender stages and reports run against a data directory. Output is written to the shared working directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spinlake.recommend import cold_start, release, snapshot
from spinlake.recommend.explain import explain_recommendations
from spinlake.recommend.model import FactorModel, Ratings
from spinlake.sources.catalog import generate_namespace
from spinlake.sources.dataset import LAST_WEEK_START, Dataset
from spinlake.warehouse import marts, staging
from spinlake.workspace import materialize, new_folder


def _load_play_counts(dataset: Dataset) -> DataFrame:
    return marts.user_play_counts(staging.listens(dataset.events()))


def als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, then publish and return a snapshot of the top ten songs per active user.

    The previous snapshot is served until the new one is complete.
    """
    table = snapshot.get_snapshot_table(spark, new_folder(spark, "recommendations"))
    snapshot.train_and_publish(_load_play_counts(Dataset(spark, data_dir)), table)
    return table.read()


def score_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten songs, scored with the saved model.

    The search is exact regardless of the number of songs.
    """
    dataset = Dataset(spark, data_dir)
    return FactorModel(dataset.user_factors(), dataset.song_factors()).top_songs()


def recs_unheard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unplayed songs, scored with the saved model.

    Unfiltered recommendations mostly repeat songs the user already plays.
    """
    dataset = Dataset(spark, data_dir)
    return FactorModel(dataset.user_factors(), dataset.song_factors()).top_songs(
        heard=staging.listens(dataset.events())
    )


def recs_with_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the snapshot with the current artists for each song.

    Updates the artist names on the personal page without retraining.
    """
    dataset = Dataset(spark, data_dir)
    table = snapshot.get_snapshot_table(spark, new_folder(spark, "recommendations"))
    return snapshot.republish_with_artists(
        dataset.recommendations(), _load_play_counts(dataset), table
    )


def recs_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten popular, unplayed songs for each listener with no recommendations.

    Populates the personal page for users the model has not been trained on yet.
    """
    dataset = Dataset(spark, data_dir)
    return cold_start.build_fallback_recommendations(
        _load_play_counts(dataset), dataset.recommendations()
    )


def recs_turnover(
    spark: SparkSession, data_dir: str, max_turnover: float = release.MAX_TURNOVER
) -> DataFrame:
    """Return per-user recommendation turnover since the previous snapshot, and whether the overall gate passes.

    High day-over-day turnover suggests a training problem.
    """
    dataset = Dataset(spark, data_dir)
    return release.turnover(
        dataset.previous_recommendations(), dataset.recommendations(), max_turnover
    )


def recs_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's served recommendations after an initial release, a second release and a rollback.

    The drill verifies that readers see exactly one snapshot at every stage.
    """
    dataset = Dataset(spark, data_dir)
    folder_and_namespace = new_folder(spark, "serving"), generate_namespace("release")
    return release.run_rollback_drill(
        dataset.previous_recommendations(),
        dataset.recommendations(),
        *folder_and_namespace
    )
