"""Staging, mart and dashboard queries over a data directory. Marts are written to the shared working directory."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.sources.dataset import Dataset
from spinlake.warehouse import dashboard, marts, staging
from spinlake.workspace import new_folder


def _load_fct_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.fct_listens(Dataset(spark, data_dir).events())


def stg_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of listens with user attributes.

    Timestamps are parsed from any common format, for analysts who need registration dates and user profiles.
    """
    return staging.publish_view("stg_events", Dataset(spark, data_dir).events())


def fct_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the fact view: one row per listen, with an id and an event time.

    Every mart reads this view, so they all share one definition of a listen.
    """
    return staging.publish_view("fct_listens", Dataset(spark, data_dir).events())


def mart_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize plays, unique listeners and minutes played per artist.

    The artists page reads this small table instead of scanning the lake.
    """
    return marts.rebuild(
        marts.ARTISTS_MART,
        _load_fct_listens(spark, data_dir),
        new_folder(spark, "marts"),
    )


def mart_hourly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize listens and unique listeners per hour.

    A full refresh assigns late-arriving events to the hour in which they occurred.
    """
    return marts.rebuild(
        marts.HOURLY_MART,
        _load_fct_listens(spark, data_dir),
        new_folder(spark, "marts"),
    )


def mart_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize plays, unique users and city per location.

    The areas page reads this small table instead of scanning the lake.
    """
    return marts.rebuild(
        marts.LOCATIONS_MART,
        _load_fct_listens(spark, data_dir),
        new_folder(spark, "marts"),
    )


def mart_user_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize play counts per user and song.

    This is the recommender's only input.
    """
    return marts.rebuild(
        marts.PLAY_COUNTS,
        _load_fct_listens(spark, data_dir),
        new_folder(spark, "marts"),
    )


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts for the service's five headline metrics.

    They are computed from the lake rather than the marts, so they include data ingested since the last refresh.
    """
    return dashboard.overview(_load_fct_listens(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten artists by play count.

    Ties are broken by name, so the order is stable across page loads.
    """
    return dashboard.top_artists(marts.artist_stats(_load_fct_listens(spark, data_dir)))


def top_artists_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top artists with one row per artist and metric.

    Grouped bar charts expect this long format.
    """
    return dashboard.artist_chart(
        marts.artist_stats(_load_fct_listens(spark, data_dir))
    )


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listens and unique listeners per hour, in chronological order.

    This is the table on the trends page.
    """
    return dashboard.hourly_series(
        marts.hourly_trends(_load_fct_listens(spark, data_dir))
    )


def hourly_trends_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly series with one row per hour and metric.

    Line charts expect this long format.
    """
    return dashboard.hourly_chart(
        marts.hourly_trends(_load_fct_listens(spark, data_dir))
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by play count.

    Ties are broken by name, so the order is stable across page loads.
    """
    return dashboard.top_locations(
        marts.location_stats(_load_fct_listens(spark, data_dir))
    )


def top_locations_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top locations with one row per location and metric.

    Grouped bar charts expect this long format.
    """
    return dashboard.location_chart(
        marts.location_stats(_load_fct_listens(spark, data_dir))
    )


def recommended_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of users with recommendations in the snapshot.

    These populate the user selector on the personal page.
    """
    return dashboard.recommended_users(Dataset(spark, data_dir).recommendations())


def user_recommendations(
    spark: SparkSession, data_dir: str, user_id: str = "7"
) -> DataFrame:
    """Return one user's recommendations from the snapshot, formatted for display.

    An unknown id returns an empty DataFrame rather than raising an error.
    """
    return dashboard.user_recommendations(
        Dataset(spark, data_dir).recommendations(), user_id
    )
