"""Queries that run the audience models against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spinlake.predict import churn, forecast, segments
from spinlake.sources.dataset import LAST_WEEK_START, Dataset
from spinlake.warehouse import staging


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return each listener's churn probability and actual outcome for the week after the cutoff.

    Used to target retention offers at the highest-risk users.
    """
    return churn.predict_churn(Dataset(spark, data_dir).events(), cutoff)


def hourly_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_WEEK_START
) -> DataFrame:
    """Return forecast and actual listens for the 168 hours after the cutoff.

    Used for capacity planning and scheduling maintenance.
    """
    return forecast.forecast_hourly_listens(
        staging.filter_timed_listens(Dataset(spark, data_dir).events()), cutoff
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of eight clusters by listening preference.

    Used to target campaigns and editorial playlists by segment.
    """
    return segments.cluster_users(Dataset(spark, data_dir).user_factors())
