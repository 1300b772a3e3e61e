"""Pre- and post-refresh data quality checks. All run as Spark queries, including those on bucket listings."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from spinlake.functions.clock import to_epoch_millis
from spinlake.recommend.matrix import MIN_TRAINING_ROWS, active_users
from spinlake.sources.catalog import NAMESPACE, register_events
from spinlake.sources.dataset import read_events
from spinlake.warehouse import marts, staging

log = logging.getLogger(__name__)

LAKE_PREFIX = "data"
SNAPSHOT_PREFIX = "recommendations"
MAX_AGE = timedelta(hours=24)
SAMPLE_ROWS = 5


def is_parquet_under(prefix: str) -> Column:
    """Return a predicate matching Parquet files whose object key starts with ``prefix``."""
    return col("object_key").startswith(prefix) & col("object_key").endswith(".parquet")


def freshness(
    objects: DataFrame, check_times: Sequence[datetime], max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Check for a lake file written no earlier than ``max_age`` before each check time, in a single pass."""

    def build_result(check_time: datetime) -> Column:
        is_recent = col("last_modified") >= timestamp_millis(
            lit(to_epoch_millis(check_time - max_age))
        )
        fresh_file_count = count_if(is_parquet_under(LAKE_PREFIX) & is_recent)
        return struct(
            timestamp_millis(lit(to_epoch_millis(check_time))).alias("checked_at"),
            count("*").alias("listed_objects"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("listed_bytes"),
            fresh_file_count.alias("fresh_files"),
            (fresh_file_count > 0).alias("passed"),
        )

    lake_objects = objects.filter(col("object_key").startswith(LAKE_PREFIX))
    return lake_objects.agg(
        array(*map(build_result, check_times)).alias("outcomes")
    ).select(inline("outcomes"))


def read_catalog_events(
    spark: SparkSession, lake: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register and read the events table. Logs the raw row count to distinguish a broken table from missing data."""
    log.info(
        "%d events straight from the files in %s",
        read_events(spark, lake).count(),
        lake,
    )
    return register_events(spark, lake, namespace)


def run_table_checks(events: DataFrame, objects: DataFrame) -> DataFrame:
    """Check that events are visible, there is enough training data and recommendations were written."""

    def check_minimum(
        name: str, df: DataFrame, metric: Column, minimum: int, failure_status: str
    ) -> DataFrame:
        return df.agg(coalesce(metric, lit(0)).alias("observed")).select(
            lit(name).alias("check_name"),
            "observed",
            when(col("observed") < minimum, failure_status)
            .otherwise("passed")
            .alias("status"),
        )

    training_users = active_users(marts.user_play_counts(staging.listens(events)))
    snapshot_files = objects.filter(is_parquet_under(SNAPSHOT_PREFIX))
    return (
        check_minimum("events_visible", events, count("*"), 1, "failed")
        .unionByName(
            check_minimum(
                "training_size",
                training_users,
                F.sum("songs"),
                MIN_TRAINING_ROWS,
                "warned",
            )
        )
        .unionByName(
            check_minimum(
                "recommendations_written", snapshot_files, count("*"), 1, "failed"
            )
        )
    )


def count_relation_rows(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and total listens of each view and mart. The listen totals must all match."""

    def count_rows(name: str) -> DataFrame:
        listen_count = (
            F.sum(marts.LISTEN_COUNT_COLUMNS[name])
            if name in marts.LISTEN_COUNT_COLUMNS
            else count("*")
        )
        return relations[name].agg(
            lit(name).alias("relation"),
            count("*").alias("row_count"),
            coalesce(listen_count, lit(0)).alias("listens"),
        )

    return reduce(DataFrame.unionByName, map(count_rows, relations))


def sample_marts(relations: Mapping[str, DataFrame], k: int = SAMPLE_ROWS) -> DataFrame:
    """Return the top ``k`` rows of each mart, by play count or most recent hour, for manual spot checks."""
    artists = relations[marts.ARTISTS_MART].selectExpr(
        "artist AS label", "play_count AS plays"
    )
    locations = relations[marts.LOCATIONS_MART].selectExpr(
        "location AS label", "total_plays AS plays"
    )
    user_plays = relations[marts.PLAY_COUNTS].selectExpr(
        "user_id AS label", "song", "artist", "play_count AS plays"
    )
    hours = relations[marts.HOURLY_MART].selectExpr(
        "hour_timestamp", "total_listens AS plays"
    )
    sorted_marts = {
        "artists": artists.orderBy(desc("plays"), "label"),
        "locations": locations.orderBy(desc("plays"), "label"),
        "user_plays": user_plays.orderBy(desc("plays"), "label", "song", "artist"),
        "hours": hours.filter("hour_timestamp IS NOT NULL").orderBy(
            desc("hour_timestamp")
        ),
    }
    samples = [
        df.limit(k).withColumn("sample_name", lit(name))
        for name, df in sorted_marts.items()
    ]
    order_by = [desc("hour_timestamp"), desc("plays"), "label", "song", "artist"]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), samples
    ).select(
        "sample_name",
        row_number()
        .over(Window.partitionBy("sample_name").orderBy(*order_by))
        .alias("sample_rank"),
        "label",
        "song",
        "hour_timestamp",
        "plays",
    )
