"""The four data marts, each an aggregate of the listens fact table.

Distinct counts are exact. Spark first groups by the mart's key and the user, which spreads skewed keys (a popular
artist, a peak hour or a shared account) across all tasks. Marts are stored unsorted; the dashboard queries sort them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, unix_millis

from spinlake.functions.clock import hour_start
from spinlake.functions.values import extract_city, round_two_decimals
from spinlake.sources.served import ServedTable


def artist_stats(fact: DataFrame) -> DataFrame:
    """Aggregate plays, unique listeners and minutes played per artist."""
    return fact.groupBy("artist").agg(
        count("*").alias("play_count"),
        count_distinct("user_id").alias("unique_listeners"),
        round_two_decimals(F.sum("length") / 60).alias("total_minutes_played"),
    )


def add_hour_timestamp(fact: DataFrame) -> DataFrame:
    """Add ``hour_timestamp``, the event time truncated to the hour."""
    return fact.withColumn("hour_timestamp", hour_start(unix_millis("event_time")))


def hourly_trends(fact: DataFrame) -> DataFrame:
    """Count listens and unique listeners per active hour. Listens without a valid timestamp are grouped under null."""
    return (
        add_hour_timestamp(fact)
        .groupBy("hour_timestamp")
        .agg(
            count("*").alias("total_listens"),
            count_distinct("user_id").alias("unique_listeners"),
        )
    )


def location_stats(fact: DataFrame) -> DataFrame:
    """Count plays and unique users per location, and extract the city."""
    return (
        fact.groupBy("location")
        .agg(
            count("*").alias("total_plays"),
            count_distinct("user_id").alias("unique_users"),
        )
        .withColumn("city", extract_city("location"))
    )


def user_play_counts(fact: DataFrame) -> DataFrame:
    """Count plays per user, song and artist. This is the interaction matrix that the recommender trains on."""
    return fact.groupBy("user_id", "song", "artist").agg(count("*").alias("play_count"))


ARTISTS_MART = "mart_top_artists"
HOURLY_MART = "mart_hourly_trends"
LOCATIONS_MART = "mart_location_stats"
PLAY_COUNTS = "mart_user_play_counts"

MARTS = {
    ARTISTS_MART: artist_stats,
    HOURLY_MART: hourly_trends,
    LOCATIONS_MART: location_stats,
    PLAY_COUNTS: user_play_counts,
}

# The column in each mart that sums to the total listen count.
LISTEN_COUNT_COLUMNS = {
    ARTISTS_MART: "play_count",
    HOURLY_MART: "total_listens",
    LOCATIONS_MART: "total_plays",
    PLAY_COUNTS: "play_count",
}


def get_mart_table(spark: SparkSession, output_dir: str, name: str) -> ServedTable:
    """Return the serving table for a mart under ``output_dir``."""
    return ServedTable(spark, f"{output_dir}/{name}")


def rebuild(name: str, fact: DataFrame, output_dir: str) -> DataFrame:
    """Fully refresh one of ``MARTS``, register it as a temp view of the same name, and return the materialized data."""
    table = get_mart_table(fact.sparkSession, output_dir, name)
    table.replace(MARTS[name](fact))
    mart_df = table.read()
    mart_df.createOrReplaceTempView(name)
    return mart_df
