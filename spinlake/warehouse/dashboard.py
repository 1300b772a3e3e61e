"""Queries for the dashboard's five pages: overview, artists, trends, areas and the personal page."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, count_distinct, desc, lit

from spinlake.functions.values import round_two_decimals, fill_null_defaults

PAGE_ROWS = 10

# Maps each distinct-count metric in the overview to the fact column it counts.
OVERVIEW_TOTALS = {
    "total_songs": "song",
    "total_artists": "artist",
    "total_users": "user_id",
    "total_sessions": "session_id",
}


def overview(fact: DataFrame) -> DataFrame:
    """Compute total listens and exact distinct counts of song titles, artists, users and session ids in one pass."""
    distinct_counts = [
        count_distinct(column).alias(metric)
        for metric, column in OVERVIEW_TOTALS.items()
    ]
    return fact.agg(count("*").alias("total_listens"), *distinct_counts)


def top_artists(artist_stats: DataFrame, k: int = PAGE_ROWS) -> DataFrame:
    """Return the top ``k`` artists by play count, in descending order."""
    return artist_stats.orderBy(desc("play_count"), "artist").limit(k)


def artist_chart(artist_stats: DataFrame, k: int = PAGE_ROWS) -> DataFrame:
    """Unpivot the top artists to one row per artist and metric."""
    metrics = ["play_count", "unique_listeners", "total_minutes_played"]
    return top_artists(artist_stats, k).unpivot("artist", metrics, "metric", "value")


def hourly_series(hourly_trends: DataFrame) -> DataFrame:
    """Return every hour with at least one listen, in chronological order."""
    return hourly_trends.orderBy(asc_nulls_last("hour_timestamp"))


def hourly_chart(hourly_trends: DataFrame) -> DataFrame:
    """Unpivot the hourly series to one row per hour and metric, ordered by metric and then by hour."""
    unpivoted_df = hourly_trends.unpivot(
        "hour_timestamp", ["total_listens", "unique_listeners"], "metric", "value"
    )
    return unpivoted_df.orderBy("metric", asc_nulls_last("hour_timestamp"))


def top_locations(location_stats: DataFrame, k: int = PAGE_ROWS) -> DataFrame:
    """Return the top ``k`` locations by play count, in descending order."""
    return location_stats.orderBy(desc("total_plays"), "location").limit(k)


def location_chart(location_stats: DataFrame, k: int = PAGE_ROWS) -> DataFrame:
    """Unpivot the top locations to one row per location and metric."""
    return top_locations(location_stats, k).unpivot(
        "location", ["total_plays", "unique_users"], "metric", "value"
    )


def recommended_users(snapshot: DataFrame) -> DataFrame:
    """Return the ids of users with recommendations, sorted lexicographically, for the personal page's selector."""
    return snapshot.select("user_id").distinct().orderBy("user_id")


def user_recommendations(snapshot: DataFrame, user_id: str) -> DataFrame:
    """Return a user's recommendations by rank, with scores to two decimals. The id is a literal, never parsed SQL."""
    return (
        fill_null_defaults(snapshot.filter(col("user_id") == lit(user_id)))
        .select(
            "rec_rank",
            "song",
            "artist",
            round_two_decimals(col("score")).alias("score"),
        )
        .orderBy("rec_rank")
    )
