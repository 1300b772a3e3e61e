"""Popularity reports: the daily song chart, top artists by location and the audience cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr

from spinlake.functions.clock import utc_date
from spinlake.functions.values import extract_city
from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import top_k_per_group
from spinlake.workspace import materialize


def build_daily_chart(listens: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` songs by timestamped listens, with their exact rank on the previous day.

    To avoid ranking a whole day, the previous rank is computed by counting the songs that sort at or above each
    charted song. Every task can compute a partial count over its own rows.
    """
    daily_plays = materialize(
        listens.groupBy(utc_date("time_ms").alias("chart_date"), "song", "artist").agg(
            count("*").alias("plays"), count_distinct("user_id").alias("listeners")
        )
    )
    chart = materialize(
        top_k_per_group(
            daily_plays,
            ["chart_date"],
            [desc("plays"), "song", "artist"],
            k,
            "chart_rank",
        )
    )

    join_keys = ["chart_date", "song", "artist"]
    previous_day = daily_plays.selectExpr(
        "date_add(chart_date, 1) AS chart_date",
        "song",
        "artist",
        "struct(-plays, song, artist) AS standing",
    )
    charted_songs = materialize(previous_day.join(chart, join_keys, "left_semi"))
    previous_ranks = (
        lookup_join(
            previous_day.selectExpr("chart_date", "standing AS rival"),
            charted_songs,
            "chart_date",
        )
        .filter("rival <= standing")
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    columns = [
        "chart_date",
        "chart_rank",
        "song",
        "artist",
        "plays",
        "listeners",
        "previous_rank",
    ]
    return chart.join(previous_ranks, join_keys, "left").select(*columns)


def get_top_artists_by_location(listens: DataFrame, k: int = 3) -> DataFrame:
    """Return each location's top ``k`` artists by plays. ``lift`` is local play share divided by overall share."""
    plays = listens.groupBy("location", "artist").agg(count("*").alias("plays"))
    location_totals = plays.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = plays.groupBy("artist").agg(F.sum("plays").alias("artist_plays"))
    overall_share = col("artist_plays") / plays.agg(F.sum("plays")).scalar()
    top_artists = top_k_per_group(
        plays, ["location"], [desc("plays"), "artist"], k, "artist_rank"
    )
    return lookup_join(
        lookup_join(top_artists, location_totals, "location"), artist_totals, "artist"
    ).select(
        "location",
        "artist_rank",
        "artist",
        "plays",
        (expr("plays / location_plays") / overall_share).alias("lift"),
    )


def audience_cube(listens: DataFrame) -> DataFrame:
    """Aggregate plays, exact listeners and minutes over a cube of city, level and gender. Null marks a subtotal."""
    # The cube expands each row into eight grouping sets, so pre-aggregate to one row per listener and cell.
    listener_totals = listens.groupBy(
        extract_city("location").alias("city"), "level", "gender", "user_id"
    ).agg(count("*").alias("plays"), F.sum("length").alias("seconds"))
    return listener_totals.cube("city", "level", "gender").agg(
        F.sum("plays").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        (F.sum("seconds") / 60).alias("minutes"),
    )
