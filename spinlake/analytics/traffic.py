"""Service health reports: client errors, hourly anomalies and peak concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lit,
    map_from_entries,
    replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    timestamp_millis,
    try_element_at,
    when,
)

from spinlake.functions.clock import DAY_MS, HOUR_MS, floor_to_multiple, utc_date
from spinlake.functions.values import play_duration_millis, fill_null_defaults
from spinlake.warehouse import staging

MIN_ERROR_STATUS = 400
BASELINE_DAYS = 7


def aggregate_client_errors(events: DataFrame) -> DataFrame:
    """Count requests, errors and affected users per day and client version (the first token of the user agent)."""
    version = replace(substring_index("user_agent", " ", 1), lit('"'))
    is_error = col("status") >= MIN_ERROR_STATUS
    return (
        staging.filter_timed_events(fill_null_defaults(events))
        .groupBy(
            utc_date("time_ms").alias("event_date"), version.alias("client_version")
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_error).alias("errors"),
            (count_if(is_error) / count("*")).alias("error_rate"),
            count_distinct(when(is_error & staging.has_user(), col("user_id"))).alias(
                "users_affected"
            ),
        )
    )


def hourly_anomalies(listens: DataFrame) -> DataFrame:
    """Classify each hour's listen count against the median for the same hour over the previous seven days.

    Covers every day with timestamped listens. Missing hours are zero-filled, so a complete outage shows as a drop.
    """
    hourly_counts = listens.groupBy(
        floor_to_multiple("time_ms", HOUR_MS).alias("hour_ms")
    ).count()
    counts_by_day = hourly_counts.groupBy(
        floor_to_multiple("hour_ms", DAY_MS).alias("day_ms")
    ).agg(map_from_entries(collect_list(struct("hour_ms", "count"))).alias("counts"))
    filled_hours = counts_by_day.withColumn(
        "hour_ms", expr(f"explode(sequence(day_ms, day_ms + {DAY_MS - 1}, {HOUR_MS}))")
    ).select(
        "hour_ms",
        coalesce(try_element_at("counts", "hour_ms"), lit(0)).alias("total_listens"),
    )

    same_hour_window = Window.partitionBy(col("hour_ms") % DAY_MS).orderBy("hour_ms")
    history = collect_list("total_listens").over(
        same_hour_window.rangeBetween(-BASELINE_DAYS * DAY_MS, -1)
    )
    # Missing days count as zeros, which would sort last in descending order, so an out-of-range index means 0.
    median = coalesce(get(sort_array(history, asc=False), BASELINE_DAYS // 2), lit(0))
    classification_sql = """
        CASE WHEN baseline = 0 THEN 'no_baseline' WHEN total_listens > 2 * baseline THEN 'surge'
             WHEN 2 * total_listens < baseline THEN 'drop' ELSE 'normal' END
    """
    return filled_hours.select(
        timestamp_millis("hour_ms").alias("hour_timestamp"),
        "total_listens",
        median.alias("baseline"),
    ).withColumn("finding", expr(classification_sql))


def compute_peak_concurrency(listens: DataFrame) -> DataFrame:
    """Return each hour's peak number of concurrent timestamped listens and when that peak was first reached.

    Plays are split at hour boundaries, so the sweep line runs independently per hour. Start and end deltas are first
    summed per millisecond, which caps each hour's window partition at 3.6 million rows regardless of traffic.
    """
    play_segments = (
        listens.select(
            "time_ms",
            (col("time_ms") + play_duration_millis(col("length"))).alias("end_ms"),
        )
        .filter("end_ms IS NOT NULL")
        .withColumn(
            "hour_ms",
            explode(
                sequence(
                    floor_to_multiple("time_ms", HOUR_MS),
                    col("end_ms") - 1,
                    lit(HOUR_MS),
                )
            ),
        )
    )
    deltas = (
        play_segments.selectExpr(
            "hour_ms",
            "stack(2, greatest(time_ms, hour_ms), 1, end_ms, -1) AS (at_ms, change)",
        )
        .filter(col("at_ms") < col("hour_ms") + HOUR_MS)
        .groupBy("hour_ms", "at_ms")
        .agg(F.sum("change").alias("change"))
    )
    return (
        deltas.withColumn(
            "playing",
            F.sum("change").over(Window.partitionBy("hour_ms").orderBy("at_ms")),
        )
        .groupBy("hour_ms")
        .agg(
            F.max("playing").alias("peak_plays"),
            expr("max_by(at_ms, struct(playing, -at_ms)) AS peak_ms"),
        )
        .selectExpr(
            "timestamp_millis(hour_ms) AS hour_timestamp",
            "peak_plays",
            "timestamp_millis(peak_ms) AS peak_at",
        )
    )
