"""Forecast hourly listens for the week after a cutoff from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    percentile,
    pmod,
    weekday,
    when,
)

from spinlake.functions.clock import (
    DAY_MS,
    HOUR_MS,
    WEEK_MS,
    floor_to_multiple,
    to_epoch_millis,
    utc_date,
)
from spinlake.functions.values import share

HALF_LIFE_WEEKS = 4


def forecast_hourly_listens(
    listens: DataFrame, cutoff: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return forecast and actual counts of timestamped listens for each of the 168 hours from ``cutoff``.

    The forecast is the weekday's typical volume times the hour's typical share of a day. Both are estimated from all
    prior days with exponential decay of half-life ``half_life_weeks``, so outlier dates from bad clocks get no weight.
    The volume is a weighted median, which is robust to a single outage or spike. Shares are pooled across working days
    and across weekends, because a single weekday has too few samples. Days with no listens are treated as missing.
    """
    cutoff_ms = to_epoch_millis(cutoff)
    if cutoff_ms % HOUR_MS:
        raise ValueError("The cutoff must be on the hour.")
    by_hour = listens.filter(col("time_ms") < cutoff_ms + WEEK_MS).groupBy(
        floor_to_multiple("time_ms", HOUR_MS).alias("id")
    )
    hourly_counts = (
        listens.sparkSession.range(cutoff_ms, cutoff_ms + WEEK_MS, HOUR_MS, 1)
        .join(by_hour.count(), "id", "full")
        .fillna(0)
        .withColumns(
            {"date": utc_date("id"), "hour": pmod(col("id") / HOUR_MS, lit(24))}
        )
        .withColumn(
            "weight",
            F.pow(
                0.5,
                F.abs(cutoff_ms - floor_to_multiple("id", DAY_MS))
                / (half_life_weeks * WEEK_MS),
            ),
        )
        .withColumn("past", when(col("id") < cutoff_ms, col("count")).otherwise(0))
        .withColumn(
            "volume", nullif(F.sum("past").over(Window.partitionBy("date")), lit(0))
        )
    )
    frequency_weight = (col("weight") * 1e9).cast("long")
    median_volume = percentile("volume", 0.5, frequency_weight).over(
        Window.partitionBy(weekday("date"))
    )
    # Sum as decimals so the result does not depend on row order.
    weighted_sum = F.sum(col("past") * frequency_weight.cast("decimal"))
    is_weekend = weekday("date") >= 5
    hour_window = Window.partitionBy(is_weekend, "hour")
    day_type_window = Window.partitionBy(is_weekend)
    hourly_share = share(
        weighted_sum.over(hour_window).cast("double"),
        weighted_sum.over(day_type_window),
    )
    return (
        hourly_counts.withColumn(
            "forecast_listens", coalesce(median_volume, lit(0.0)) * hourly_share
        )
        .filter(col("id") >= cutoff_ms)
        .selectExpr(
            "timestamp_millis(id) AS hour_timestamp",
            "forecast_listens",
            "count AS actual_listens",
        )
    )
