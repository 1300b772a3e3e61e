"""Approximate reports that shuffle small mergeable sketches instead of distinct values."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_millis,
    xxhash64,
)

from spinlake.functions.clock import hour_start, truncate_to_week, utc_date
from spinlake.functions.messages import decode_events
from spinlake.warehouse import staging
from spinlake.warehouse.dashboard import OVERVIEW_TOTALS

# Log2 of the HyperLogLog bucket counts. Standard errors are 0.4% (32 kB at most) and 0.8% (8 kB at most).
OVERVIEW_PRECISION = 16
REACH_PRECISION = 14

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Global sketches are first merged into this many groups, so no single task merges a sketch from every input split.
_MERGE_GROUPS = 256


def _distinct_sketch(column: str, precision: int) -> Column:
    # Hash first, because the sketch would otherwise ignore empty strings.
    return hll_sketch_agg(xxhash64(column), precision)


def overview(listens: DataFrame) -> DataFrame:
    """Return the overview totals with an exact listen count and approximate distinct counts."""
    partial_sketches = listens.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("listens"),
        *[
            _distinct_sketch(column, OVERVIEW_PRECISION).alias(metric)
            for metric, column in OVERVIEW_TOTALS.items()
        ],
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(metric)).alias(metric)
        for metric in OVERVIEW_TOTALS
    ]
    return partial_sketches.agg(
        F.sum("listens").alias("total_listens"), *estimates
    ).fillna(0)


def build_daily_reach_sketches(listens: DataFrame) -> DataFrame:
    """Aggregate timestamped listens into a play count and an HLL ``sketch`` of listeners per artist and day."""
    return listens.groupBy("artist", utc_date("time_ms").alias("listen_date")).agg(
        count("*").alias("plays"),
        _distinct_sketch("user_id", REACH_PRECISION).alias("sketch"),
    )


def estimate_reach_by_period(
    daily_sketches: DataFrame, *period_cols: Column
) -> DataFrame:
    """Roll up the output of ``build_daily_reach_sketches`` into plays and estimated listeners per artist and period.

    ``period_cols`` can be any expressions over ``listen_date``.
    """
    return daily_sketches.groupBy("artist", *period_cols).agg(
        F.sum("plays").alias("plays"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("listeners"),
    )


def estimate_weekly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Apply ``estimate_reach_by_period`` to weeks that start on Monday."""
    return estimate_reach_by_period(
        daily_sketches, truncate_to_week("listen_date").alias("week_start")
    )


def estimate_ingest_lag(messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate quantiles of the lag between event time and message time, grouped by the hour the message was sent.

    A quantile's rank error is at most ``1 / accuracy`` of the hour's message count.
    """
    lags = staging.filter_timed_events(
        decode_events(messages, ["ts"], keep=["msg_time"])
    ).select(
        hour_start(unix_millis("msg_time")).alias("hour_timestamp"),
        (unix_millis("msg_time") - col("time_ms")).alias("lag"),
    )
    quantiles = percentile_approx("lag", list(LAG_QUANTILES.values()), accuracy)
    return lags.groupBy("hour_timestamp").agg(
        count("*").alias("messages"),
        *[quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)],
        F.max("lag").alias("max_lag_ms"),
    )


def find_frequent_songs(listens: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return estimated plays for every song with at least ``min_share`` of all listens, and none below half of that.

    A frequent-items sketch that tracks t items has an error below 3/t of all listens, regardless of row order. It is
    sized for an error below ``min_share / 4``, and the reporting threshold is ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(12 / min_share)
    # Length-prefix the title so the key can be split back into song and artist, whatever characters they contain.
    song_keys = listens.selectExpr("concat(length(song), ':', song, artist) AS item")
    partial_sketches = song_keys.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        count("*").alias("listens"),
    )
    # Group by a constant so that empty input yields no rows instead of an attempt to combine zero sketches.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("listens").alias("total_listens"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
            "total_listens",
        )
        .filter(col("count") >= 0.75 * min_share * col("total_listens"))
        .selectExpr(
            "*",
            "int(substring_index(item, ':', 1)) AS cut",
            "substr(item, instr(item, ':') + 1) AS text",
        )
        .selectExpr(
            "left(text, cut) AS song",
            "substr(text, cut + 1) AS artist",
            "count AS plays",
            "total_listens",
        )
    )
