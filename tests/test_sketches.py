"""Test the approximate reports against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit

from spinlake.analytics import queries, sketches
from spinlake.functions.clock import HOUR_MS, to_epoch_millis
from tests import plain
from tests.plain import group_by_key, collect_tuples
from tests.samples import millis_to_datetime


@pytest.fixture(params=["large", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_overview_estimates_are_within_three_percent(spark, data_dir):
    listens = plain.listens(data_dir)
    exact_counts = [
        len({row[column] or 0 for row in listens})
        for column in ("song", "artist", "user_id", "session_id")
    ]
    ((total, *estimates),) = collect_tuples(queries.overview_approx(spark, data_dir))
    assert total == len(listens) and estimates == pytest.approx(exact_counts, rel=0.03)


def test_overview_returns_zeros_for_empty_input(spark, empty):
    assert collect_tuples(queries.overview_approx(spark, empty)) == [(0, 0, 0, 0, 0)]


def test_weekly_reach_deduplicates_users_across_days(spark, data_dir):
    dated_listens = [
        (row, millis_to_datetime(row["time"]).date())
        for row in plain.listens(data_dir)
        if row["time"] is not None
    ]
    users_by_artist_week = group_by_key(
        ((row["artist"], day - timedelta(day.weekday())), row["user_id"])
        for row, day in dated_listens
    )
    rows = collect_tuples(queries.artist_reach_approx(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(users)) for key, users in users_by_artist_week.items()
    )
    assert [row[3] for row in rows] == pytest.approx(
        [len(set(users_by_artist_week[row[:2]])) for row in rows], rel=0.05
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    timestamps = [
        (to_epoch_millis(row["msg_time"]), plain.parse_millis(event.get("ts")))
        for row, event in plain.read_json_messages(data_dir)
    ]
    lags_by_hour = group_by_key(
        (millis_to_datetime(msg_ms - msg_ms % HOUR_MS), msg_ms - event_ms)
        for msg_ms, event_ms in timestamps
        if event_ms is not None
    )
    rows = collect_tuples(queries.ingest_lag_quantiles(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(lags_by_hour)
    for hour, message_count, *quantiles, max_lag in rows:
        lags = sorted(lags_by_hour[hour])
        assert (message_count, max_lag) == (len(lags), lags[-1]) and set(
            quantiles
        ) <= set(lags)
        for probability, lag in zip((0.5, 0.95, 0.99), quantiles):
            tolerance = 0.005 * message_count + 1
            assert (
                bisect_left(lags, lag) + 1 - tolerance
                <= probability * message_count
                <= bisect_right(lags, lag) + tolerance
            )


def assert_heavy_hitters(rows: list[tuple], play_counts: Counter) -> None:
    total = play_counts.total()
    assert len({row[:2] for row in rows}) == len(rows)
    assert {row[:2] for row in rows} >= {
        song for song, count in play_counts.items() if count >= 0.002 * total
    }
    for song, artist, estimate, reported_total in rows:
        assert (
            reported_total == total
            and abs(estimate - play_counts[song, artist])
            <= 0.001 * total
            <= play_counts[song, artist]
        )


def test_heavy_songs_approx_finds_all_heavy_hitters(spark, data_dir):
    play_counts = Counter(
        (row["song"], row["artist"]) for row in plain.listens(data_dir)
    )
    assert_heavy_hitters(
        collect_tuples(queries.heavy_songs_approx(spark, data_dir)), play_counts
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_song_at_frequency_threshold_is_retained_after_long_tail(spark, partitions):
    song_expr = "CASE WHEN id < 800 THEN 'hit' WHEN id >= 399601 THEN 'near miss' ELSE string(id) END"
    listens_df = spark.range(0, 400_000, 1, partitions).select(
        expr(song_expr).alias("song"), lit("a").alias("artist")
    )
    assert_heavy_hitters(
        collect_tuples(sketches.find_frequent_songs(listens_df)),
        Counter(collect_tuples(listens_df)),
    )
