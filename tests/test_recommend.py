"""Test the ALS recommender: output structure, recommendation quality, training and snapshot publishing."""

import logging
import math
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS
from pyspark.sql.functions import lit, raise_error

from spinlake import workspace
from spinlake.functions.clock import to_epoch_millis
from spinlake.recommend import queries
from spinlake.recommend.model import AlsSettings, AlsFitCache, factorize
from spinlake.recommend.snapshot import (
    WINDOW_TITLES,
    republish_with_artists,
    get_snapshot_table,
    train_and_publish,
)
from spinlake.sources.dataset import LAST_WEEK_START, Dataset
from spinlake.warehouse import marts, staging
from tests import plain
from tests.plain import to_multiset, group_by_key, collect_tuples

CUTOFF_MS = to_epoch_millis(LAST_WEEK_START)
PLAY_COUNTS = "user_id string, song string, artist string, play_count long"
FAST_ALS_SETTINGS = AlsSettings(rank=2, iterations=3)


def get_most_popular_titles(titles_by_user: dict[str, set[str]]) -> set[str]:
    listener_counts = Counter(
        song for songs in titles_by_user.values() for song in songs
    )
    return set(
        sorted(listener_counts, key=lambda song: (-listener_counts[song], song))[:10]
    )


def test_recommends_ten_titles_per_active_user_with_one_row_per_artist(spark, data_dir):
    listens = plain.filter_active_user_listens(plain.listens(data_dir))
    titles_by_user = plain.group_titles_by_user(listens)
    artists_by_song = group_by_key({(row["song"], row["artist"]) for row in listens})
    recs_by_user = group_by_key(
        (user, rest)
        for user, *rest in sorted(
            collect_tuples(queries.als_recommendations(spark, data_dir))
        )
    )
    assert recs_by_user.keys() == titles_by_user.keys()
    hit_count = 0
    for user, rows in recs_by_user.items():
        scores = {song: score for _, song, _, score in rows}
        assert len(scores) == 10 and all(map(math.isfinite, scores.values()))
        expected_order = sorted(
            (-score, song, artist)
            for song, score in scores.items()
            for artist in artists_by_song[song]
        )
        assert rows == [
            [rank, song, artist, -score]
            for rank, (score, song, artist) in enumerate(expected_order, 1)
        ]
        hit_count += len(scores.keys() & titles_by_user[user])
    popular_titles = get_most_popular_titles(titles_by_user)
    assert hit_count > sum(
        len(songs & popular_titles) for songs in titles_by_user.values()
    )


def test_training_on_small_dataset_warns_and_separates_user_segments(
    spark, tmp_path, caplog
):
    rows = [
        (f"{taste}{user}", f"{taste}{song}", "band", 3)
        for taste in "xy"
        for user in range(6)
        for song in range(4)
    ]
    rows += [
        ("x0", "x0", "cover band", 1),
        ("idle", "x0", "band", 1),
        ("idle", "y0", "band", 1),
    ]
    snapshot = get_snapshot_table(spark, str(tmp_path))
    assert (
        train_and_publish(
            spark.createDataFrame(rows, PLAY_COUNTS),
            snapshot,
            FAST_ALS_SETTINGS,
            4,
            all_artists=False,
        )
        == 49
    )
    assert "Only 49 training rows" in caplog.text
    assert to_multiset(snapshot.read().select("user_id", "song", "artist")) == Counter(
        row[:3] for row in rows[:48]
    )


def test_training_materializes_five_tables_and_is_independent_of_parallelism(
    spark, typical, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "new_folder", Mock(wraps=workspace.new_folder))
    results = []
    for parallelism in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        snapshot = get_snapshot_table(session, str(tmp_path / "snapshot"))
        train_and_publish(
            marts.user_play_counts(staging.listens(Dataset(session, typical).events())),
            snapshot,
            FAST_ALS_SETTINGS,
        )
        results.append(
            to_multiset(
                session.read.parquet(snapshot.path, recursiveFileLookup=True).drop(
                    "score"
                )
            )
        )
    assert results[0] == results[1] and workspace.new_folder.call_count == 2 * 5


def test_training_failure_preserves_previous_snapshot(spark, tmp_path, awkward):
    snapshot = get_snapshot_table(spark, str(tmp_path))
    previous_df = Dataset(spark, awkward).recommendations()
    snapshot.replace(previous_df)
    play_counts_df = spark.createDataFrame([("1", "s", "a", 3)], PLAY_COUNTS)
    with pytest.raises(PySparkException):
        train_and_publish(
            play_counts_df.withColumn(
                "song", raise_error(lit("unreadable")).cast("string")
            ),
            snapshot,
        )
    assert to_multiset(snapshot.read()) == to_multiset(previous_df)


def test_long_and_short_recommendation_lists_are_ranked_consistently(spark, tmp_path):
    scored_rows = [
        ("7", f"song {n}", float(n % 5)) for n in range(WINDOW_TITLES + 1)
    ] + [("8", "song 0", 1.0)]
    play_counts_df = spark.createDataFrame(
        [("1", "song 0", f"band {n}", 1) for n in range(2500)], PLAY_COUNTS
    )
    artists_by_song = group_by_key(
        collect_tuples(play_counts_df.select("song", "artist"))
    )
    joined_rows = [
        (user, -score, song, artist)
        for user, song, score in scored_rows
        for artist in artists_by_song.get(song, [None])
    ]
    recs_by_user = group_by_key(
        (user, (song, artist, -score))
        for user, score, song, artist in sorted(joined_rows)
    )
    published_df = republish_with_artists(
        spark.createDataFrame(scored_rows, "user_id string, song string, score float"),
        play_counts_df,
        get_snapshot_table(spark, str(tmp_path)),
    )
    assert to_multiset(published_df) == Counter(
        (user, rank, *row)
        for user in recs_by_user
        for rank, row in enumerate(recs_by_user[user], 1)
    )


def test_high_rank_fits_with_cached_blocks_match_mllib(spark):
    rng = np.random.default_rng(3)
    rows = [
        (user, item, 1.0 + item % 3)
        for user in range(70)
        for item in rng.permutation(90)[: user + 1].tolist()
    ]
    ratings_df = workspace.materialize(
        workspace.create_small_df(spark, rows, "user int, item int, rating float")
    )
    with AlsFitCache() as cache:
        for reg_param, alpha in [(0.1, 1.0), (1.0, 10.0)]:
            factors = factorize(
                ratings_df,
                AlsSettings(40, 2, reg_param, alpha, blocks=2, seed=1),
                cache,
            )
            als = ALS(
                implicitPrefs=True,
                rank=40,
                maxIter=2,
                regParam=reg_param,
                alpha=alpha,
                seed=1,
            )
            mllib_model = als.setNumBlocks(2).fit(ratings_df)
            for factor_dfs in zip(
                factors, (mllib_model.userFactors, mllib_model.itemFactors)
            ):
                actual, expected = (
                    [[key, *features] for key, features in sorted(df.collect())]
                    for df in factor_dfs
                )
                np.testing.assert_allclose(actual, expected, atol=1e-4)
