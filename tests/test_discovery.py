"""Test discovery jobs that cannot be expressed in SQL against brute-force results or held-out listens."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from spinlake.discovery import queries, songs
from spinlake.functions.clock import to_epoch_millis, parse_millis
from spinlake.operators.cooccurrence import HEAVY_ITEMS
from spinlake.sources.dataset import LAST_WEEK_START, Dataset
from tests import plain
from tests.plain import group_by_key, collect_tuples
from tests.samples import play, write_folder


def test_similar_songs_are_exact_with_heavy_users(spark, tmp_path):
    rng = random.Random(3)
    titles = range(HEAVY_ITEMS + 150)
    histories = [titles] * 5 + [rng.sample(titles, HEAVY_ITEMS) for _ in range(2)]
    histories += [rng.sample(range(60), 6) + rng.sample(titles, 3) for _ in range(80)]
    interactions = np.array([np.isin(titles, history) for history in histories], float)
    cooccurrence = interactions.T @ interactions
    similarity = np.where(
        np.eye(len(titles)), -1, cooccurrence**2 / cooccurrence.diagonal()
    )
    expected = [
        (f"{title:04}", rank, f"{neighbour:04}", cooccurrence[title, neighbour])
        for title in titles
        for rank, neighbour in enumerate(
            np.argsort(-similarity[title], stable=True)[:10], start=1
        )
    ]
    events = [
        play(str(user), song=f"{title:04}")
        for user, history in enumerate(histories)
        for title in history
    ]
    result_df = queries.similar_songs(spark, write_folder(tmp_path, lake_events=events))
    assert sorted(collect_tuples(result_df.drop("cosine"))) == expected


def test_pagerank_matches_twenty_power_iterations(spark, data_dir):
    sequences = plain.sequences(plain.listens(data_dir), "song")
    edges = Counter(
        (src, dst)
        for titles in sequences
        for src, dst in pairwise(titles)
        if src != dst
    )
    out_degree = Counter(src for src, _ in edges.elements())
    titles = {title for sequence in sequences for title in sequence}
    scores = dict.fromkeys(titles, 1 / len(titles))
    for _ in range(20):
        dangling_mass = sum(
            score for title, score in scores.items() if not out_degree[title]
        )
        previous_scores, scores = scores, dict.fromkeys(
            titles, (0.15 + 0.85 * dangling_mass) / len(titles)
        )
        for (src, dst), weight in edges.items():
            scores[dst] += 0.85 * previous_scores[src] * weight / out_degree[src]
    actual = collect_tuples(queries.song_pagerank(spark, data_dir))
    assert len(actual) == len(titles) and dict(actual) == pytest.approx(
        scores, rel=1e-9
    )


def test_artist_radio_matches_eight_power_iterations(spark, data_dir):
    pairs = [
        (row["artist"], row["user_id"])
        for row in plain.listens(data_dir)
        if row["artist"]
    ]
    artist_index, user_index = (
        {label: n for n, label in enumerate(sorted(set(labels)))}
        for labels in zip(*pairs)
    )
    play_counts = np.zeros((len(artist_index), len(user_index)))
    for artist, user in pairs:
        play_counts[artist_index[artist], user_index[user]] += 1
    seeds = np.argsort(-play_counts.sum(axis=1), stable=True)[:10]
    scores = restart_vectors = np.eye(len(artist_index))[seeds]
    for _ in range(8):
        scores = (
            0.7
            * (scores / play_counts.sum(axis=1) @ play_counts / play_counts.sum(axis=0))
            @ play_counts.T
            + 0.3 * restart_vectors
        )
    artists = list(artist_index)
    expected = {
        (artists[seeds[seed_idx]], artists[n]): scores[seed_idx, n]
        for seed_idx, n in np.argwhere(scores >= 0.0005)
    }
    actual = {
        row[:2]: row[2] for row in collect_tuples(queries.artist_radio(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("typical", 0.45), ("awkward", 0.0)]
)
def test_artist_communities_meet_minimum_modularity(
    spark, request, tables, least_modularity
):
    data_dir = request.getfixturevalue(tables)
    sequences = plain.sequences(plain.listens(data_dir), "artist")
    edges = Counter(
        (src, dst)
        for artists in sequences
        for src, dst in pairwise(artists)
        if src and dst and src != dst
    )
    rows = collect_tuples(queries.artist_communities(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        Counter(node for edge in edges.elements() for node in edge).items()
    )
    assert all(
        community == min(members)
        for community, members in group_by_key((row[2], row[0]) for row in rows).items()
    )
    assert (
        plain.modularity(edges, {artist: community for artist, _, community in rows})
        >= least_modularity
    )


def test_similar_users_have_no_false_positives_and_high_recall(spark, data_dir):
    titles_by_user = plain.group_titles_by_user(
        [row for row in plain.listens(data_dir) if row["song"]]
    )
    eligible_users = sorted(
        (user, titles) for user, titles in titles_by_user.items() if len(titles) >= 10
    )
    jaccard_pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_users, 2)
    ]
    expected = {pair for pair in jaccard_pairs if pair[2] >= 0.5}
    actual = collect_tuples(queries.similar_users_approx(spark, data_dir))
    assert actual and len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(len(expected) / 10)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_taste_neighbours_have_exact_cosine_similarity_and_high_recall(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    user_vectors = {
        user: x / np.linalg.norm(x)
        for user, x in plain.load_factors(data_dir, "user").items()
        if x.any()
    }
    user_matrix = np.array(list(user_vectors.values()))
    neighbours_by_user = group_by_key(
        (user, rest)
        for user, *rest in sorted(
            collect_tuples(queries.taste_neighbours_approx(spark, data_dir))
        )
    )
    assert neighbours_by_user.keys() == user_vectors.keys()
    top_k_hits = 0
    for user, rows in neighbours_by_user.items():
        ranks, neighbours, cosines = zip(*rows)
        assert ranks == tuple(range(1, 11)) and len(set(neighbours) - {user}) == 10
        assert rows == sorted(rows, key=lambda row: (-row[2], row[1]))
        assert cosines == pytest.approx(
            [user_vectors[user] @ user_vectors[neighbour] for neighbour in neighbours],
            abs=1e-12,
        )
        top_k_hits += np.sum(
            cosines >= np.sort(user_matrix @ user_vectors[user])[-11] - 1e-6
        )
    assert top_k_hits >= 0.95 * 10 * len(user_vectors)


def test_song_embeddings_cover_all_session_titles_and_have_unit_norm(spark, awkward):
    titles = {
        title
        for sequence in plain.sequences(plain.listens(awkward), "song")
        for title in sequence
        if title
    }
    rows = collect_tuples(queries.song_embeddings(spark, awkward))
    assert sorted(row[0] for row in rows) == sorted(titles)
    assert np.linalg.norm([row[2] for row in rows], axis=1) == pytest.approx(
        1, abs=1e-5
    )


def test_embeddings_rank_held_out_next_songs_above_negative_samples(spark, typical):
    cutoff_ms = to_epoch_millis(LAST_WEEK_START)
    embeddings_df = songs.train_embeddings(
        Dataset(spark, typical).events().filter(parse_millis("ts") < cutoff_ms)
    )
    vectors = {
        song: np.array(embedding)
        for song, _, embedding in collect_tuples(embeddings_df)
    }
    held_out_sequences = plain.sequences(
        [row for row in plain.listens(typical) if (row["time"] or 0) >= cutoff_ms],
        "song",
    )
    transitions = [
        (src, dst)
        for titles in held_out_sequences
        for src, dst in pairwise(titles)
        if src != dst and src in vectors and dst in vectors
    ]
    negatives = random.Random(0).sample(
        [dst for _, dst in transitions], len(transitions)
    )
    correctly_ranked = [
        vectors[src] @ vectors[dst] > vectors[src] @ vectors[negative]
        for (src, dst), negative in zip(transitions, negatives)
    ]
    assert len(correctly_ranked) > 1000 and np.mean(correctly_ranked) > 0.7


def test_song_radio_stays_within_synthetic_genre_even_for_titles_played_once(
    spark, tmp_path
):
    rng = random.Random(2)
    events = [
        play(
            str(session),
            position,
            session_id=session,
            artist=f"{genre}{rng.randrange(3)}",
            song=f"{genre}{title}",
        )
        for session, genre in enumerate("xy" * 40)
        for position, title in enumerate(
            [*rng.sample(range(15), 6), f" rare {session}"]
        )
    ]
    edge_case_rows = [
        {},
        play(song=None),
        play(song=""),
        play(session_id=None, song="no session"),
        *events[:5],
    ]
    rows = collect_tuples(
        queries.song_radio(
            spark, write_folder(tmp_path, lake_events=events + edge_case_rows)
        )
    )
    titles = sorted({event["song"] for event in events})
    assert sorted(row[:2] for row in rows) == [
        (title, rank) for title in titles for rank in range(1, 11)
    ]
    assert all(
        song != neighbour and song[0] == neighbour[0] for song, _, neighbour, _ in rows
    )
