"""Test each query on a small synthetic dataset against manually calculated expected results."""

import hashlib
import math
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
import pytest

from spinlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_millis
from spinlake.registry import discover_queries
from spinlake.schemas import EVENTS
from spinlake.sources.dataset import LAST_WEEK_START
from spinlake.workspace import run_concurrently
from tests.compare import diff_tables
from tests.samples import millis_to_datetime, play, write_folder

# Start of the backtest holdout week (a Monday at midnight).
START_MS = to_epoch_millis(LAST_WEEK_START)


def make_event(user: str | None = "1", after: int = 0, **fields: object) -> dict:
    return play(user, START_MS + after, **fields)


def at(after: int):
    return millis_to_datetime(START_MS + after)


def day(offset_days: int) -> date:
    return LAST_WEEK_START.date() + timedelta(offset_days)


def make_recommendations(
    user: str, *songs: str, artist: str | None = "Artist"
) -> list[dict]:
    base_row = {"user_id": user, "artist": artist, "score": 1}
    return [
        base_row | {"rec_rank": 2 * n + 1, "song": song} for n, song in enumerate(songs)
    ]


def make_bucket_object(key: str, size: int = 1, after: int = 0) -> dict:
    return {"object_key": key, "size_bytes": size, "last_modified": at(after)}


def vector(index: int, song: str, *features: float) -> dict:
    return {
        "song_idx": index,
        "song": song,
        "features": [*features, *[0.0] * (10 - len(features))],
    }


EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(
    name: str, events: list[dict], expected: list[tuple], **tables: list[dict]
) -> None:
    EXAMPLES[name] = {"lake_events": events, **tables}, expected


example(
    "stg_events",
    [
        make_event(ts="2025-03-31T02:00:01.9+02:00", registration="17433792"),
        make_event(""),
        make_event(page="Home"),
    ],
    [
        (
            at(1000),
            None,
            "1",
            1,
            "NextSong",
            "",
            "",
            "Artist",
            "Song",
            60,
            "",
            "",
            "",
            "",
            "",
        )
    ],
)
example(
    "top_artists_long",
    [make_event(artist=None, length=7.5), make_event(artist="", length=None)],
    [
        ("", "play_count", 2),
        ("", "unique_listeners", 1),
        ("", "total_minutes_played", 0.12),
    ],
)
example(
    "top_locations_long",
    [make_event(location=location) for location in "abcdefghijkk"],
    [(location, "total_plays", 1 + (location == "k")) for location in "abcdefghik"]
    + [(location, "unique_users", 1) for location in "abcdefghik"],
)
example(
    "check_tables",
    [
        make_event(song=None),
        make_event(song=""),
        make_event(),
        make_event("2"),
        make_event("2", song="b"),
        {},
    ],
    [
        ("events_visible", 6, "passed"),
        ("training_size", 2, "warned"),
        ("recommendations_written", 0, "failed"),
    ],
    bucket_objects=[
        make_bucket_object("recommendations/a.PARQUET"),
        make_bucket_object("data/a.parquet"),
    ],
)
example(
    "check_mart_samples",
    [
        make_event("2", artist="b"),
        make_event("10", HOUR_MS + 5, artist="a"),
        make_event("2", ts="?", artist="b"),
    ],
    [
        ("artists", 1, "b", None, None, 2),
        ("artists", 2, "a", None, None, 1),
        ("locations", 1, "", None, None, 3),
        ("user_plays", 1, "2", "Song", None, 2),
        ("user_plays", 2, "10", "Song", None, 1),
        ("hours", 1, None, None, at(HOUR_MS), 1),
        ("hours", 2, None, None, at(0), 1),
    ],
)
example(
    "lake_profile",
    [
        {"song": "🎵é", "length": 0.0},
        {"song": "", "length": -0.0},
        {"length": math.nan},
    ],
    [
        ("song", 1, 1, 2, 2),
        ("length", 0, 2, 2, None),
        *[(name, 3, 0, 0, None) for name in EVENTS.names[:-2]],
    ],
)
example(
    "event_id_audit",
    [play("1", 23), play("12", 3), play("4", 5), play("4", 5), play("6", 7)],
    [
        (hashlib.md5(b"1231").hexdigest().upper(), 2, 2, "collision"),
        (hashlib.md5(b"451").hexdigest().upper(), 2, 1, "replay"),
    ],
)
example(
    "spelling_variants",
    [
        make_event(artist=name)
        for name in (
            "Zoé B",
            "Zoé B",
            " ZOE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}b",
            "Zoe B",
        )
    ],
    [("artist", " ZOE\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}b", 1, "Zoé B", 2)],
)
example(
    "lake_file_health",
    [],
    [(day(0), 1, 0, 1, 1, None), (day(1), 2, 2**21 - 1, 1, 0, 86_401)],
    bucket_objects=[
        make_bucket_object("data/a.parquet", 0),
        make_bucket_object("data/deeper/b.parquet", 5, DAY_MS),
        make_bucket_object("data/c.parquet", 2**20, DAY_MS + 1000),
        make_bucket_object("data/d.parquet", 2**20 - 1, DAY_MS + 1000),
    ],
)
example(
    "recs_cold_start",
    [
        make_event(user, song=song)
        for user, song in ["1a", "1a", "1a", "1b", "2b", ("3", None)]
    ],
    [
        ("2", 1, "a", "Artist", 1),
        ("3", 1, "b", "Artist", 2),
        ("3", 2, "a", "Artist", 1),
    ],
    rec_snapshot=make_recommendations("1", "z"),
)
example(
    "recs_turnover",
    [],
    [
        ("1", "both", 2, 2, 2, 1, 0.5, True),
        ("2", "dropped", 0, 0, 1, 0, 1, True),
        ("3", "new", 0, 1, 0, 0, 1, True),
    ],
    rec_snapshot_prev=make_recommendations("1", *"aabcd")
    + make_recommendations("2", "a"),
    rec_snapshot=make_recommendations("1", *"ebaf") + make_recommendations("3", "a"),
)
example(
    "artist_rules",
    [
        make_event(session_id=n, artist=name)
        for n, artists in enumerate(["ab", "ab", "abb", "a", "c", [""]])
        for name in artists
    ],
    [("a", None, "b", 3, 0.75, 1.25), ("b", None, "a", 3, 1, 1.25)],
)
example(
    "linked_accounts",
    [
        make_event(user, session_id=n)
        for user, n in [
            ("2", 1),
            ("3", 1),
            ("3", 2),
            ("10", 2),
            ("4", None),
            ("2", None),
        ]
    ],
    [("2", "10", 3), ("3", "10", 3), ("10", "10", 3), ("4", "4", 1)],
)
example(
    "next_song_candidates",
    [make_event(after=n, song=song) for n, song in enumerate([*"aacabab", None, "c"])]
    * 2,
    [
        ("a", 1, "b", 2, 2 / 3),
        ("a", 2, "c", 1, 1 / 3),
        ("b", 1, "a", 1, 1),
        ("c", 1, "a", 1, 1),
    ],
)
example(
    "similar_songs",
    [
        make_event(user, song=song)
        for song, users in {"a": "1234", "b": "1233", "c": "12"}.items()
        for user in users
    ],
    [("a", 1, "b", 3, 3 / math.sqrt(12)), ("b", 1, "a", 3, 3 / math.sqrt(12))],
)
example(
    "user_profiles",
    [
        make_event(last_name="Old", gender="F"),
        make_event(after=5, last_name="A", gender=""),
        make_event(after=5, last_name="B"),
    ],
    [("1", None, "B", "F", None, None, at(0), at(5), 3)],
)
example(
    "user_level_history",
    [
        make_event(after=n, level=level)
        for n, level in [
            (0, "free"),
            (1, "free"),
            (1, "paid"),
            (2, "Free"),
            (3, "free"),
        ]
    ],
    [
        ("1", 1, "free", at(0), at(1), 1),
        ("1", 2, "paid", at(1), at(3), 2),
        ("1", 3, "free", at(3), None, 1),
    ],
)
example(
    "rolling_active_users",
    [
        make_event(user, n * DAY_MS)
        for user, n in [("1", 0), ("2", 6), ("2", 7), ("3", 28)]
    ],
    [
        (day(0), 1, 1, 1, 1),
        (day(6), 1, 2, 2, 1),
        (day(7), 1, 1, 2, 0),
        (day(28), 1, 1, 2, 1),
    ],
)
example(
    "retention_cohorts",
    [
        make_event("1"),
        make_event("2", 7 * DAY_MS - 1),
        make_event("2", 14 * DAY_MS),
        make_event("3", -1),
    ],
    [(day(0), 0, 2, 2, 1), (day(0), 2, 1, 2, 0.5), (day(-7), 0, 1, 1, 1)],
)
example(
    "upgrade_funnel",
    [make_event(user, level="free") for user in "123"]
    + [
        make_event("1", 1, page="Upgrade"),
        make_event("2", 1, page="Upgrade"),
        make_event("3", 0, page="Upgrade"),
    ]
    + [make_event(user, 2, page="Submit Upgrade") for user in "13"]
    + [make_event(user, 3, level="paid") for user in "123"],
    [(day(0), 3, 2, 1, 1)],
)
example(
    "user_recap",
    [make_event("1", n * DAY_MS, artist=name) for n, name in zip([0, 1, 1, 3], "baab")]
    + [make_event("2", artist=name) for name in "aaacccc"],
    [("1", 4, "a", 2, 2, 3, 2), ("2", 7, "c", 4, 1, 1, 1)],
)
example(
    "shared_account_audit",
    [
        make_event(),
        make_event(session_id=2),
        make_event(after=10 * MINUTE_MS, session_id=3),
        make_event("2"),
        make_event("2"),
    ],
    [("1", 3, 2, 1, 2)],
)
example(
    "session_summary",
    [
        make_event(item_in_session=1),
        make_event(page="Upgrade"),
        make_event(after=DAY_MS, artist=""),
        make_event(session_id=None),
    ],
    [("1", 1, at(0), at(DAY_MS), 3, 2, 1, "Upgrade", "NextSong")],
)
example(
    "page_transitions",
    [
        make_event(page="Home"),
        make_event(page="Home"),
        make_event(after=1, page=None),
        make_event(after=2, page="Home"),
    ],
    [("Home", "", 1, 0.5), ("Home", None, 1, 0.5), ("", "Home", 1, 1)],
)
example(
    "song_skip_rates",
    [
        make_event(),
        make_event(),
        make_event(after=29_999),
        make_event(after=59_999, song="last"),
    ],
    [("Song", "Artist", 2, 1, 0.5)],
)
example(
    "song_feedback",
    [
        make_event(after=-1, page="Thumbs Down"),
        make_event(song="a"),
        make_event(song="b"),
        *[make_event(page="Thumbs Up")] * 2,
    ]
    + [
        make_event(after=DAY_MS, page="Add to Playlist"),
        make_event(page="Thumbs Down", session_id=2),
    ],
    [("b", "Artist", 2, 0, 1)],
)
example(
    "daily_song_chart",
    [
        make_event(after=n * DAY_MS, song=song)
        for n, song in [(0, "a"), (0, "b"), (1, "b"), (1, "b"), (3, "b")]
    ],
    [
        (day(0), 1, "a", "Artist", 1, 1, None),
        (day(0), 2, "b", "Artist", 1, 1, None),
        (day(1), 1, "b", "Artist", 2, 1, 2),
        (day(3), 1, "b", "Artist", 1, 1, None),
    ],
)
example(
    "top_artists_by_location",
    [
        *(make_event(location="x", artist=name) for name in "ddcba"),
        make_event(artist="a"),
    ],
    [
        ("x", 1, "d", 2, 1.2),
        ("x", 2, "a", 1, 0.6),
        ("x", 3, "b", 1, 1.2),
        ("", 1, "a", 1, 3),
    ],
)
example(
    "audience_cube",
    [
        make_event(location="Town, A", level="free"),
        make_event(location="Town, B", level="paid", length=30),
    ],
    [
        (city, level, gender, plays, 1, minutes)
        for level, plays, minutes in [("free", 1, 1), ("paid", 1, 0.5), (None, 2, 1.5)]
        for city in ("Town", None)
        for gender in ("", None)
    ],
)
example(
    "client_error_rates",
    [
        make_event(user, user_agent='"app/1 x"', status=status)
        for user, status in [("1", 400), ("", 500), ("2", 399), ("3", None)]
    ],
    [(day(0), "app/1", 4, 2, 0.5, 1)],
)
example(
    "hourly_anomalies",
    [
        make_event(after=n * DAY_MS + hour * HOUR_MS)
        for n in range(4)
        for hour in range(3)
    ]
    + [make_event(after=4 * DAY_MS + hour * HOUR_MS) for hour in (0, 0, 0, 1, 1)],
    [
        (at(n * HOUR_MS), int(n % 24 < 3), 0, "no_baseline")
        for n in [*range(96), *range(99, 120)]
    ]
    + [
        (at(96 * HOUR_MS), 3, 1, "surge"),
        (at(97 * HOUR_MS), 2, 1, "normal"),
        (at(98 * HOUR_MS), 0, 1, "drop"),
    ],
)
example(
    "peak_concurrent_plays",
    [
        make_event(length=1.9),
        make_event(after=1000, length=3600),
        make_event(after=2000),
        make_event(after=2000, length=0.5),
    ],
    [(at(0), 2, at(2000)), (at(HOUR_MS), 1, at(HOUR_MS))],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, pa.Table]:
    def run_query(name: str, data_dir: str) -> pa.Table:
        return discover_queries()[name](spark, data_dir).toArrow()

    data_dirs = {
        name: write_folder(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in EXAMPLES.items()
    }
    return dict(
        zip(
            data_dirs,
            run_concurrently(
                spark,
                [partial(run_query, *entry) for entry in data_dirs.items()],
                threads=8,
            ),
        )
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    expected = [
        dict(zip(results[name].column_names, row, strict=True))
        for row in EXAMPLES[name][1]
    ]
    assert not diff_tables(
        results[name], pa.Table.from_pylist(expected, results[name].schema)
    )
