"""Test data builders. All users, names and data errors are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinlake import schemas
from spinlake.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, to_epoch_millis
from spinlake.sources.dataset import LAKE_END

END_MS = to_epoch_millis(LAKE_END)

TABLES = {
    "lake_events": schemas.EVENTS,
    "topic_messages": schemas.MESSAGES,
    "feed_lines": schemas.FEED_LINES,
    "bucket_objects": schemas.BUCKET_OBJECTS,
    "rec_snapshot": schemas.RECOMMENDATIONS,
    "rec_snapshot_prev": schemas.RECOMMENDATIONS,
    "user_factors": schemas.USER_FACTORS,
    "song_factors": schemas.SONG_FACTORS,
}

# Includes visually similar strings, quotes, and a pair that sorts differently by code point and UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f3b5",
]
EDGE_CASE_TEXTS += ["it's", 'say "1:2"', "b\\", "1"]
EDGE_CASE_TIMESTAMPS = [None, "", "n/a", "0", "1741444863", "1741095614435000"]
EDGE_CASE_TIMESTAMPS += ["-5", "174109561443\n", "\u0661\u0662", "2025-03-05"]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" ",
    b"ping",
    b"[1,2]",
    b"null",
    b"{}",
    b'{"ts":1,"page":"Ne',
    b'{"page":"\xff"}',
]


def millis_to_datetime(millis: int) -> datetime:
    """Convert epoch milliseconds to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=millis)


def play(
    user_id: str | None = "1", at: int = END_MS - HOUR_MS, **overrides: object
) -> dict:
    """Build a song play event with timestamp ``at`` (epoch milliseconds); ``overrides`` can set any column."""
    defaults = {
        "page": "NextSong",
        "session_id": 1,
        "artist": "Artist",
        "song": "Song",
        "length": 60.0,
    }
    return {"ts": str(at), "user_id": user_id} | defaults | overrides


def message(
    offset: int, payload: dict | bytes | None, sent_at_ms: int = END_MS - HOUR_MS
) -> dict:
    """Build a topic message. An event dict is serialized as JSON; bytes and None are used unchanged."""
    if isinstance(payload, dict):
        payload = json.dumps(
            {
                schemas.to_json_field_name(column): value
                for column, value in payload.items()
            }
        ).encode()
    return {
        "msg_offset": offset,
        "msg_time": millis_to_datetime(sent_at_ms),
        "msg_value": payload,
    }


def create_df(
    spark: SparkSession, rows: list[dict], schema: StructType = schemas.EVENTS
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_table(path: Path, rows: list[dict], schema: StructType) -> None:
    """Write ``rows`` as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def write_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_table(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int, num_events: int = 2500) -> dict[str, list[dict]]:
    """Generate all tables from low-cardinality values so that ties and boundary cases are common.

    The data is skewed: user 7 has about a third of the events.
    """
    rng = random.Random(seed)
    users = [str(n) for n in range(2, 32)] + EDGE_CASE_TEXTS
    songs = [f"song {n}" for n in range(25)] + EDGE_CASE_TEXTS
    artists = [f"artist {n}" for n in range(8)] + EDGE_CASE_TEXTS
    pages = ["NextSong"] * 16 + [
        "Thumbs Up",
        "Thumbs Down",
        "Add to Playlist",
        "Upgrade",
        "Submit Upgrade",
    ]

    def make_event() -> tuple[dict, int]:
        event_time_ms = (
            END_MS
            - rng.choice([-365, 0, 1, 1, 1, 1, 1, 2, 3, 4, 5, 7, 8, 9, 15, 28, 29])
            * DAY_MS
            + rng.choice([-60, -30, -1, 0, 0, 0, 1, 30, 60, 200]) * MINUTE_MS
            + rng.choice([-1, 0, 0, 1, 29_999, 30_000])
        )
        return {
            "ts": (
                str(event_time_ms)
                if rng.random() < 0.93
                else rng.choice(EDGE_CASE_TIMESTAMPS)
            ),
            "user_id": "7" if rng.random() < 1 / 3 else rng.choice(users),
            "session_id": (
                rng.choice([None, 0, 1, 1, 1, 1, 2**40, -3])
                if rng.random() < 0.8
                else rng.randrange(99)
            ),
            "page": rng.choice([*pages, "nextsong", "NextSong ", "", None]),
            "auth": rng.choice(["Logged In", "Cancelled", None]),
            "status": rng.choice([200, 200, 399, 400, 500, 0, None]),
            "level": rng.choice(["free", "free", "paid", "Paid", "", None]),
            "item_in_session": rng.choice([None, 0, 1, 2, -1]),
            "location": rng.choice(
                [
                    "Town, XY",
                    "Town, ZZ",
                    " Town ,XY",
                    "A, B, C",
                    ", XY",
                    "Town",
                    "",
                    None,
                ]
            ),
            "user_agent": rng.choice(
                ['"App/1 (x)"', "App/1 y", 'A"pp/1', '" App', "", None]
            ),
            "last_name": rng.choice(EDGE_CASE_TEXTS),
            "first_name": rng.choice([None, "", None, "Kim"]),
            "registration": rng.choice(
                [
                    *EDGE_CASE_TIMESTAMPS,
                    "1700000000999",
                    "2023-04-18T18:49:05.9-02:30",
                    "2023-02-30",
                ]
            ),
            "gender": rng.choice(["F", "M", "X", "", None]),
            "artist": rng.choice(artists),
            "song": rng.choice(songs),
            "length": rng.choice(
                [
                    None,
                    0.0,
                    -0.0,
                    -1.0,
                    0.5,
                    1.0,
                    7.5,
                    30.0,
                    60.75,
                    3600.0,
                    86_400.0,
                    86_401.0,
                ]
            ),
        }, event_time_ms

    events = [make_event() for _ in range(num_events)]
    events += rng.choices(events, k=num_events // 10)
    lake_events = [row for row, _ in events]
    lake_events += [
        play("once", session_id=None, length=math.nan),
        *[play("twice", artist="endless", length=math.inf)] * 2,
    ]

    topic_events = rng.choices(events, k=num_events // 3) + [
        make_event() for _ in range(num_events // 10)
    ]
    type_mismatches = [
        {"session_id": "s1"},
        {"status": 2**31},
        {"item_in_session": 1.5},
        {"length": "3:41"},
        {"user_id": 7},
    ]
    payloads = [
        (
            row | rng.choice(type_mismatches) if rng.random() < 0.1 else row,
            event_time_ms,
        )
        for row, event_time_ms in topic_events
    ]
    payloads += [(payload, END_MS) for payload in MALFORMED_MESSAGES]
    payloads += [
        (play(extra={"page": "Home"}, queue=[1], offline=True, userid="9"), END_MS)
    ]
    rng.shuffle(payloads)
    offset, messages = 2**42 - 200, []
    for payload, event_time_ms in payloads:
        offset += rng.choice([1] * 200 + [2, 5, 2**20])
        delay_ms = rng.choice(
            [0, 5, 10 * MINUTE_MS, 10 * MINUTE_MS + 1, -10 * MINUTE_MS, 2 * DAY_MS]
        )
        messages.append(message(offset, payload, event_time_ms + delay_ms))
    rng.shuffle(messages)

    lines = [
        rng.choice(["", "", "", " ", "\ufeff"])
        + (row["msg_value"] or b"").decode("latin-1")
        for row in messages
    ]
    prefixes = [
        "data/",
        "data/",
        "data/",
        "data/x/",
        "data_old/",
        "Data/",
        "recommendations/",
    ]
    objects = [
        {
            "object_key": f"{rng.choice(prefixes)}{n}{rng.choice(['.parquet'] * 4 + ['.PARQUET', '.parquet '])}",
            "size_bytes": rng.choice([0, 1, 2**20 - 1, 2**20, 2**33]),
            "last_modified": millis_to_datetime(make_event()[1]),
        }
        for n in range(150)
    ]
    snapshot = [
        {
            "user_id": user,
            "rec_rank": rank,
            "song": rng.choice([*songs, "unplayed"]) or "",
            "artist": rng.choice([*artists, "unplayed"]),
            "score": rng.choice([-0.5, 0.125, 0.375, 1.015]),
        }
        for user in ["7", "", "stranger", *users[10:25]]
        for rank in rng.sample(range(1, 40), rng.randrange(1, 25))
    ]

    def make_features(index: int) -> list:
        invalid_vectors = [
            [0.0] * 10,
            [1.0] * 9,
            [math.nan] * 10,
            [math.inf] + [0.0] * 9,
            [None] + [1.0] * 9,
            [],
        ]
        if index < len(invalid_vectors):
            return invalid_vectors[index]
        return (
            [0.5] * 10
            if index % 5 == 0
            else [rng.randrange(-64, 64) / 64 for _ in range(10)]
        )

    def make_factors(
        entity_type: str, label_column: str, labels: list[str | None]
    ) -> list[dict]:
        labels = rng.sample(
            [label for label in labels if label is not None], len(labels) - 3
        )
        return [
            {
                f"{entity_type}_idx": 2**33 - 7 * n,
                label_column: label,
                "features": make_features(n),
            }
            for n, label in enumerate(labels)
        ]

    return {
        "lake_events": lake_events + [{}],
        "topic_messages": messages,
        "feed_lines": [
            {"line_id": line_id, "line_text": text}
            for line_id, text in enumerate(lines)
        ],
        "bucket_objects": objects,
        "rec_snapshot": snapshot,
        "rec_snapshot_prev": [
            row
            | {
                "user_id": row["user_id"].replace("stranger", "gone"),
                "song": snapshot[n - n % 3]["song"],
            }
            for n, row in enumerate(snapshot)
            if n % 7
        ],
        "user_factors": make_factors("user", "user_id", users),
        "song_factors": make_factors("song", "song", songs),
    }
