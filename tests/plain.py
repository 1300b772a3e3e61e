"""Plain Python reference implementations of the core definitions, used to compute brute-force expected results."""

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def table(data_dir: str, name: str, columns: list[str] | None = None) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet", columns=columns).to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order, with timestamps in UTC."""
    return list(zip(*df.toArrow().to_pydict().values()))


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows output by Parquet scans when ``df`` was collected."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(n))
            for n in range(node.children().size())
        )

    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def to_multiset(df: DataFrame) -> Counter:
    """Collect rows as a multiset for order-independent comparison."""
    return Counter(collect_tuples(df))


def group_by_key(pairs: Iterable[tuple]) -> dict[object, list]:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def parse_millis(ts: object) -> int | None:
    """Parse ``ts`` as epoch milliseconds, returning None if it is invalid."""
    return int(ts) if re.fullmatch("[0-9]{1,13}", str(ts)) else None


@cache
def listens(data_dir: str) -> list[dict]:
    """Read listens from the lake, adding a parsed ``time`` and replacing a null song or artist with ''."""
    columns = [
        "ts",
        "user_id",
        "session_id",
        "page",
        "item_in_session",
        "artist",
        "song",
    ]
    return [
        row
        | {
            "song": row["song"] or "",
            "artist": row["artist"] or "",
            "time": parse_millis(row["ts"]),
        }
        for row in table(data_dir, "lake_events", columns)
        if row["page"] == "NextSong" and row["user_id"]
    ]


def filter_active_user_listens(rows: list[dict]) -> list[dict]:
    """Keep listens from users with at least three plays."""
    play_counts = Counter(row["user_id"] for row in rows)
    return [row for row in rows if play_counts[row["user_id"]] >= 3]


def group_titles_by_user(rows: list[dict]) -> dict[str, set[str]]:
    """Return the distinct titles played by each user."""
    return {
        user: set(songs)
        for user, songs in group_by_key(
            (row["user_id"], row["song"]) for row in rows
        ).items()
    }


def sequences(rows: list[dict], column: str) -> list[list[str]]:
    """Return the ordered song or artist sequence for each session after deduplicating listens."""
    sessions = group_by_key(
        (
            (row["user_id"], row["session_id"]),
            (row["time"], row["item_in_session"] or 0, row[column]),
        )
        for row in rows
        if row["time"] is not None and row["session_id"] is not None
    )
    return [[event[2] for event in sorted(set(events))] for events in sessions.values()]


def read_json_messages(data_dir: str) -> list[tuple[dict, dict]]:
    """Return (message, parsed payload) pairs for topic messages whose value is a JSON object."""
    messages = []
    for row in table(data_dir, "topic_messages"):
        try:
            payload = json.loads((row["msg_value"] or b"").decode())
        except ValueError:
            continue
        if isinstance(payload, dict):
            messages.append((row, payload))
    return messages


def load_factors(data_dir: str, entity_type: str) -> dict[str, np.ndarray]:
    """Load valid 'user' or 'song' factor vectors in index order, keyed by user ID or title."""
    rows = sorted(
        table(data_dir, f"{entity_type}_factors"),
        key=lambda row: row[f"{entity_type}_idx"],
    )
    return {
        row["song" if entity_type == "song" else "user_id"]: np.array(row["features"])
        for row in rows
        if len(row["features"]) == 10
        and all(x is not None and math.isfinite(x) for x in row["features"])
    }


def fold_in_users(
    plays: Iterable[tuple[str, str]], song_factors: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Compute user factors from (user, title) plays by solving the normal equations directly."""
    gram = sum(np.outer(y, y) for y in song_factors.values())
    play_counts = Counter(pair for pair in plays if pair[1] in song_factors)
    return {
        user: np.linalg.solve(
            gram
            + sum(r * np.outer(y, y) for y, r in interactions)
            + 0.1 * len(interactions) * np.eye(10),
            sum((1 + r) * y for y, r in interactions),
        )
        for user, interactions in group_by_key(
            (user, (song_factors[song], r)) for (user, song), r in play_counts.items()
        ).items()
    }


def modularity(edge_weights: dict[tuple, float], community_by_node: dict) -> float:
    """Compute the weighted modularity of a community assignment on an undirected graph."""
    total_weight = sum(edge_weights.values())
    volumes = Counter()
    for (a, b), weight in edge_weights.items():
        volumes[community_by_node[a]] += weight
        volumes[community_by_node[b]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in edge_weights.items()
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )
