"""Session analytics: summaries, page transitions, skip rates and song feedback."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    struct,
    when,
)

from spinlake.operators.joins import lookup_join
from spinlake.operators.sequences import sum_by_asof_label, with_next_values
from spinlake.warehouse import staging
from spinlake.warehouse.staging import SESSION_KEY

SKIP_THRESHOLD_MS = 30_000
FEEDBACK_PAGES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "playlist_adds": "Add to Playlist",
}


def get_session_steps(
    events: DataFrame, label_cols: Sequence[str], lead_cols: Sequence[str]
) -> DataFrame:
    """Return each session's deduplicated steps, sequenced by time, item number and ``label_cols``.

    For every column in ``lead_cols``, add ``next_NAME`` with its value in the next step.
    """
    order_cols = ["time_ms", "item_in_session", *label_cols]
    return with_next_values(
        staging.filter_session_events(events)
        .select(*SESSION_KEY, *order_cols)
        .distinct(),
        SESSION_KEY,
        order_cols,
        lead_cols,
    )


def moves(events: DataFrame, label_col: str) -> DataFrame:
    """Count transitions from each value of ``label_col`` to the next, which is null at the end of a session."""
    return (
        get_session_steps(events, [label_col], [label_col])
        .groupBy(label_col, f"next_{label_col}")
        .agg(count("*").alias("moves"))
    )


def with_transition_probability(
    transitions: DataFrame, all_transitions: DataFrame, label_col: str
) -> DataFrame:
    """Add ``probability``: each row's count divided by the total for its ``label_col`` value in ``all_transitions``."""
    totals = all_transitions.groupBy(label_col).agg(F.sum("moves").alias("all_moves"))
    return lookup_join(transitions, totals, label_col).select(
        *transitions.columns, expr("moves / all_moves AS probability")
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return each user session's time range, event, listen and artist counts, and entry and exit pages."""
    step = struct("time_ms", "item_in_session", "page")
    played_artist = when(staging.is_play() & (col("artist") != ""), col("artist"))
    return (
        staging.filter_session_events(events)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(step).alias("entry"),
            F.max(step).alias("exit"),
            count("*").alias("event_rows"),
            count_if(staging.is_play()).alias("listens"),
            count_distinct(played_artist).alias("artists"),
        )
        .selectExpr(
            *SESSION_KEY,
            "timestamp_millis(entry.time_ms) AS started_at",
            "timestamp_millis(exit.time_ms) AS ended_at",
            "event_rows",
            "listens",
            "artists",
            "entry.page AS entry_page",
            "exit.page AS exit_page",
        )
    )


def page_transitions(events: DataFrame) -> DataFrame:
    """Return the count and probability of each page transition, including session exits."""
    transitions = moves(events, "page")
    return with_transition_probability(transitions, transitions, "page")


def compute_skip_rates(
    events: DataFrame, threshold_ms: int = SKIP_THRESHOLD_MS
) -> DataFrame:
    """Compute each song's skip rate, where a skip means the session's next play starts within ``threshold_ms``.

    The last play of a session is excluded because it has no next play to compare against.
    """
    return (
        get_session_steps(
            events.filter(staging.is_play()), ["song", "artist"], ["time_ms"]
        )
        .filter("next_time_ms IS NOT NULL")
        .groupBy("song", "artist")
        .agg(
            count("*").alias("judged"),
            expr(f"count_if(next_time_ms - time_ms < {threshold_ms}) AS skips"),
        )
        .withColumn("skip_rate", col("skips") / col("judged"))
    )


def song_feedback(events: DataFrame) -> DataFrame:
    """Count thumbs up, thumbs down and playlist additions per song.

    Feedback events do not identify a song, so each is attributed to the most recent play in its session.
    """
    relevant_events = staging.filter_session_events(
        events.filter(col("page").isin(staging.PLAY_PAGE, *FEEDBACK_PAGES.values()))
    )
    feedback_counts = [
        expr(f"if(page = '{page}', count, 0) AS {name}")
        for name, page in FEEDBACK_PAGES.items()
    ]
    plays_and_feedback = (
        relevant_events.groupBy(*SESSION_KEY, "time_ms", "page", "song", "artist")
        .count()
        .select(
            *SESSION_KEY,
            "time_ms",
            when(staging.is_play(), struct("song", "artist")).alias("play"),
            *feedback_counts,
        )
    )
    return sum_by_asof_label(
        plays_and_feedback, SESSION_KEY, "time_ms", "play", list(FEEDBACK_PAGES)
    ).select("play.*", *FEEDBACK_PAGES)
