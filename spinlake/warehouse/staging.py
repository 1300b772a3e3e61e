"""Staging layer: the definition of a listen and the cleaned event DataFrames used by all downstream jobs.

The functions accept batch or streaming DataFrames and require only the columns they reference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spinlake.functions.clock import parse_timestamp_sql, parse_millis_sql, parse_millis
from spinlake.functions.values import default_sql, fill_null_defaults
from spinlake.schemas import EVENTS

PLAY_PAGE = "NextSong"
SESSION_KEY = ["user_id", "session_id"]

# Hash of the user, raw timestamp and session. Not unique: replayed events share it, and distinct listens can too.
# hex(unhex(...)) uppercases the digest without the Unicode case mapping that upper() would use.
EVENT_ID_SQL = "hex(unhex(md5(concat(user_id, ts, string(session_id)))))"

# Select expressions for each view over the listens.
VIEWS = {
    "stg_events": [
        f"{parse_timestamp_sql('ts')} AS event_time",
        f"{parse_timestamp_sql('registration')} AS registered_at",
        *"user_id session_id page auth level artist song length".split(),
        *"first_name last_name gender location user_agent".split(),
    ],
    "fct_listens": [
        f"{EVENT_ID_SQL} AS event_id",
        f"timestamp_seconds({parse_millis_sql('ts')} div 1000) AS event_time",
        *"user_id session_id artist song length page location".split(),
    ],
}


def has_user() -> Column:
    """Return a predicate matching events from logged-in users."""
    return col("user_id") != ""


def is_play() -> Column:
    """Return a predicate matching song play events."""
    return col("page") == PLAY_PAGE


def add_time_ms(events: DataFrame) -> DataFrame:
    """Add ``time_ms``, the client timestamp in epoch milliseconds, or null if ``ts`` is in any other format."""
    return events.withColumn("time_ms", parse_millis("ts"))


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Return events with a valid timestamp, adding ``time_ms``."""
    return add_time_ms(events).filter("time_ms IS NOT NULL")


def listens(events: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Return song plays by logged-in users, filling null strings with '' and null numbers with 0. Duplicates are kept.

    With ``keep_anonymous``, anonymous plays are also included, all with the user ID ''.
    """
    return fill_null_defaults(
        events.filter(is_play() if keep_anonymous else is_play() & has_user())
    )


def filter_timed_listens(events: DataFrame) -> DataFrame:
    """Return listens with a valid timestamp, adding ``time_ms``."""
    return filter_timed_events(listens(events))


def filter_session_events(events: DataFrame) -> DataFrame:
    """Return events from any page with a user, session and valid timestamp, adding ``time_ms`` and filling nulls."""
    return filter_timed_events(
        fill_null_defaults(events.filter(has_user() & col("session_id").isNotNull()))
    )


def stg_events(events: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Return listens with user attributes, parsing event and registration timestamps from any common format."""
    return listens(events, keep_anonymous).selectExpr(*VIEWS["stg_events"])


def fct_listens(events: DataFrame, keep_anonymous: bool = False) -> DataFrame:
    """Build the fact table for the marts: one row per listen, with its event ID and timestamp truncated to seconds."""
    return listens(events, keep_anonymous).selectExpr(*VIEWS["fct_listens"])


def publish_view(
    name: str, events: DataFrame, keep_anonymous: bool = False
) -> DataFrame:
    """Register one of ``VIEWS`` as a temporary view, without materializing it, and return it as a DataFrame."""
    listens(events, keep_anonymous).selectExpr(*VIEWS[name]).createOrReplaceTempView(
        name
    )
    return events.sparkSession.table(name)


def build_view_sql(name: str, event_table: str, keep_anonymous: bool = False) -> str:
    """Build the SQL for one of ``VIEWS`` over a raw event table, for use as a persistent catalog view."""
    condition = f"page = '{PLAY_PAGE}'" + (
        "" if keep_anonymous else " AND user_id != ''"
    )
    cleaned_sql = f"SELECT {', '.join(map(default_sql, EVENTS))} FROM {event_table} WHERE {condition}"
    return f"SELECT {', '.join(VIEWS[name])} FROM ({cleaned_sql})"
