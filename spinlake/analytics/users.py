"""User analytics: profiles, activity, retention and subscription upgrades."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    timestamp_millis,
    when,
)

from spinlake.functions.clock import (
    MINUTE_MS,
    epoch_day,
    floor_to_multiple,
    truncate_to_week,
    utc_date,
)
from spinlake.operators.joins import lookup_join
from spinlake.operators.ranking import top_k_per_group
from spinlake.operators.sequences import runs
from spinlake.warehouse import staging
from spinlake.workspace import materialize

PROFILE_FIELDS = ["first_name", "last_name", "gender", "level", "location"]
ACTIVE_WINDOW_DAYS = (1, 7, 28)
UPGRADE_PAGE = "Upgrade"
SUBMIT_PAGE = "Submit Upgrade"


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each user's latest non-empty value of every profile field, first and last seen times, and event count."""

    def get_latest_value(field: str) -> Column:
        timestamped_value = when(col(field) != "", struct("time_ms", field))
        return F.max(timestamped_value)[field].alias(field)

    # Profiles rarely change, so a hash aggregate by profile leaves few rows for the slower struct comparison.
    profile_versions = (
        staging.filter_timed_events(events.filter(staging.has_user()))
        .groupBy("user_id", *PROFILE_FIELDS)
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("time_ms"),
            count("*").alias("events"),
        )
    )
    return profile_versions.groupBy("user_id").agg(
        *map(get_latest_value, PROFILE_FIELDS),
        timestamp_millis(F.min("first_ms")).alias("first_seen"),
        timestamp_millis(F.max("time_ms")).alias("last_seen"),
        F.sum("events").alias("event_rows"),
    )


def build_subscription_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's free and paid periods, with listen counts.

    If both levels occur in the same millisecond, paid takes precedence.
    """
    level_snapshots = (
        staging.filter_timed_events(
            events.filter(staging.has_user() & col("level").isin("free", "paid"))
        )
        .groupBy("user_id", "time_ms")
        .agg(
            bool_or(col("level") == "paid").alias("is_paid"),
            count_if(staging.is_play()).alias("listens"),
        )
    )
    return runs(
        level_snapshots, ["user_id"], "time_ms", "is_paid", "listens"
    ).selectExpr(
        "user_id",
        "run_no AS version",
        "if(is_paid, 'paid', 'free') AS level",
        "timestamp_millis(run_start) AS valid_from",
        "timestamp_millis(run_end) AS valid_to",
        "listens",
    )


def _get_active_days(listens: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and ``day`` pairs, which limits a per-user window partition to one row per day."""
    return listens.select("user_id", epoch_day("time_ms").alias("day")).distinct()


def count_rolling_active_users(
    listens: DataFrame, window_days: tuple[int, ...] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Count new users and exact active users over each of ``window_days``, for every day with timestamped listens.

    Each active day covers its user only until their next active day, so every user is counted once without a distinct
    count per window, and only a small histogram is exploded over the following days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_intervals = _get_active_days(listens).select(
        "day",
        least(lead("day").over(user_window) - col("day"), lit(max(window_days))).alias(
            "lasts"
        ),
        lag("day").over(user_window).isNull().alias("is_first"),
    )
    return (
        activity_intervals.groupBy("day", "lasts", "is_first")
        .count()
        .withColumn("age", expr("explode(sequence(0, lasts - 1))"))
        .groupBy(expr("date_from_unix_date(day + age) AS listen_date"))
        .agg(
            *[
                expr(f"sum(if(age < {days}, count, 0)) AS users_{days}d")
                for days in window_days
            ],
            expr("sum(if(age = 0 AND is_first, count, 0)) AS new_users"),
            F.min("age").alias("idle_days"),
        )
        .filter("idle_days = 0")
        .drop("idle_days")
    )


def retention(listens: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first listen."""
    active_weeks = listens.select(
        "user_id", truncate_to_week(utc_date("time_ms")).alias("week")
    ).distinct()
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Count the users who reach each funnel stage, by date of first free listen.

    The stages, in order, are a free listen, an upgrade page view, an upgrade submission and a paid listen.
    """
    # A single scan aggregates each user's plays into one row and keeps one row per visit to either upgrade page.
    funnel_events = events.filter(
        staging.has_user()
        & col("page").isin(staging.PLAY_PAGE, UPGRADE_PAGE, SUBMIT_PAGE)
    )
    milestones = materialize(
        staging.filter_timed_events(funnel_events)
        .groupBy(
            "user_id",
            "page",
            when(~staging.is_play(), col("time_ms")).alias("visit_ms"),
        )
        .agg(
            expr("min(if(level = 'free', time_ms, NULL)) AS reached_ms"),
            expr("max(if(level = 'paid', time_ms, NULL)) AS last_paid_ms"),
        )
    )
    entered = milestones.filter(
        staging.is_play() & col("reached_ms").isNotNull()
    ).select(
        "user_id",
        utc_date("reached_ms").alias("entry_date"),
        "last_paid_ms",
        "reached_ms",
    )

    def build_next_stage(users: DataFrame, page: str) -> DataFrame:
        visits = lookup_join(
            milestones.filter(col("page") == page).select("user_id", "visit_ms"),
            users,
            "user_id",
        )
        later_visits = visits.filter("visit_ms > reached_ms").groupBy(
            "user_id", "entry_date", "last_paid_ms"
        )
        return later_visits.agg(F.min("visit_ms").alias("reached_ms"))

    viewed = build_next_stage(entered, UPGRADE_PAGE)
    submitted = build_next_stage(viewed, SUBMIT_PAGE)
    stages = {"entered": entered, "viewed": viewed, "submitted": submitted}
    user_stages = reduce(
        DataFrame.unionByName,
        [users.withColumn("stage", lit(name)) for name, users in stages.items()],
    )
    return user_stages.groupBy("entry_date").agg(
        *[count_if(col("stage") == name).alias(name) for name in stages],
        expr(
            "count_if(stage = 'submitted' AND last_paid_ms > reached_ms) AS listened_paid"
        ),
    )


def build_user_recap(listens: DataFrame) -> DataFrame:
    """Return each user's plays, top artist, rank among that artist's fans, active days and longest daily streak."""
    user_artist_plays = listens.groupBy("user_id", "artist").agg(
        count("*").alias("artist_plays")
    )
    top_artists = top_k_per_group(
        user_artist_plays, ["user_id"], [desc("artist_plays"), "artist"], 1, "place"
    )

    # Rank fans over a histogram of play counts, which keeps window partitions small even for the most popular artist.
    artist_window = Window.partitionBy("artist").orderBy(desc("artist_plays"))
    fan_ranks = (
        user_artist_plays.groupBy("artist", "artist_plays")
        .count()
        .select(
            "artist",
            "artist_plays",
            (F.sum("count").over(artist_window) - col("count") + 1).alias("fan_rank"),
        )
    )

    streaks = (
        listens.groupBy("user_id", epoch_day("time_ms").alias("day"))
        .count()
        .withColumn(
            "streak",
            col("day")
            - row_number().over(Window.partitionBy("user_id").orderBy("day")),
        )
        .groupBy("user_id", "streak")
        .agg(count("*").alias("days"), F.sum("count").alias("plays"))
        .groupBy("user_id")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum("days").alias("active_days"),
            F.max("days").alias("longest_streak"),
        )
    )
    return streaks.join(
        lookup_join(top_artists, fan_ranks, ["artist", "artist_plays"]), "user_id"
    ).selectExpr(
        "user_id",
        "plays",
        "artist AS top_artist",
        "artist_plays AS top_artist_plays",
        "fan_rank",
        "active_days",
        "longest_streak",
    )


def detect_shared_accounts(
    events: DataFrame, slot_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Find users who start plays in multiple sessions within one time slot, with shared slot and peak session counts."""
    slot_counts = (
        staging.filter_session_events(events.filter(staging.is_play()))
        .groupBy("user_id", floor_to_multiple("time_ms", slot_ms))
        .agg(
            count_distinct("session_id").alias("sessions"), count("*").alias("listens")
        )
    )
    return (
        slot_counts.groupBy("user_id")
        .agg(
            F.sum("listens").alias("listens"),
            count("*").alias("active_slots"),
            count_if(col("sessions") > 1).alias("shared_slots"),
            F.max("sessions").alias("peak_sessions"),
        )
        .filter("shared_slots > 0")
    )
