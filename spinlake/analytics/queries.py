"""Entry points that run each analytics report against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.analytics import charts, sessions, sketches, traffic, users
from spinlake.sources.dataset import Dataset
from spinlake.sources.served import ServedTable
from spinlake.warehouse import staging
from spinlake.workspace import new_folder


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with the latest value of each profile field.

    There is no source user table, so profiles are derived from events.
    """
    return users.build_user_profiles(Dataset(spark, data_dir).events())


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid subscription periods.

    Supports point-in-time joins from other tables to the subscription level.
    """
    return users.build_subscription_history(Dataset(spark, data_dir).events())


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new users and rolling 1-, 7- and 28-day active users.

    The ratios between these counts measure stickiness.
    """
    return users.count_rolling_active_users(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort that is active in each later week.

    Cohorts separate retention from acquisition.
    """
    return users.retention(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free listeners who reach each stage of the upgrade funnel, by entry date.

    Stages must be completed in order, so the counts show where users drop off.
    """
    return users.upgrade_funnel(Dataset(spark, data_dir).events())


def user_recap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's plays, top artist, rank among that artist's fans and streaks.

    Feeds the personalized recap shown to each user.
    """
    return users.build_user_recap(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def shared_account_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with plays in concurrent sessions.

    A shared account mixes several people's preferences, which distorts recommendations.
    """
    return users.detect_shared_accounts(Dataset(spark, data_dir).events())


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and session with its time range, activity counts, and entry and exit pages.

    Session reports can build on this summary instead of raw events.
    """
    return sessions.summarize_sessions(Dataset(spark, data_dir).events())


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and probabilities of page transitions, including session exits.

    Shows which pages sessions end on.
    """
    return sessions.page_transitions(Dataset(spark, data_dir).events())


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each song's plays that are skipped within 30 seconds.

    Clients send no skip event, so a skip is inferred from the next play's start time.
    """
    return sessions.compute_skip_rates(Dataset(spark, data_dir).events())


def song_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count thumbs up, thumbs down and playlist additions per song.

    These are the only explicit ratings that the service collects.
    """
    return sessions.song_feedback(Dataset(spark, data_dir).events())


def daily_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most played songs with their rank on the previous day.

    The previous rank is exact even far outside the top ten.
    """
    return charts.build_daily_chart(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's top three artists with the lift of their play share.

    A lift above 1 means the artist is more popular locally than overall.
    """
    return charts.get_top_artists_by_location(
        staging.listens(Dataset(spark, data_dir).events())
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listens by city, level and gender, with all subtotals.

    Distinct listener counts are not additive, so each subtotal is computed separately.
    """
    return charts.audience_cube(staging.listens(Dataset(spark, data_dir).events()))


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests and affected users per day and client version.

    Helps identify faulty releases.
    """
    return traffic.aggregate_client_errors(Dataset(spark, data_dir).events())


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each hour's listen count against the same hour of day over the previous week.

    Hours without listens are zero-filled, because outages are the most important anomalies.
    """
    return traffic.hourly_anomalies(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's peak number of concurrent plays and when it occurred.

    Servers must be sized for peak rather than average load.
    """
    return traffic.compute_peak_concurrency(
        staging.filter_timed_listens(Dataset(spark, data_dir).events())
    )


def overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview totals with approximate distinct counts.

    Shuffles only a few sketches, whereas the exact overview shuffles every distinct value.
    """
    return sketches.overview(staging.listens(Dataset(spark, data_dir).events()))


def artist_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's weekly listeners from stored daily sketches.

    The sketches can also be merged over any other period without rescanning the lake.
    """
    sketch_table = ServedTable(spark, new_folder(spark, "reach"))
    sketch_table.replace(
        sketches.build_daily_reach_sketches(
            staging.filter_timed_listens(Dataset(spark, data_dir).events())
        )
    )
    return sketches.estimate_weekly_reach(sketch_table.read())


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly quantiles and the maximum of the lag between event time and message time.

    Shows how long late-arriving data keeps changing an hour's metrics.
    """
    return sketches.estimate_ingest_lag(Dataset(spark, data_dir).messages())


def heavy_songs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter songs by share of all listens, with approximate play counts.

    Memory use is bounded regardless of catalogue size.
    """
    return sketches.find_frequent_songs(
        staging.listens(Dataset(spark, data_dir).events())
    )
