"""Command-line interface with one subcommand per job."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from spinlake.plans.backfill import backfill
from spinlake.plans.compaction import (
    MAX_FILE_BYTES,
    MAX_FILE_ROWS,
    compact_lake,
    build_partition_report,
)
from spinlake.plans.daily import RETRY_DELAY, DailyRefresh
from spinlake.plans.queries import account_erasure
from spinlake.plans.refresh import refresh_models
from spinlake.plans.repair import MergedListens, RepairableHours
from spinlake.quality.gates import SNAPSHOT_PREFIX, count_relation_rows
from spinlake.recommend.matrix import training_plays
from spinlake.recommend.model import AlsSettings, FactorModel, Ratings
from spinlake.recommend.release import MAX_TURNOVER, release, roll_back, turnover
from spinlake.recommend.snapshot import get_snapshot_table, train_and_publish
from spinlake.registry import discover_queries
from spinlake.schemas import RECOMMENDATIONS
from spinlake.session import (
    build_session,
    build_local_settings,
    build_object_store_settings,
)
from spinlake.sources.catalog import NAMESPACE, register_recommendations, set_up_tables
from spinlake.sources.dataset import read_dated_events, read_events
from spinlake.sources.served import ServedTable
from spinlake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    Topic,
    extract_feed_messages,
    read_feed,
)
from spinlake.streaming import activity, recommendations
from spinlake.streaming import marts as live_marts
from spinlake.streaming.control import LIVE, TriggerSettings
from spinlake.streaming.ingest import Ingest, log_preview
from spinlake.warehouse import dashboard, marts, staging

LIVE_JOBS = {
    "unique-listens": activity.UniqueListens,
    "listening-sessions": activity.ListeningSessions,
    "user-state": activity.UserState,
    "thumbed-plays": activity.ThumbedPlays,
    "hourly-trends": live_marts.HourlyTrends,
    "play-counts": live_marts.PlayCounts,
    "trending-artists": live_marts.TrendingArtists,
}


def _show(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=False)


def _build_topic(options: Namespace) -> Topic:
    if options.kafka:
        return KafkaTopic(options.kafka, options.topic)
    return FolderTopic(options.topic)


def _build_trigger_settings(options: Namespace) -> TriggerSettings:
    if options.catch_up:
        return TriggerSettings(options.batch_cap)
    return TriggerSettings(options.batch_cap or LIVE.batch_cap, options.interval)


def _build_als_settings(options: Namespace) -> AlsSettings:
    return AlsSettings(
        options.rank,
        options.iterations,
        options.regularisation,
        options.alpha,
        options.blocks,
    )


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the JSON lines of captured producer output to a topic."""
    _build_topic(options).publish(extract_feed_messages(read_feed(spark, options.feed)))


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest a topic's messages into LAKE/data."""
    preview = None if options.no_preview else log_preview
    Ingest(
        spark,
        _build_topic(options),
        options.lake,
        options.checkpoint,
        preview,
        options.quarantine,
    ).run(_build_trigger_settings(options))


def _live(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table from a topic."""
    job = LIVE_JOBS[options.job](spark, options.output, options.checkpoint)
    _show(job.run(_build_topic(options), _build_trigger_settings(options)), options)


def _live_uptake(spark: SparkSession, options: Namespace) -> None:
    """Monitor recommendation uptake from a stream of plays."""
    snapshot = get_snapshot_table(spark, options.snapshot)
    job = recommendations.Uptake(
        spark, options.output, options.checkpoint, snapshot.read
    )
    _show(job.run(_build_topic(options), _build_trigger_settings(options)), options)


def _live_lists(spark: SparkSession, options: Namespace) -> None:
    """Refresh user recommendations from a stream of plays."""
    model = FactorModel.load(spark, options.model)
    job = recommendations.FreshLists(
        spark, options.output, options.checkpoint, model.songs, AlsSettings(model.rank)
    )
    _show(job.run(_build_topic(options), _build_trigger_settings(options)), options)


def _declare(spark: SparkSession, options: Namespace) -> None:
    """Register the event and recommendation tables in the catalog."""
    set_up_tables(spark, options.events, options.snapshot_files, options.namespace)


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the four marts, and register them and both views in the catalog."""
    relations = refresh_models(
        spark, options.events, options.output, options.keep_anonymous, options.namespace
    )
    _show(count_relation_rows(relations), options)


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the recommender on the play-count mart and publish its recommendations."""
    play_counts = ServedTable(spark, options.play_counts).read()
    snapshot = get_snapshot_table(spark, options.snapshot)
    train_and_publish(
        play_counts,
        snapshot,
        _build_als_settings(options),
        all_artists=not options.main_artist_only,
    )
    register_recommendations(spark, snapshot.path, options.namespace)


def _release(spark: SparkSession, options: Namespace) -> int:
    """Release new recommendations. Exits with 1 and changes nothing if turnover exceeds the threshold."""
    current_df = get_snapshot_table(spark, options.snapshot).read()
    candidate_df = spark.read.schema(RECOMMENDATIONS).parquet(options.snapshot_files)
    failed_df = turnover(current_df, candidate_df, options.max_turnover).filter(
        "NOT gate_passed"
    )
    if not failed_df.isEmpty():
        _show(failed_df.orderBy("turnover", ascending=False), options)
        return 1
    release(candidate_df, options.snapshot)
    return 0


def _roll_back(spark: SparkSession, options: Namespace) -> None:
    """Restore the recommendation snapshot replaced by the last release or training run."""
    roll_back(spark, options.snapshot)


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Copy the tables that contain user IDs, excluding cancelled accounts."""
    _show(account_erasure(spark, options.data, options.output), options)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Train the recommender on the play-count mart and save its factors."""
    plays, _ = training_plays(ServedTable(spark, options.play_counts).read())
    FactorModel.fit(Ratings.of(plays), _build_als_settings(options)).save(options.model)


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score songs with an exported model and write each user's top recommendations."""
    play_history = (
        ServedTable(spark, options.unheard_in).read() if options.unheard_in else None
    )
    output_table = ServedTable(spark, options.output)
    output_table.replace(
        FactorModel.load(spark, options.model).top_songs(heard=play_history)
    )
    _show(output_table.read(), options)


def _daily(spark: SparkSession, options: Namespace) -> int:
    """Validate the lake, rebuild the marts, retrain and verify the output. Exits with 1 if a check fails."""
    retry_delay = timedelta(seconds=options.retry_seconds)
    job = DailyRefresh(
        spark,
        options.clock,
        options.events,
        options.output,
        None,
        retry_delay,
        options.namespace,
    )
    report = job.run()
    _show(report, options)
    return report.filter("status = 'failed'").count()


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill a topic, a lake and marts from captured producer output."""
    _show(backfill(read_feed(spark, options.feed), options.output), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of the lake, partitioned by date."""
    compacted = compact_lake(
        spark, options.events, options.output, options.file_rows, options.file_bytes
    )
    _show(build_partition_report(compacted), options)


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a topic into a deduplicated listens table, bootstrapped from the lake on the first run."""
    listens = MergedListens(spark, options.output)
    if not listens.table.folders():
        listens.rebuild(read_events(spark, options.events))
    listens.merge(_build_topic(options).read(spark))


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Repair an hourly mart with messages missing from the lake. The first run builds the mart from the lake."""
    hourly_mart = RepairableHours(spark, options.output)
    events = read_dated_events(spark, options.events)
    if not hourly_mart.table.folders():
        hourly_mart.rebuild(events)
    hourly_mart.repair(events, _build_topic(options).read(spark), options.lake_end)


def _page(spark: SparkSession, options: Namespace) -> None:
    """Show a dashboard page built from the lake and the daily job's output."""
    snapshot = get_snapshot_table(spark, f"{options.output}/{SNAPSHOT_PREFIX}")

    def read_mart(name: str) -> DataFrame:
        return marts.get_mart_table(spark, options.output, name).read()

    if options.page == "overview":
        page_df = dashboard.overview(
            staging.fct_listens(read_events(spark, options.events))
        )
    elif options.page == "artists":
        page_df = dashboard.top_artists(read_mart(marts.ARTISTS_MART))
    elif options.page == "trends":
        page_df = dashboard.hourly_series(read_mart(marts.HOURLY_MART))
    elif options.page == "areas":
        page_df = dashboard.top_locations(read_mart(marts.LOCATIONS_MART))
    elif options.user is None:
        page_df = dashboard.recommended_users(snapshot.read())
    else:
        page_df = dashboard.user_recommendations(snapshot.read(), options.user)
    _show(page_df, options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result_df = discover_queries()[options.name](spark, options.data)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        _show(result_df, options)


_PATH_ARGUMENT_HELP = {
    "feed": "text files of producer output",
    "topic": "a topic folder or, with --kafka, a topic name",
    "lake": "the lake's root folder",
    "events": "the lake's data folder",
    "checkpoint": "the job's checkpoint folder",
    "output": "the job's output folder",
    "play-counts": "the stored play-count mart",
    "snapshot": "the stored recommendation snapshot",
    "snapshot-files": "Parquet files of recommendations",
    "model": "the folder of an exported model",
    "data": "a folder of NAME.parquet tables",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinlake", description="Listening analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--s3-endpoint", help="the S3-compatible store behind s3a:// paths"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
            )
        if "topic" in path_args:
            subparser.add_argument(
                "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
            )
        if "checkpoint" in path_args:
            subparser.add_argument(
                "--catch-up",
                action="store_true",
                help="end once the topic is worked through",
            )
            subparser.add_argument(
                "--batch-cap",
                type=int,
                help=f"most messages per batch (live: {LIVE.batch_cap})",
            )
            subparser.add_argument(
                "--interval", default=LIVE.interval, help="time between live batches"
            )
        if "play-counts" in path_args:
            for setting in ("rank", "iterations", "regularisation", "alpha", "blocks"):
                default = getattr(AlsSettings, setting)
                subparser.add_argument(
                    f"--{setting}", type=type(default), default=default
                )
        return subparser

    add_command("publish", _publish, "feed", "topic")
    ingest_parser = add_command("ingest", _ingest, "topic", "lake", "checkpoint")
    ingest_parser.add_argument(
        "--quarantine", help="set invalid messages aside in this folder"
    )
    ingest_parser.add_argument(
        "--no-preview",
        action="store_true",
        help="do not log the first rows of each batch",
    )
    add_command("declare", _declare, "events", "snapshot-files").add_argument(
        "--namespace", default=NAMESPACE
    )
    refresh_parser = add_command("refresh", _refresh, "events", "output")
    refresh_parser.add_argument(
        "--keep-anonymous",
        action="store_true",
        help="count plays without a user as one user",
    )
    refresh_parser.add_argument("--namespace", default=NAMESPACE)
    train_parser = add_command("train", _train, "play-counts", "snapshot")
    train_parser.add_argument("--namespace", default=NAMESPACE)
    train_parser.add_argument(
        "--main-artist-only", action="store_true", help="list each title once"
    )
    release_parser = add_command("release", _release, "snapshot-files", "snapshot")
    release_parser.add_argument(
        "--max-turnover",
        type=float,
        default=MAX_TURNOVER,
        help="the share of titles that may change",
    )
    add_command("roll-back", _roll_back, "snapshot")
    add_command("erase", _erase, "data", "output")
    add_command("export", _export, "play-counts", "model")
    score_parser = add_command("score", _score, "model", "output")
    score_parser.add_argument(
        "--unheard-in",
        metavar="PLAY_COUNTS",
        help="leave out the titles heard according to this mart",
    )
    daily_parser = add_command("daily", _daily, "events", "output")
    daily_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="an ISO time",
    )
    daily_parser.add_argument(
        "--retry-seconds", type=float, default=RETRY_DELAY.total_seconds()
    )
    daily_parser.add_argument("--namespace", default=NAMESPACE)
    page_parser = add_command("page", _page, "events", "output")
    page_parser.add_argument(
        "page", choices=["overview", "artists", "trends", "areas", "for-you"]
    )
    page_parser.add_argument(
        "--user", help="whose list the for-you page shows; without it, who has a list"
    )
    add_command("backfill", _backfill, "feed", "output")
    compact_parser = add_command("compact", _compact, "events", "output")
    compact_parser.add_argument("--file-rows", type=int, default=MAX_FILE_ROWS)
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=MAX_FILE_BYTES,
        help="a file's size before compression",
    )
    add_command("merge", _merge, "events", "topic", "output")
    repair_parser = add_command("repair", _repair, "events", "topic", "output")
    repair_parser.add_argument(
        "--lake-end",
        type=datetime.fromisoformat,
        required=True,
        help="the ISO time the lake ends at",
    )
    add_command("live", _live, "topic", "output", "checkpoint").add_argument(
        "job", choices=LIVE_JOBS
    )
    add_command(
        "live-uptake", _live_uptake, "topic", "snapshot", "output", "checkpoint"
    )
    add_command("live-lists", _live_lists, "topic", "model", "output", "checkpoint")
    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("spinlake").setLevel(logging.INFO)
    settings = build_local_settings(options.local) if options.local else {}
    if options.s3_endpoint:
        settings |= build_object_store_settings(options.s3_endpoint)
    settings |= dict(setting.split("=", 1) for setting in options.conf)
    return options.action(build_session(settings=settings), options) or 0
