"""Streaming query lifecycle: startup, checkpoint validation, supervision and shutdown."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spinlake.sources.folders import Folder

POLL_SECONDS = 0.05

# Every micro-batch lists the source and sink metadata logs. By default these retain superseded entries for ten minutes,
# so back-to-back batches get progressively slower. Do not change the log compaction interval: readers and later runs
# cannot infer it from a short log, and would look for entries that do not exist.
_LOG_RETENTION_SETTINGS = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0s",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "15s",
    "spark.sql.streaming.minBatchesToRetain": "10",
}

# On a locally mounted file system, the default checkpoint manager spawns several processes per log entry rename.
_CHECKPOINT_MANAGER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class TriggerSettings:
    """The maximum number of messages per micro-batch and the trigger interval.

    Without an ``interval``, a job processes the messages available at startup and then stops (``availableNow``).
    """

    batch_cap: int | None = None
    interval: str | None = None


LIVE = TriggerSettings(batch_cap=5000, interval="1 minute")
CATCH_UP = TriggerSettings()


class CheckpointMismatchError(RuntimeError):
    """Raised when an output and its checkpoint are out of sync."""


def require_matching_checkpoint(
    spark: SparkSession, checkpoint: str, output: str, output_has_commits: bool
) -> None:
    """Raise if only one of an output and its checkpoint still exists. Either case would cause silent data loss."""
    if output_has_commits and not Folder(spark, f"{checkpoint}/offsets").names():
        raise CheckpointMismatchError(
            f"{output} has commits, but its checkpoint {checkpoint} is gone. Restore it, or use a new output."
        )
    if not output_has_commits and Folder(spark, f"{checkpoint}/commits").names():
        raise CheckpointMismatchError(
            f"{checkpoint} has commits, but its output {output} is gone. Restore it, or use a new checkpoint."
        )


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_settings: TriggerSettings
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint."""
    trigger = (
        {"processingTime": trigger_settings.interval}
        if trigger_settings.interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_parquet(
    df: DataFrame, path: str, checkpoint: str, trigger_settings: TriggerSettings
) -> StreamingQuery:
    """Append a stream to a Parquet directory exactly once. The sink's commit log hides uncommitted batches."""
    spark = df.sparkSession
    names = Folder(spark, path).names()
    if "_spark_metadata" not in names and any(
        name.endswith(".parquet") for name in names
    ):
        raise CheckpointMismatchError(
            f"{path} has files that no stream wrote, and a commit log would hide them."
        )
    log_entries = Folder(spark, f"{path}/_spark_metadata").names()
    require_matching_checkpoint(
        spark, checkpoint, path, any(name[0].isdigit() for name in log_entries)
    )
    return start(
        df.writeStream.format("parquet").option("path", path),
        checkpoint,
        trigger_settings,
    )


@contextmanager
def rapid_batches(spark: SparkSession, *folders: str) -> Iterator[None]:
    """Keep per-batch metadata overhead low and stable for queries that run in this context and log to ``folders``.

    Spark only reads these settings from the session. Any that are not already set are applied, then unset on exit.
    """
    is_local_fs = all(
        Folder(spark, folder).uri().startswith("file:") for folder in folders
    )
    settings = _LOG_RETENTION_SETTINGS | (
        _CHECKPOINT_MANAGER_SETTINGS if is_local_fs else {}
    )
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


@contextmanager
def all_or_none(queries: list[StreamingQuery]) -> Iterator[None]:
    """If the block raises, stop every query in the list at that point so the job is not left partially started."""
    try:
        yield
    except BaseException:
        for query in queries:
            query.stop()
        raise


def supervise(
    queries: Sequence[StreamingQuery], trigger_settings: TriggerSettings
) -> None:
    """Wait for a job's queries to terminate. If one fails, stop them all and raise its error.

    A live job also exits when any query is stopped. A catch-up job exits once all queries have finished.
    """
    running = list(queries)
    try:
        while running:
            terminated = [
                query for query in running if query.awaitTermination(POLL_SECONDS)
            ]
            if terminated and trigger_settings.interval:
                return
            running = [query for query in running if query not in terminated]
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def stop_after_first_batch(
    query: StreamingQuery, *other_queries: StreamingQuery
) -> None:
    """Wait until ``query`` commits a batch or goes idle, then stop it and ``other_queries``."""
    try:
        while query.lastProgress is None and not query.awaitTermination(POLL_SECONDS):
            if query.status["message"].startswith("Waiting"):
                break
    finally:
        for running_query in (query, *other_queries):
            running_query.stop()
