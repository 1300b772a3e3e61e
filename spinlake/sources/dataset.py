"""Readers for a data directory, which stores each table as a Parquet file or directory named ``NAME.parquet``."""

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinlake import schemas
from spinlake.sources.folders import Folder
from spinlake.sources.topics import FolderTopic

# Default reference times for queries: the end of the lake's data and the start of its last week. The latter is both
# the snapshot's publish time and the start of the backtest holdout period.
LAKE_END = datetime(2025, 4, 7, tzinfo=timezone.utc)
LAST_WEEK_START = LAKE_END - timedelta(days=7)


def read_events(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read events from a lake's data directory. If it is a streaming sink, only committed files are read."""
    return read_dated_events(spark, lake_path).select(*schemas.EVENTS.names)


def read_dated_events(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read events, keeping a compacted lake's ``event_date`` column to allow partition pruning."""
    return spark.read.schema(schemas.EVENTS).parquet(lake_path)


@dataclass(frozen=True)
class Dataset:
    """Reads each table in a data directory with its explicit schema."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def events(self) -> DataFrame:
        """Read the event lake."""
        return read_events(self.spark, self.path("lake_events"))

    def messages(self) -> DataFrame:
        """Read the messages retained in the event topic."""
        return self._read("topic_messages", schemas.MESSAGES)

    def topic(self) -> FolderTopic:
        """Return the retained messages as a topic for streaming reads."""
        if not Folder(self.spark, self.path("topic_messages")).exists():
            raise FileNotFoundError(self.path("topic_messages"))
        # A streaming source path must be a directory or a glob; the glob also matches a single file.
        return FolderTopic(self.path("{topic_messages}"))

    def feed_lines(self) -> DataFrame:
        """Read the captured producer output, including log lines."""
        return self._read("feed_lines", schemas.FEED_LINES)

    def bucket_objects(self) -> DataFrame:
        """Read the object listing of the lake's storage bucket."""
        return self._read("bucket_objects", schemas.BUCKET_OBJECTS)

    def recommendations(self) -> DataFrame:
        """Read the published recommendation snapshot."""
        return self._read("rec_snapshot", schemas.RECOMMENDATIONS)

    def previous_recommendations(self) -> DataFrame:
        """Read the previous recommendation snapshot."""
        return self._read("rec_snapshot_prev", schemas.RECOMMENDATIONS)

    def user_factors(self) -> DataFrame:
        """Read the saved model's user factors."""
        return self._read("user_factors", schemas.USER_FACTORS)

    def song_factors(self) -> DataFrame:
        """Read the saved model's song factors, one vector per title."""
        return self._read("song_factors", schemas.SONG_FACTORS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
