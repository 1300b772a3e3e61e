"""Kafka and file-backed message topics. Both stream ``schemas.MESSAGES`` rows, so jobs are source-agnostic."""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from spinlake.operators.ranking import with_global_index
from spinlake.schemas import MESSAGES
from spinlake.sources.folders import Folder
from spinlake.workspace import working_tables

# Split a large backlog into several micro-batches even without a batch cap, so a failure reprocesses only one.
UNCAPPED_BATCH_BYTES = 64 << 30

# Kafka offsets are per partition, so the partition id is shifted left by this many bits and added to make them unique.
PARTITION_SHIFT = 48


class Topic(Protocol):
    """An append-only message log that supports batch and streaming reads."""

    def publish(self, messages: DataFrame) -> None:
        """Append the messages, assigning them the topic's next offsets."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, spark: SparkSession, batch_cap: int | None = None) -> DataFrame:
        """Stream from the earliest offset, at most ``batch_cap`` messages per batch. Lost messages are skipped."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package in the session."""

    servers: str
    name: str

    def source_options(self, batch_cap: int | None = None) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if batch_cap:
            options["maxOffsetsPerTrigger"] = str(batch_cap)
        return options

    @staticmethod
    def to_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to the ``MESSAGES`` schema, with offsets that are unique across partitions."""
        offset = shiftleft(col("partition").cast("long"), PARTITION_SHIFT) + col(
            "offset"
        )
        return records.select(offset, "timestamp", "value").toDF(*MESSAGES.names)

    def publish(self, messages: DataFrame) -> None:
        writer = messages.select(col("msg_value").alias("value")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, spark.read, None)

    def stream(self, spark: SparkSession, batch_cap: int | None = None) -> DataFrame:
        return self._load(spark, spark.readStream, batch_cap)

    def _load(self, spark: SparkSession, reader, batch_cap: int | None) -> DataFrame:
        # Without minPartitions, a single-partition topic would be decoded by a single task.
        reader = reader.format("kafka").option(
            "minPartitions", spark.sparkContext.defaultParallelism
        )
        return self.to_messages(reader.options(**self.source_options(batch_cap)).load())


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory instead of a broker, for backfills and replays.

    Supports one publisher at a time, which writes at most ``segment_messages`` messages per file. Streaming reads
    also include the files' ``further_columns``.
    """

    path: str
    segment_messages: int = 1_000_000
    further_columns: tuple[StructField, ...] = ()

    @working_tables()
    def publish(self, messages: DataFrame, once_as: str | None = None) -> None:
        """Append the messages in order. ``once_as`` is an idempotency key: publishing with it again is a no-op."""
        spark = messages.sparkSession
        topic_dir = Folder(spark, self.path)
        if once_as and topic_dir.holds(once_as):
            return
        max_offset = (
            self.read(spark).agg(F.max("msg_offset")).first()[0]
            if topic_dir.exists()
            else None
        )
        offset = col("number") + (0 if max_offset is None else max_offset + 1)
        self.restore(
            with_global_index(messages, ["msg_offset"], "number").withColumn(
                "msg_offset", offset
            ),
            once_as,
        )

    def restore(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append the messages atomically, preserving their existing offsets."""
        spark = messages.sparkSession
        write_id = uuid.uuid4().hex
        tmp_dir = Folder(spark, f"{self.path}/_{write_id}")
        messages.select(*MESSAGES.names).write.option(
            "maxRecordsPerFile", self.segment_messages
        ).parquet(tmp_dir.uri())
        tmp_dir.move_to(Folder(spark, f"{self.path}/{batch_name or write_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGES).parquet(self.path, recursiveFileLookup=True)

    def stream(self, spark: SparkSession, batch_cap: int | None = None) -> DataFrame:
        if batch_cap:
            raise ValueError(
                "A folder is streamed in whole files; streaming.segments.subscribe can keep a cap."
            )
        return (
            self._reader(spark)
            .option("maxBytesPerTrigger", UNCAPPED_BATCH_BYTES)
            .parquet(self.path)
        )

    def stream_file_by_file(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, one file per micro-batch."""
        return self._reader(spark).option("maxFilesPerTrigger", 1).parquet(self.path)

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        schema = StructType([*MESSAGES, *self.further_columns])
        return spark.readStream.schema(schema).options(
            ignoreMissingFiles=True, recursiveFileLookup=True
        )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read text files of producer output into ``line_text``, assigning each line a unique ``line_id``."""
    lines = spark.read.text(path)
    return lines.select(
        monotonically_increasing_id().alias("line_id"), col("value").alias("line_text")
    )


def extract_feed_messages(lines: DataFrame) -> DataFrame:
    """Convert lines that start a JSON object to messages, payload unchanged. The rest are dropped as producer logs."""
    return lines.filter(col("line_text").startswith("{")).select(
        col("line_id").alias("msg_offset"),
        current_timestamp().alias("msg_time"),
        col("line_text").cast("binary").alias("msg_value"),
    )
