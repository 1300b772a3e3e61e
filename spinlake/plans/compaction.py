"""Compact the small, unpartitioned files written by ingestion into a date-partitioned copy with large files."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count_if,
    expr,
    lit,
    octet_length,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.types import StringType

from spinlake.functions.clock import parse_millis, utc_date
from spinlake.schemas import EVENTS
from spinlake.sources.dataset import read_events
from spinlake.sources.served import ServedTable, expect_row_count
from spinlake.warehouse import staging
from spinlake.workspace import create_small_df

MAX_FILE_ROWS = 10_000_000

# Maximum uncompressed size of a file, which is the amount of data its task has to fetch and sort.
MAX_FILE_BYTES = 1 << 30

# Rows are assigned to files by hash, so leave headroom to avoid small overflow files.
_FILL_FACTOR = 0.9

# Low-volume dates are packed into one task, up to this fraction of a full file.
_SHARED_TASK_FILL_FACTOR = 0.1


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    target_path: str,
    file_rows: int = MAX_FILE_ROWS,
    file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Overwrite ``target_path`` with a copy of ``lake_path`` partitioned by ``event_date``, and return the copy.

    Each date is split into files of at most ``file_rows`` rows and about ``file_bytes`` uncompressed bytes. Files are
    written in parallel, so high-volume dates do not cause stragglers. Each large file gets its own task. The copy
    is published only if its row count matches the source.
    """
    # Hashing the file path and row index distributes even duplicate rows, and is deterministic across task retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    events = read_events(spark, lake_path).withColumns(
        {"event_date": utc_date(parse_millis("ts")), "place": position_hash}
    )
    # 13-digit millisecond timestamps span fewer than 116,000 dates, which bounds this collect and the broadcast.
    date_stats = (
        events.groupBy("event_date")
        .agg(F.count("*"), F.sum(_estimate_row_bytes()))
        .collect()
    )
    total_rows = sum(count for _, count, _ in date_stats)

    loads = {
        day: max(count / file_rows, size / file_bytes)
        for day, count, size in date_stats
    }
    max_shared_load = min(
        _SHARED_TASK_FILL_FACTOR,
        sum(loads.values()) / (4 * spark.sparkContext.defaultParallelism),
    )
    assignments, num_tasks = _assign_tasks(loads, max_shared_load)
    assignments_df = create_small_df(
        spark, assignments, "date date, first_task int, files int"
    )
    task_id = expr("int(first_task + pmod(place, files))")
    repartitioned = events.join(
        broadcast(assignments_df), expr("event_date <=> date")
    ).repartitionById(max(num_tasks, 1), task_id)
    table = ServedTable(spark, target_path)
    output_df = repartitioned.select(*EVENTS.names, "event_date")
    table.replace(
        output_df,
        expect_row_count(total_rows),
        partitionBy="event_date",
        maxRecordsPerFile=file_rows,
    )
    return table.read()


def _estimate_row_bytes() -> Column:
    """Estimate an event's in-memory size as the bytes of its strings plus 8 bytes per column."""
    string_cols = [field.name for field in EVENTS if field.dataType == StringType()]
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in string_cols),
        lit(8 * len(EVENTS)).cast("long"),
    )


def _assign_tasks(
    loads: Mapping[date | None, float], max_shared_load: float
) -> tuple[list[tuple], int]:
    """Return ``(date, first task, file count)`` assignments and the total task count.

    Each of a date's files goes to a different task. Loads are measured in full files. Hash partitioning would leave
    some tasks idle and give others several large files.
    """
    assignments = []
    num_tasks = 0
    remaining_capacity = 0.0
    for day, load in sorted(loads.items(), key=lambda item: item[1]):
        num_files = math.ceil(load / _FILL_FACTOR)
        if load > remaining_capacity:
            num_tasks = num_tasks + num_files
            remaining_capacity = max_shared_load
        assignments.append((day, num_tasks - num_files, num_files))
        remaining_capacity -= load
    return assignments, num_tasks


def build_partition_report(compacted: DataFrame) -> DataFrame:
    """Return the row count, listen count and time range of each date partition."""
    return (
        staging.add_time_ms(compacted)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_rows"),
            count_if(staging.is_play() & staging.has_user()).alias("listens"),
            timestamp_millis(F.min("time_ms")).alias("first_time"),
            timestamp_millis(F.max("time_ms")).alias("last_time"),
        )
    )
