"""A daily ingest and refresh cycle: readers see new data in views immediately, and in marts only after a rebuild."""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinlake.functions.messages import decode_events
from spinlake.plans.refresh import refresh_models
from spinlake.quality.gates import count_relation_rows
from spinlake.sources.folders import Folder
from spinlake.sources.served import UnmanagedFolderError
from spinlake.warehouse import marts, staging
from spinlake.workspace import create_small_df

REPORT_SCHEMA = "stage string, relation string, row_count bigint, listens bigint, listens_behind bigint"

# Each batch is committed atomically as a subdirectory named after its last offset.
_LANDING_DIR_PREFIX = "through="
_MIN_OFFSET = -(2**63)


def ingest_new_messages(
    messages: DataFrame, lake_path: str, initial_events: DataFrame
) -> None:
    """Decode and append messages past the last committed offset, seeding an empty lake with ``initial_events``."""
    spark = messages.sparkSession
    batch_dirs = [
        name for name in Folder(spark, lake_path).names() if not name.startswith("_")
    ]
    if not all(name.startswith(_LANDING_DIR_PREFIX) for name in batch_dirs):
        raise UnmanagedFolderError(
            f"{lake_path} is not empty, and was not written by this job."
        )

    def commit_batch(events: DataFrame, last_offset: int) -> None:
        staging_dir = Folder(spark, f"{lake_path}/_{uuid.uuid4().hex}")
        events.write.parquet(staging_dir.uri())
        staging_dir.move_to(
            Folder(spark, f"{lake_path}/{_LANDING_DIR_PREFIX}{last_offset}")
        )

    if not batch_dirs:
        commit_batch(initial_events, _MIN_OFFSET)
    committed_offset = max(
        (int(name.removeprefix(_LANDING_DIR_PREFIX)) for name in batch_dirs),
        default=_MIN_OFFSET,
    )
    new_messages = messages.filter(col("msg_offset") > committed_offset)
    if (last_offset := new_messages.agg(F.max("msg_offset")).first()[0]) is not None:
        commit_batch(decode_events(new_messages), last_offset)


def run_cycle(
    events: DataFrame,
    messages: DataFrame,
    lake_path: str,
    output_dir: str,
    namespace: str,
) -> DataFrame:
    """Publish a lake seeded with ``events``, ingest ``messages``, and report counts before and after a mart rebuild."""
    spark = events.sparkSession
    ingest_new_messages(messages.limit(0), lake_path, events)
    refresh_models(spark, lake_path, output_dir, namespace=namespace)
    ingest_new_messages(messages, lake_path, events)
    stage_counts = {"landed": _count_from_new_session(spark, namespace)}
    refresh_models(spark, lake_path, output_dir, namespace=namespace)
    stage_counts["refreshed"] = _count_from_new_session(spark, namespace)

    total_listens = next(
        row.listens
        for row in stage_counts["refreshed"]
        if row.relation == "fct_listens"
    )
    return create_small_df(
        spark,
        [
            (stage, *row, total_listens - row.listens)
            for stage in stage_counts
            for row in stage_counts[stage]
        ],
        REPORT_SCHEMA,
    )


def _count_from_new_session(spark: SparkSession, namespace: str) -> list[Row]:
    reader_session = spark.newSession()
    relations = {
        name: reader_session.table(f"{namespace}.{name}")
        for name in [*staging.VIEWS, *marts.MARTS]
    }
    return count_relation_rows(relations).collect()
