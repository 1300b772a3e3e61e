"""Run the multi-step jobs on a data directory. Each run writes to a new path in the shared working directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spinlake.plans.backfill import backfill
from spinlake.plans.compaction import compact_lake, build_partition_report
from spinlake.plans.cycle import run_cycle
from spinlake.plans.daily import DailyRefresh
from spinlake.plans.erasure import get_cancelled_accounts, erase_accounts
from spinlake.plans.refresh import refresh_models
from spinlake.quality.gates import count_relation_rows
from spinlake.sources.catalog import generate_namespace, set_up_tables
from spinlake.sources.dataset import LAKE_END, Dataset, read_dated_events
from spinlake.workspace import new_folder


def lake_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the events and recommendations tables, and return all events from the catalog table.

    Both are external tables over the existing files, so this is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    return set_up_tables(
        spark, dataset.path("lake_events"), dataset.path("rec_snapshot")
    )


def mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both views and all four marts, and return their row and listen counts.

    The listen count must match across all six.
    """
    lake_path = Dataset(spark, data_dir).path("lake_events")
    return count_relation_rows(
        refresh_models(spark, lake_path, new_folder(spark, "marts"))
    )


def daily_refresh(
    spark: SparkSession, data_dir: str, clock: datetime = LAKE_END
) -> DataFrame:
    """Run the daily job and return the status and observed count of each of its six steps.

    Failed steps are retried without a delay.
    """
    dataset = Dataset(spark, data_dir)
    output_dir = new_folder(spark, "daily")
    return DailyRefresh(
        spark,
        clock,
        dataset.path("lake_events"),
        output_dir,
        dataset.bucket_objects,
        timedelta(0),
    ).run()


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the top artists page from raw producer output.

    This runs every intermediate stage, as a backfill requires.
    """
    return backfill(
        Dataset(spark, data_dir).feed_lines(), new_folder(spark, "backfill")
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake into large files and return statistics for each date partition.

    Compaction lets readers open fewer files and prune partitions by date.
    """
    lake_path = Dataset(spark, data_dir).path("lake_events")
    return build_partition_report(
        compact_lake(spark, lake_path, new_folder(spark, "compacted"))
    )


def account_erasure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the tables containing user IDs without the cancelled accounts, and report erased and remaining counts.

    Row counts are reconciled to verify that no other data was lost.
    """
    dataset = Dataset(spark, data_dir)
    tables = {
        "lake_events": dataset.events(),
        "rec_snapshot": dataset.recommendations(),
        "rec_snapshot_prev": dataset.previous_recommendations(),
        "user_factors": dataset.user_factors(),
    }
    return erase_accounts(
        get_cancelled_accounts(tables["lake_events"]),
        tables,
        output or new_folder(spark, "erased"),
    )
