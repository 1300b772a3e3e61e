"""Queries that run the data quality gates and audits against a data directory."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spinlake.quality import gates, lake
from spinlake.sources.dataset import LAKE_END, Dataset
from spinlake.warehouse import marts, staging


def check_freshness(
    spark: SparkSession, data_dir: str, check_time: datetime = LAKE_END
) -> DataFrame:
    """Check that the lake has a file at most one day old, as of the check time and again one day later.

    Stalled ingestion must block the refresh, or stale data would be published as current.
    """
    return gates.freshness(
        Dataset(spark, data_dir).bucket_objects(),
        [check_time, check_time + timedelta(days=1)],
    )


def check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed count and status of each of the three table checks.

    Shows whether a refresh would pass without running one.
    """
    dataset = Dataset(spark, data_dir)
    return gates.run_table_checks(
        gates.read_catalog_events(spark, dataset.path("lake_events")),
        dataset.bucket_objects(),
    )


def check_mart_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five rows of each mart.

    A manual spot check can catch bad data that row counts would miss.
    """
    fact_df = staging.fct_listens(Dataset(spark, data_dir).events())
    return gates.sample_marts(
        {name: build_mart(fact_df) for name, build_mart in marts.MARTS.items()}
    )


def lake_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lake column: nulls, empty strings and zeros, distinct values and maximum string length.

    The events table coalesces nulls to '' and 0; the profile distinguishes them from stored values.
    """
    return lake.profile_columns(Dataset(spark, data_dir).events())


def event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs shared by multiple listens, with the cause of the duplication.

    Shows what deduplicating on the event ID would drop.
    """
    return lake.find_duplicate_event_ids(Dataset(spark, data_dir).events())


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artists, song titles and locations that are less frequent spellings of another value.

    The marts group by exact string match, so each variant lowers the play count of its canonical spelling.
    """
    return lake.spelling_variants(staging.listens(Dataset(spark, data_dir).events()))


def lake_file_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily lake file counts, small-file counts and the longest gap between writes.

    Many small files call for compaction, and a long gap indicates stalled ingestion.
    """
    return lake.summarize_file_health(Dataset(spark, data_dir).bucket_objects())
