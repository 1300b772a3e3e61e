"""Catalog tables that expose the lake's files to SQL users and tools."""

import logging
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spinlake.functions.values import default_sql
from spinlake.schemas import EVENTS, RECOMMENDATIONS
from spinlake.sources.folders import Folder
from spinlake.workspace import new_folder

log = logging.getLogger(__name__)

NAMESPACE = "listening"

# Registering a table takes several statements, which must not interleave with those of jobs in other threads.
CATALOG_LOCK = threading.RLock()


def generate_namespace(prefix: str) -> str:
    """Return a unique namespace name, to isolate test runs from production tables."""
    return f"{prefix}_{uuid.uuid4().hex}"


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: StructType, namespace: str
) -> str:
    """Create or replace the external Parquet table ``namespace.name`` at ``path`` and return its qualified name."""
    if not (namespace.isidentifier() and name.isidentifier()):
        raise ValueError(f"{namespace}.{name} is not a plain table name.")
    table = f"{namespace}.{name}"
    with CATALOG_LOCK:
        if not spark.catalog.databaseExists(namespace):
            location = (
                Folder(spark, new_folder(spark, "namespace")).uri().replace("'", r"\'")
            )
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'"
            )
        if spark.catalog.tableExists(table):
            if spark.catalog.getTable(table).tableType != "EXTERNAL":
                raise ValueError(
                    f"{table} is not an external table; dropping it would delete its data."
                )
            spark.sql(f"DROP TABLE {table}")
        spark.catalog.createTable(
            table, path=Folder(spark, path).uri(), source="parquet", schema=schema
        )
    return table


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType, namespace: str
) -> DataFrame:
    """Register the external table ``name_files`` and a view ``name`` that fills its nulls. Return the view."""
    view = f"{namespace}.{name}"
    with CATALOG_LOCK:
        table = register_external_table(spark, f"{name}_files", path, schema, namespace)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(map(default_sql, schema))} FROM {table}"
        )
        return spark.table(view)


def refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table or view. Without a refresh, the session reuses its cached file listing."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_events(
    spark: SparkSession, lake_path: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register the ``events`` table over a lake's data directory."""
    return register_table(spark, "events", lake_path, EVENTS, namespace)


def register_recommendations(
    spark: SparkSession, snapshot_path: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register the ``recommendations`` table over a snapshot's files."""
    return register_table(
        spark, "recommendations", snapshot_path, RECOMMENDATIONS, namespace
    )


def set_up_tables(
    spark: SparkSession, lake_path: str, snapshot_path: str, namespace: str = NAMESPACE
) -> DataFrame:
    """Register both tables, log the event count and five sample rows, and return the events table."""
    register_recommendations(spark, snapshot_path, namespace)
    events = register_events(spark, lake_path, namespace)
    sample = events.select("ts", "artist", "song", "first_name").take(5)
    log.info("%s.events shows %d rows, such as %s", namespace, events.count(), sample)
    return events
