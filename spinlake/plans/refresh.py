"""Transformation job that builds both staging views and all four marts from the lake."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spinlake.schemas import EVENTS
from spinlake.sources.catalog import CATALOG_LOCK, NAMESPACE, register_external_table
from spinlake.sources.dataset import read_events
from spinlake.warehouse import marts, staging
from spinlake.workspace import run_concurrently


def refresh_models(
    spark: SparkSession,
    lake: str,
    output: str,
    keep_anonymous: bool = False,
    namespace: str = NAMESPACE,
) -> dict[str, DataFrame]:
    """Publish the staging views over ``lake``, rebuild the marts in ``output``, and return all six keyed by name.

    All six are registered in the catalog under ``namespace`` so other sessions can query them. The returned DataFrames
    share one file listing of the lake, so they stay consistent during concurrent ingestion. Each mart scans only the
    columns it needs, which is cheaper than materializing a shared fact table.
    """
    events = read_events(spark, lake)
    views = {
        name: staging.publish_view(name, events, keep_anonymous)
        for name in staging.VIEWS
    }

    def register_views() -> None:
        with CATALOG_LOCK:
            source_table = register_external_table(
                spark, "events_files", lake, EVENTS, namespace
            )
            for name in staging.VIEWS:
                view_sql = staging.build_view_sql(name, source_table, keep_anonymous)
                spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {view_sql}")

    def publish_mart(name: str) -> DataFrame:
        mart_df = marts.rebuild(name, views["fct_listens"], output)
        register_external_table(
            spark,
            name,
            marts.get_mart_table(spark, output, name).path,
            mart_df.schema,
            namespace,
        )
        return mart_df

    *mart_dfs, _ = run_concurrently(
        spark,
        [*(partial(publish_mart, name) for name in marts.MARTS), register_views],
        threads=5,
    )
    return views | dict(zip(marts.MARTS, mart_dfs))
