"""Turnover gate, release and rollback for the dashboard's recommendation snapshot."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from spinlake.functions.values import share
from spinlake.operators.ranking import with_group_row_number
from spinlake.recommend.snapshot import get_snapshot_table
from spinlake.schemas import RECOMMENDATIONS
from spinlake.sources.catalog import register_external_table, refresh_and_read
from spinlake.sources.served import expect_row_count
from spinlake.workspace import materialize

MAX_TURNOVER = 0.5


def turnover(
    old_snapshot: DataFrame, new_snapshot: DataFrame, max_turnover: float = MAX_TURNOVER
) -> DataFrame:
    """Count the songs ``kept``, ``added``, ``removed`` and ``moved`` per user between two snapshots.

    Each user's songs are deduplicated and ordered by best rank. ``turnover`` is the fraction of entries across both
    lists that appear in only one. The gate passes if overall turnover for users present in both snapshots is at most
    ``max_turnover``.
    """
    combined = old_snapshot.withColumn("is_new", lit(False)).unionByName(
        new_snapshot.withColumn("is_new", lit(True))
    )
    deduplicated = combined.groupBy("is_new", "user_id", "song").agg(
        F.min("rec_rank").alias("first_rank")
    )
    ranked = with_group_row_number(
        deduplicated, ["is_new", "user_id"], ["first_rank", "song"], "place"
    )
    rank_comparison = ranked.groupBy("user_id", "song").agg(
        expr("max(place) FILTER (WHERE NOT is_new) AS old"),
        expr("max(place) FILTER (WHERE is_new) AS new"),
    )
    user_changes = materialize(
        rank_comparison.groupBy("user_id").agg(
            expr(
                "CASE WHEN count(old) = 0 THEN 'new' WHEN count(new) = 0 THEN 'dropped' ELSE 'both' END AS status"
            ),
            expr("count(old, new) AS kept"),
            expr("count_if(old IS NULL) AS added"),
            expr("count_if(new IS NULL) AS removed"),
            expr("count_if(old != new) AS moved"),
        )
    )
    changed_count = expr("added + removed")
    total_count = expr("2 * kept + added + removed")
    (overall_turnover,) = (
        user_changes.filter("status = 'both'")
        .agg(share(F.sum(changed_count), F.sum(total_count)))
        .first()
    )
    return user_changes.withColumns(
        {
            "turnover": changed_count / total_count,
            "gate_passed": lit(overall_turnover <= max_turnover),
        }
    )


def release(snapshot: DataFrame, folder: str) -> None:
    """Publish ``snapshot`` to ``folder`` if the written row count matches. The previous version is retained."""
    table = get_snapshot_table(snapshot.sparkSession, folder)
    table.replace(
        snapshot.select(*RECOMMENDATIONS.names), expect_row_count(snapshot.count())
    )


def roll_back(spark: SparkSession, folder: str) -> None:
    """Restore the snapshot that was served from ``folder`` before the last release."""
    get_snapshot_table(spark, folder).roll_back()


def run_rollback_drill(
    old_snapshot: DataFrame, new_snapshot: DataFrame, folder: str, namespace: str
) -> DataFrame:
    """Release two snapshots, roll back, and return per-user summaries of what another session read at each stage."""
    spark = old_snapshot.sparkSession
    reader_session = spark.newSession()
    table_name = None
    stages = {
        "initial": partial(release, old_snapshot),
        "released": partial(release, new_snapshot),
        "rolled_back": partial(roll_back, spark),
    }
    summaries = []
    for stage_number, (stage, run_stage) in enumerate(stages.items(), start=1):
        run_stage(folder)
        table_name = table_name or register_external_table(
            spark, "served_recommendations", folder, RECOMMENDATIONS, namespace
        )
        served_df = refresh_and_read(reader_session, table_name)
        expect_row_count(served_df.count())(
            reader_session.read.schema(RECOMMENDATIONS).parquet(
                folder, recursiveFileLookup=True
            )
        )
        summary = served_df.groupBy(
            lit(stage_number).alias("stage_no"), lit(stage).alias("stage"), "user_id"
        ).agg(
            count("*").alias("list_rows"),
            count_distinct("song").alias("titles"),
            expr("min(struct(rec_rank, song, artist)).song AS top_song"),
            expr("min(struct(rec_rank, song, artist)).artist AS top_artist"),
        )
        summaries.append(materialize(summary))
    return reduce(DataFrame.unionByName, summaries)
