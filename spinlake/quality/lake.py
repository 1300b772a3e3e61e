"""Lake audits: column profiling, spelling variants, event ID uniqueness and file health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    count_if,
    desc,
    expr,
    first,
    length,
    lit,
    regexp_replace,
    trim,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import StringType

from spinlake.functions.clock import DAY_MS, utc_date
from spinlake.operators.sequences import with_next_values
from spinlake.warehouse import staging

SMALL_FILE_BYTES = 1 << 20


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the null, stored-default and distinct counts and maximum string length of each string or numeric column.

    All columns are profiled in one scan, as (column, value) counts that are partially aggregated before the shuffle.
    """
    string_flags = [isinstance(field.dataType, StringType) for field in df.schema]
    # Adding 0 normalizes negative zero.
    value_exprs = [
        f"`{name}`" if is_string else f"string(`{name}` + 0)"
        for name, is_string in zip(df.columns, string_flags)
    ]
    unpivoted = df.selectExpr(
        f"posexplode(array({', '.join(value_exprs)})) AS (position, value)"
    )
    placeholder_rows = df.sparkSession.range(
        0, len(value_exprs), numPartitions=1
    ).selectExpr("int(id) AS position", "string(NULL) AS value", "0L AS count")

    is_string = lit(string_flags)[col("position")]
    is_default = when(is_string, col("value") == "").otherwise(
        col("value").isin("0", "0.0")
    )
    profile = (
        unpivoted.groupBy("position", "value")
        .count()
        .unionByName(placeholder_rows)
        .groupBy("position")
        .agg(
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.sum(when(is_default, col("count")).otherwise(0)).alias("default_count"),
            count("value").alias("distinct_count"),
            F.max(when(is_string, length("value"))).alias("max_chars"),
        )
    )
    return profile.select(
        lit(df.columns)[col("position")].alias("column_name"), *profile.columns[1:]
    )


def find_duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Find event IDs shared by multiple listens and classify each as a replay, an ID collision or both."""
    by_variant = staging.listens(events).groupBy(
        "user_id", "ts", "session_id", "item_in_session", "artist", "song"
    )
    finding_sql = "CASE variants WHEN 1 THEN 'replay' WHEN listens THEN 'collision' ELSE 'both' END"
    return (
        by_variant.count()
        .groupBy(expr(staging.EVENT_ID_SQL).alias("event_id"))
        .agg(F.sum("count").alias("listens"), count("*").alias("variants"))
        .filter("listens > 1")
        .withColumn("finding", expr(finding_sql))
    )


def spelling_variants(
    listens: DataFrame, columns: Sequence[str] = ("artist", "song", "location")
) -> DataFrame:
    """Find each ``spelling`` that differs from a more frequent one only in case, whitespace, width or Unicode form.

    Spellings are aggregated first, so only distinct values are compared under the case-insensitive Unicode collation.
    """
    by_spelling = listens.unpivot([], list(columns), "field", "spelling").groupBy(
        "field", "spelling"
    )
    match_key = collate(trim(regexp_replace("spelling", r"(?U)\s+", " ")), "UNICODE_CI")
    variant_window = Window.partitionBy("field", match_key).orderBy(
        desc("plays"), "spelling"
    )
    canonical_columns = {
        f"usual_{name}": first(name).over(variant_window)
        for name in ("spelling", "plays")
    }
    return (
        by_spelling.agg(count("*").alias("plays"))
        .withColumns(canonical_columns)
        .filter("spelling != usual_spelling")
    )


def summarize_file_health(
    objects: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return daily lake file totals, counts of small and empty files, and the longest gap between writes."""
    files = objects.filter(col("object_key").rlike(r"^data/[^/]*\.parquet\z"))
    sum_columns = ["files", "total_bytes", "small_files", "empty_files"]
    # Gaps are measured in whole seconds, so files can be pre-aggregated per second before sorting.
    per_second_stats = (
        files.withColumn("micros", unix_micros("last_modified"))
        .groupBy((unix_seconds("last_modified") * 1000).alias("second_ms"))
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            count_if(col("size_bytes") < small_file_bytes).alias("small_files"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            F.min("micros").alias("earliest"),
            F.max("micros").alias("latest"),
        )
    )
    with_previous_write = with_next_values(
        per_second_stats.withColumn("age", -col("second_ms")),
        [],
        ["age"],
        ["latest"],
        [DAY_MS],
    )
    gap_seconds = expr(
        "coalesce((earliest - next_latest) div 1000000, if(files > 1, 0, NULL))"
    )
    return with_previous_write.groupBy(utc_date("second_ms").alias("write_date")).agg(
        *[F.sum(name).alias(name) for name in sum_columns],
        F.max(gap_seconds).alias("longest_wait_seconds"),
    )
