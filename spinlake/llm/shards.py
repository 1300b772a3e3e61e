"""Split rows into contiguous, size-balanced shards using global prefix sums and only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    spark_partition_id,
)

from spinlake.llm.corpus import document_key, pack_row, unpack_rows, text_or_empty
from spinlake.workspace import materialize


def stored_size() -> Column:
    """Return the byte length of a document's text, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Add each row's ``size``, its zero-based ``shard`` and its ``slot``, a gapless zero-based index in that shard.

    Rows are sorted by ``order_by`` (by default ``doc_id``, nulls last, then a hash of the text). The total size is
    split into equal ranges, and each row goes to the range containing its midpoint. A shard's size differs from the
    mean by at most the size of the largest row, so a row larger than the mean can leave a shard empty. ``size``
    defaults to ``stored_size``; nulls and values below 1 count as 1. Duplicate rows each get their own slot, and
    empty input gives empty output. The three columns overwrite any of the same name.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_size = greatest(stored_size() if size is None else size.cast("long"), lit(1))
    sort_keys = {
        f"order_{i}": key for i, key in enumerate(order_by or [document_key()])
    }
    # Use the input partition id as the last sort key, so that range partitioning can split many identical rows.
    sized_df = df.select(
        pack_row(),
        row_size.alias("size"),
        *[key.alias(name) for name, key in sort_keys.items()],
        spark_partition_id().alias("origin"),
    )
    sorted_df = sized_df.orderBy(*map(asc_nulls_last, sort_keys), "origin")
    indexed_df = materialize(
        sorted_df.selectExpr(
            "row",
            "size",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS place",
        )
    )

    # Both broadcast tables are small: one row per partition for the offsets, and one per shard for the shard starts.
    window = (
        Window.partitionBy("part")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumsum_df = indexed_df.withColumn("through", F.sum("size").over(window)).join(
        broadcast(_compute_partition_offsets(indexed_df)), "part"
    )
    twice_midpoint = "cast(2 * (bytes_before + through) - size AS decimal(27))"
    sharded_df = cumsum_df.selectExpr(
        "row",
        "size",
        f"int({twice_midpoint} * {num_shards} div (2 * total)) AS shard",
        "place + to_number AS number",
    )
    shard_starts = sharded_df.groupBy("shard").agg(
        F.min("number").alias("first_number")
    )
    result_df = sharded_df.join(broadcast(shard_starts), "shard").withColumn(
        "slot", expr("number - first_number")
    )
    return unpack_rows(result_df, "size", "shard", "slot")


def write_shards(docs: DataFrame, num_shards: int, path: str) -> None:
    """Write the documents and their slots to the new folder ``path`` as Parquet, partitioned by ``shard``."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _compute_partition_offsets(indexed_df: DataFrame) -> DataFrame:
    partition_totals = indexed_df.groupBy("part").agg(
        F.sum("size").alias("bytes"),
        count("*").alias("members"),
        F.min("place").alias("first_place"),
    )
    return partition_totals.selectExpr(
        "part",
        "sum(bytes) OVER (ORDER BY part) - bytes AS bytes_before",
        "sum(members) OVER (ORDER BY part) - members - first_place AS to_number",
        "sum(bytes) OVER () AS total",
    )
