"""Top-k and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from spinlake.operators.joins import lookup_join
from spinlake.workspace import materialize

# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the high bits.
_POSITION_BITS = 33


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def with_global_index(
    df: DataFrame, order_cols: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive zero-based ``index_col``, ordered by ``order_cols``.

    The rows are range-sorted and materialized once, so the index is stable across actions. Only one count per
    partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_cols).withColumn(index_col, monotonically_increasing_id())
    )
    partition_expr = f"int(shiftright({index_col}, {_POSITION_BITS}))"
    row_counts = dict(sorted_df.groupBy(expr(partition_expr)).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return sorted_df.withColumn(
        index_col, expr(f"{offset_expr} + ({index_col} & {(1 << _POSITION_BITS) - 1})")
    )


def with_group_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Add a one-based row number within each group as ``rank_col``, for groups of any size."""
    indexed = with_global_index(df, [*group_cols, *order_cols], "_index")
    group_offsets = indexed.groupBy(*group_cols).agg(F.min("_index").alias("_start"))
    return lookup_join(indexed, group_offsets, group_cols).select(
        *df.columns, expr("int(_index - _start + 1)").alias(rank_col)
    )
