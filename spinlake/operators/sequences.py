"""Skew-resistant window operators over each key's ordered rows.

A window partitioned by user or session processes a shared account's whole history in one task. These operators
split each key's rows into slices of the first ordering column (one hour for timestamps), process each slice
independently, and resolve cross-slice dependencies using one summary row per slice.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    first,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
)

from spinlake.functions.clock import HOUR_MS, floor_to_multiple
from spinlake.workspace import materialize


def with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    slice_widths: Sequence[int] = (HOUR_MS,),
) -> DataFrame:
    """Add a lead column ``next_NAME`` for each of ``value_cols``, which is null on each key's last row.

    ``order_cols[0]`` must be a non-null integer column. Each of ``slice_widths`` must be a multiple of the previous
    one; multiple widths are needed only if a key can span millions of slices.
    """
    lead_cols = {name: f"next_{name}" for name in value_cols}
    # The last row of a slice represents it at the next level and carries the slice's first values.
    head_cols = {name: name for name in value_cols}
    resolved = []
    pending = df
    for level, width in enumerate(slice_widths):
        window = Window.partitionBy(
            *keys, floor_to_multiple(order_cols[0], width)
        ).orderBy(*order_cols)
        next_head_cols = {name: f"_head{level}_{name}" for name in value_cols}
        with_leads = pending.select(
            *df.columns,
            lead(order_cols[0]).over(window).alias("_follower"),
            *[
                lead(head_cols[name]).over(window).alias(lead_cols[name])
                for name in value_cols
            ],
            *[
                first(head_cols[name]).over(window).alias(next_head_cols[name])
                for name in value_cols
            ],
        )
        resolved.append(
            with_leads.filter("_follower IS NOT NULL").select(
                *df.columns, *lead_cols.values()
            )
        )
        pending, head_cols = with_leads.filter("_follower IS NULL"), next_head_cols

    window = Window.partitionBy(*keys).orderBy(order_cols[0])
    resolved.append(
        pending.select(
            *df.columns,
            *[
                lead(head_cols[name]).over(window).alias(lead_cols[name])
                for name in value_cols
            ],
        )
    )
    return reduce(DataFrame.unionByName, resolved)


def sum_by_asof_label(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    label_col: str,
    amount_cols: Sequence[str],
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Sum ``amount_cols`` by forward-filled label, equivalent to an as-of join followed by an aggregation.

    Each row has either a label or amounts. Amounts are attributed to the key's latest label at or before
    ``time_col``, with ties going to the greatest label. Amounts before a key's first label are excluded.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        time_col, asc_nulls_last(label_col)
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = df.withColumn("_slice", floor_to_multiple(time_col, slice_width)).select(
        *keys,
        "_slice",
        *amount_cols,
        col(label_col).isNull().alias("_has_amounts"),
        last(label_col, ignorenulls=True).over(running_window).alias(label_col),
        lead(time_col).over(slice_window).isNull().alias("_closes"),
    )
    in_slice = filled.filter(f"_has_amounts AND {label_col} IS NOT NULL").select(
        label_col, *amount_cols
    )

    slice_summaries = (
        filled.filter(f"_closes OR {label_col} IS NULL")
        .groupBy(*keys, "_slice")
        .agg(
            F.max(label_col).alias(label_col),
            *[
                expr(f"sum(if({label_col} IS NULL, {name}, NULL)) {name}")
                for name in amount_cols
            ],
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_slice = slice_summaries.select(
        last(label_col, ignorenulls=True).over(preceding_window).alias(label_col),
        *amount_cols,
    )
    cross_slice = cross_slice.filter(
        f"{label_col} IS NOT NULL AND {amount_cols[0]} IS NOT NULL"
    )
    return (
        in_slice.unionByName(cross_slice)
        .groupBy(label_col)
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    amount_col: str,
    slice_width: int = HOUR_MS,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``state_col`` into runs (gaps and islands).

    Times must be unique per key. Each run has a one-based ``run_no``, its state, ``run_start``, ``run_end`` (the next
    run's start, or null for the last run) and the sum of ``amount_col``.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    state_changed = coalesce(
        lag(state_col).over(slice_window) != col(state_col), lit(False)
    )
    partial_runs = materialize(
        df.withColumn("_slice", floor_to_multiple(time_col, slice_width))
        .withColumn("_piece", count_if(state_changed).over(slice_window))
        .groupBy(*keys, "_slice", "_piece", state_col)
        .agg(F.min(time_col).alias(time_col), F.sum(amount_col).alias(amount_col))
        .withColumn("_end", lead(time_col).over(slice_window))
    )

    key_window = Window.partitionBy(*keys).orderBy("_slice")
    starts_new_run = ~lag("_closing").over(key_window).eqNullSafe(col("_opening"))
    slice_summaries = (
        partial_runs.groupBy(*keys, "_slice")
        .agg(
            min_by(state_col, time_col).alias("_opening"),
            max_by(state_col, time_col).alias("_closing"),
            F.max("_piece").alias("_changes"),
            F.min(time_col).alias("_first"),
        )
        .withColumn("_new_runs", starts_new_run.cast("int") + col("_changes"))
        .select(
            *keys,
            "_slice",
            (F.sum("_new_runs").over(key_window) - col("_changes")).alias("_first_run"),
            lead("_first").over(key_window).alias("_next_slice"),
        )
    )
    return (
        partial_runs.join(slice_summaries, [*keys, "_slice"])
        .groupBy(*keys, expr("int(_first_run + _piece)").alias("run_no"), state_col)
        .agg(
            F.min(time_col).alias("run_start"),
            max_by(coalesce("_end", "_next_slice"), time_col).alias("run_end"),
            F.sum(amount_col).alias(amount_col),
        )
    )
