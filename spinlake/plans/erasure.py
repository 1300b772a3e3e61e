"""Erase cancelled accounts from every table containing user IDs, and report audit counts."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, when

from spinlake.operators.joins import lookup_join
from spinlake.sources.served import ServedTable, expect_row_count
from spinlake.warehouse import staging
from spinlake.workspace import (
    run_concurrently,
    materialize,
    create_small_df,
    working_tables,
)

REPORT_SCHEMA = "table_name string, rows_before long, rows_erased long, users_erased long, rows_after long, users_after long"


def get_cancelled_accounts(events: DataFrame) -> DataFrame:
    """Return each ``user_id`` with a cancellation event, regardless of later activity."""
    return (
        events.filter(staging.has_user() & (col("page") == "Cancel"))
        .select("user_id")
        .distinct()
    )


@working_tables()
def erase_accounts(
    accounts: DataFrame, tables: Mapping[str, DataFrame], output: str
) -> DataFrame:
    """Overwrite the copies of ``tables`` in ``output``, excluding rows that belong to ``accounts``.

    A copy is published only if it has no rows for those accounts and retains all others. The sources are not modified.
    """
    spark = accounts.sparkSession
    erased_accounts = materialize(
        accounts.selectExpr("user_id", "true AS is_erased").distinct()
    )

    def count_users(condition: Column) -> Column:
        return count_distinct(when(condition, col("user_id")))

    def erase_from_table(name: str) -> tuple:
        flagged = lookup_join(tables[name], erased_accounts, "user_id", "left")
        counts_before = flagged.agg(
            count("*"), count("is_erased"), count_users(col("is_erased"))
        ).first()

        def validate_erasure(output_df: DataFrame) -> None:
            expect_row_count(counts_before[0] - counts_before[1])(output_df)
            if (
                not output_df.select("user_id")
                .distinct()
                .join(erased_accounts, "user_id")
                .isEmpty()
            ):
                raise RuntimeError(
                    f"The new copy of {name} still has a row of an erased account."
                )

        table = ServedTable(spark, f"{output}/{name}")
        table.replace(
            flagged.filter("is_erased IS NULL").drop("is_erased"), validate_erasure
        )
        return (
            name,
            *counts_before,
            *table.read().agg(count("*"), count_users(staging.has_user())).first(),
        )

    return create_small_df(
        spark,
        run_concurrently(spark, [partial(erase_from_table, name) for name in tables]),
        REPORT_SCHEMA,
    )
