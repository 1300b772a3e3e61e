"""Skew-resistant equi-joins that can split a single join key across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from spinlake.workspace import materialize

TILE_COLUMNS = ["_tile_row", "_tile_column"]


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits hot
    keys across tasks. Skew splitting requires that both sides come directly from a shuffle and that no other operator
    relies on the join's partitioning. A regular join against an aggregate on the same key breaks that requirement,
    but a null-safe join always meets it, because its partitioning differs from that of any aggregation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salt_into_tiles(
    left: DataFrame, right: DataFrame, key: str, size: int
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a many-to-many join, splitting hot keys into tiles of about ``size`` rows per side.

    Each matching pair of rows falls in exactly one tile, identified by ``key`` and ``TILE_COLUMNS``. Only hot keys
    are replicated. Both inputs must have distinct rows. They are read twice, so they should be cheap to compute.
    """
    tagged_keys = left.select(key, lit(True).alias("_left")).unionByName(
        right.select(key, lit(False).alias("_left"))
    )
    tile_counts = materialize(
        tagged_keys.groupBy(key)
        .agg(
            expr(f"int(ceil(count_if(_left) / {size})) AS _rows"),
            expr(f"int(ceil(count_if(NOT _left) / {size})) AS _columns"),
        )
        .filter("_rows > 1 OR _columns > 1")
    )

    def add_salt(
        df: DataFrame, hashed_axis: tuple[str, str], replicated_axis: tuple[str, str]
    ) -> DataFrame:
        return lookup_join(df, tile_counts, key, "left").select(
            *df.columns,
            expr(
                f"pmod(hash({', '.join(df.columns)}), greatest({hashed_axis[0]}, 1)) AS {hashed_axis[1]}"
            ),
            expr(
                f"explode(sequence(0, greatest({replicated_axis[0]}, 1) - 1)) AS {replicated_axis[1]}"
            ),
        )

    row_axis, column_axis = zip(["_rows", "_columns"], TILE_COLUMNS)
    return add_salt(left, row_axis, column_axis), add_salt(right, column_axis, row_axis)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size: int = 1000
) -> DataFrame:
    """Inner join on a key that is skewed on both sides. Each tile yields at most about ``size`` squared rows."""
    left, right = salt_into_tiles(left, right, key, size)
    return (
        repartition_by_keys(left, key, *TILE_COLUMNS)
        .join(right, [key, *TILE_COLUMNS])
        .drop(*TILE_COLUMNS)
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a stage that is expensive relative to its input size.

    AQE would coalesce a planner-inserted shuffle into a few partitions because of its small size.
    """
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)
