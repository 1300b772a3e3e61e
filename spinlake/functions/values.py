"""Null defaults, display rounding and other scalar column helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    floor,
    lit,
    rint,
    substring_index,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

MAX_SONG_SECONDS = 86_400


def default_sql(field: StructField) -> str:
    """Return a select expression that coalesces null strings to '' and null numbers to 0. NaN is preserved."""
    quoted_name = f"`{field.name}`"
    if isinstance(field.dataType, StringType):
        return f"coalesce({quoted_name}, '') AS {quoted_name}"
    if isinstance(field.dataType, NumericType):
        return f"coalesce({quoted_name}, CAST(0 AS {field.dataType.simpleString()})) AS {quoted_name}"
    return quoted_name


def fill_null_defaults(df: DataFrame) -> DataFrame:
    """Replace null strings with '' and null numbers with 0."""
    return df.selectExpr(*map(default_sql, df.schema))


def round_two_decimals(value: Column) -> Column:
    """Round half to even at two decimal places, scaling in double precision first."""
    return rint(value.cast("double") * 100) / 100


def extract_city(location: Column | str) -> Column:
    """Return the substring before the first comma, without trimming."""
    return substring_index(location, ",", 1)


def play_duration_millis(length_seconds: Column) -> Column:
    """Return the song length in milliseconds, floored to whole seconds, or null unless between a second and a day."""
    return when(
        length_seconds.between(1, MAX_SONG_SECONDS), floor(length_seconds) * 1000
    )


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
