"""Decoding of JSON messages from producers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    explode,
    from_json,
    inline,
    regexp_replace,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from spinlake.schemas import EVENTS, to_json_field_name

CORRUPT_RECORD_COLUMN = "_faulty"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}


def message_text() -> Column:
    """Return ``msg_value`` as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def _parse_json(text: Column, columns: Sequence[str]) -> Column:
    fields = [
        StructField(to_json_field_name(column), EVENTS[column].dataType)
        for column in columns
    ]
    return from_json(
        text,
        StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]),
        _STRICT_JSON_OPTIONS,
    )


def _may_be_reformatted_number(text: Column) -> Column:
    """Check whether ``text`` may be a number reformatted by the JSON parser, e.g. 1.50 to 1.5 or -0 to 0."""
    # Most values start with a letter, so the comparison short-circuits the much slower regex.
    return (text < ":") & text.rlike(r'^(-?\d++\.\d++(E-?\d++)?|0|"?-?Infinity"?)\z')


def _preserve_number_literals(struct_column: str, columns: Sequence[str]) -> Column:
    """Return ``struct_column`` with the original formatting of numeric literals restored in its string fields.

    Only the rare messages that may be affected are reparsed, with those literals quoted.
    """
    string_fields = [
        to_json_field_name(column)
        for column in columns
        if EVENTS[column].dataType == StringType()
    ]
    needs_reparse = exists(
        array(*[f"{struct_column}.{name}" for name in string_fields]),
        _may_be_reformatted_number,
    )
    quoted_json = regexp_replace(
        message_text(),
        rf'("(?:{"|".join(string_fields)})"\s*:\s*)(-?\d[\d.eE+-]*)',
        '$1"$2"',
    )
    return when(needs_reparse, _parse_json(quoted_json, columns)).otherwise(
        col(struct_column)
    )


def is_json_object() -> Column:
    """Check whether ``msg_value`` is a UTF-8 JSON object, regardless of its fields."""
    parsed = _parse_json(message_text(), [])
    return parsed.isNotNull() & parsed[CORRUPT_RECORD_COLUMN].isNull()


def decode_events(
    messages: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    flag_corrupt: bool = False,
) -> DataFrame:
    """Decode each message into one row: the message columns in ``keep``, then the event ``columns`` (default: all).

    A missing or mistyped field becomes null without affecting the others; a malformed message yields null for every
    event field. With ``flag_corrupt``, ``CORRUPT_RECORD_COLUMN`` is appended and is non-null for messages that are
    malformed or have a mistyped field.
    """
    columns = columns or EVENTS.names
    # Use generators (explode, inline) so each message is parsed once. With a plain projection, predicate pushdown
    # would make every filter parse the message again.
    parsed_df = messages.withColumn(
        "_parsed", explode(array(_parse_json(message_text(), columns)))
    )
    events = parsed_df.select(
        *keep, inline(array(_preserve_number_literals("_parsed", columns)))
    )
    events = events.toDF(*keep, *columns, CORRUPT_RECORD_COLUMN)
    return events if flag_corrupt else events.drop(CORRUPT_RECORD_COLUMN)
