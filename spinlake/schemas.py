"""Explicit schemas for the tables shared between jobs. Input schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The lake stores timestamps as the raw strings that clients sent; the staging layer parses them.
EVENTS = _build_schema(
    ts=StringType(),
    user_id=StringType(),
    session_id=LongType(),
    page=StringType(),
    auth=StringType(),
    method=StringType(),
    status=IntegerType(),
    level=StringType(),
    item_in_session=IntegerType(),
    location=StringType(),
    user_agent=StringType(),
    last_name=StringType(),
    first_name=StringType(),
    registration=StringType(),
    gender=StringType(),
    artist=StringType(),
    song=StringType(),
    length=FloatType(),
)

FEED_LINES = _build_schema(line_id=LongType(), line_text=StringType())

MESSAGES = _build_schema(
    msg_offset=LongType(), msg_time=TimestampType(), msg_value=BinaryType()
)

BUCKET_OBJECTS = _build_schema(
    object_key=StringType(), size_bytes=LongType(), last_modified=TimestampType()
)

RECOMMENDATIONS = _build_schema(
    user_id=StringType(),
    rec_rank=IntegerType(),
    song=StringType(),
    artist=StringType(),
    score=FloatType(),
)

USER_FACTORS = _build_schema(
    user_idx=LongType(), user_id=StringType(), features=ArrayType(FloatType())
)

SONG_FACTORS = _build_schema(
    song_idx=LongType(), song=StringType(), features=ArrayType(FloatType())
)


def to_json_field_name(column: str) -> str:
    """Convert an event column name to the camelCase JSON field name that producers use."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
