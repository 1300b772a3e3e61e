"""Shared helpers for reading document tables and preserving their input columns through an operator."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from spinlake.operators.joins import lookup_join


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def document_key() -> Column:
    """Build a composite key that identifies documents even when ids are null or duplicated.

    The key sorts by ``doc_id``, nulls last. Rows share a key only if both their id and text match.
    """
    doc_id = col("doc_id").cast("long")
    fields = [
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]
    return struct(*fields).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``key`` and ``text`` of each document."""
    return docs.select(document_key(), text_or_empty())


def schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    """Build a DDL output schema with the ``key`` field of ``df`` followed by ``columns_ddl``."""
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def pack_row() -> Column:
    """Pack all columns into one struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("row")


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Expand the ``pack_row`` struct and append ``extra_columns``, which replace any columns of the same name."""
    input_columns = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *[col("row")[name].alias(name) for name in input_columns], *extra_columns
    )


def exclude_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in ``keys_df``, using a left anti join."""
    return unpack_rows(
        lookup_join(
            docs.select(pack_row(), document_key()),
            keys_df.select("key"),
            "key",
            "left_anti",
        )
    )
