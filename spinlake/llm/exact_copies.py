"""Exact deduplication using a three-stage aggregation that avoids skew when one text dominates the corpus.

Each task first deduplicates its own partition. The partial results are aggregated by salted key, which spreads a hot
key across many reducers, and the per-salt results are then combined. Every stage groups by both the digest and the
full content, so a hash collision cannot merge different texts. Only built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    spark_partition_id,
    when,
)

from spinlake.llm.corpus import document_key, pack_row, unpack_rows, text_or_empty
from spinlake.operators.joins import lookup_join
from spinlake.workspace import materialize

NUM_SALTS = 256


def sha256(content: Column) -> Column:
    """Return the SHA-256 hash of ``content`` in lowercase hex. This is the default digest."""
    return sha2(content, 256)


def mark_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose full texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, the group's smallest id as ``keep_id``, its row count as
    ``group_size``, a ``kept`` flag for the retained document, and the ``digest`` of the normalised text.

    Null text is treated as empty. A null id is kept only if its group has no non-null id. Rows with the same id and
    group are all counted and get the same result. Empty input produces empty output.
    """
    hashed_df = _with_content_digest(docs, digest, col("doc_id").cast("long"))
    singletons_df = hashed_df.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1)}
    )
    groups_df = _aggregate_by_content(
        singletons_df,
        salts,
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
    )

    # A digest with no collisions is a sufficient join key, so keep the content only for colliding digests.
    has_collision = count("*").over(Window.partitionBy("digest")) > 1
    groups_df = materialize(
        groups_df.withColumn("witness", when(has_collision, col("content"))).drop(
            "content"
        )
    )
    members_df = lookup_join(hashed_df, groups_df, "digest")
    if not groups_df.filter("witness IS NOT NULL").isEmpty():
        members_df = members_df.filter("witness IS NULL OR witness = content")
    return members_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = NUM_SALTS, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Keep exactly one unchanged row per ``mark_exact_duplicates`` group, choosing one with the smallest id."""
    hashed_df = _with_content_digest(docs, digest, pack_row(), document_key())
    return unpack_rows(
        _aggregate_by_content(
            hashed_df,
            salts,
            min_by("row", "key").alias("row"),
            F.min("key").alias("key"),
        )
    )


def _with_content_digest(
    docs: DataFrame, digest: Callable[[Column], Column], *passthrough_columns: Column
) -> DataFrame:
    # Skip single spaces: they need no replacement and would be nearly all the matches of a naive whitespace pattern.
    content = regexp_replace(
        text_or_empty(), r"[\x09-\x0D][\x09-\x0D ]*+| [\x09-\x0D ]++", " "
    )
    return docs.select(*passthrough_columns, content.alias("content")).withColumn(
        "digest", digest(col("content"))
    )


def _aggregate_by_content(df: DataFrame, salts: int, *agg_exprs: Column) -> DataFrame:
    """Aggregate to one row per content. The local stage is Spark's partial aggregation before the first shuffle."""
    salted_df = (
        df.withColumn("salt", spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(*agg_exprs)
    )
    return salted_df.repartition("digest").groupBy("digest", "content").agg(*agg_exprs)
