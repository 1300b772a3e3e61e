"""Helpers for building and checking small synthetic corpora."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spinlake.workspace import create_small_df

Document = tuple[int | None, str | None]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñe ché ßa".split()

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = """row key digest content salt node size shard slot part place score kept length blob findings copies ticket
    a.dotted`name""".split()


def words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate ``count`` random words grouped into sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def make_edge_case_documents() -> list[Document]:
    """Return documents covering null, blank and very long text, duplicate and null IDs, and duplicate rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "word"),
        (5, generate_text(5, 60_000)),
        (6, generate_text(6, 60)),
        (6, generate_text(6, 60)),
        (7, generate_text(7, 60)),
        (7, generate_text(8, 60)),
        (None, generate_text(7, 60)),
        (None, generate_text(9, 60)),
        (None, None),
        (-(2**62), "日本語のテキスト 🎵 nul\x00byte " + generate_text(10, 40)),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document]
) -> DataFrame:
    """Create a DataFrame of documents with at most three partitions."""
    return create_small_df(spark, list(documents), "doc_id long, text string").coalesce(
        3
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, a null column and a non-comparable map column."""
    extra_columns = [lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*",
        *extra_columns,
        lit(None).cast("string").alias("lang"),
        expr("map(1, 2) AS tags"),
    )


def to_multiset(rows: Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_selected_documents(
    result_df: DataFrame, input_df: DataFrame, expected: Iterable[Document]
) -> None:
    """Assert that the result holds exactly the ``expected`` documents and preserves the input's conflicting columns."""
    rows = result_df.collect()
    assert result_df.dtypes == input_df.dtypes
    actual_docs = to_multiset(row[:2] for row in rows)
    expected_docs = to_multiset(expected)
    assert actual_docs == expected_docs, [
        [doc_id for doc_id, _ in diff]
        for diff in (actual_docs - expected_docs, expected_docs - actual_docs)
    ]
    assert all(list(row[2:]) == [*CONFLICTING_COLUMNS, None, {1: 2}] for row in rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
