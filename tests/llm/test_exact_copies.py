"""Tests for exact deduplication, including hash collisions."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from spinlake.llm import queries
from spinlake.llm.exact_copies import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from spinlake.registry import load_reference_sql
from tests.compare import diff_tables, run_sql
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    add_conflicting_columns,
)

DOCUMENTS = [
    *make_edge_case_documents(),
    *enumerate(
        ["a b", "a \t\r\n\x0b\x0c b", "a\nb", "a b ", "A b", "a\N{NO-BREAK SPACE}b"],
        start=20,
    ),
    *[(n, "a text that fills much of the corpus") for n in range(400, 100, -1)],
]


def group_duplicates(documents):
    groups = defaultdict(list)
    for doc_id, text in sorted(
        documents, key=lambda document: (document[0] is None, document[0] or 0)
    ):
        groups[re.sub("[ \t-\r]+", " ", text or "")].append((doc_id, text))
    return groups.values()


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["strong", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(spark, digest):
    docs_df = add_conflicting_columns(create_documents_df(spark, DOCUMENTS))
    assert to_multiset(
        mark_exact_duplicates(docs_df, salts=2, digest=digest).drop("digest")
    ) == to_multiset(
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in group_duplicates(DOCUMENTS)
        for doc_id, _ in group
    )
    assert_selected_documents(
        drop_exact_duplicates(docs_df, salts=2, digest=digest),
        docs_df,
        [group[0] for group in group_duplicates(DOCUMENTS)],
    )


def test_plan_uses_partial_aggregation_and_salting_without_python_udfs(spark):
    stages = get_physical_plan(
        drop_exact_duplicates(create_documents_df(spark, DOCUMENTS))
    ).split("Exchange ")
    assert len(stages) == 3
    assert (
        re.match(r"hashpartitioning\(digest#\d+, salt#\d+, content", stages[2])
        and "partial_min" in stages[2]
    )
    assert not re.search("Python|Arrow|Pandas", "".join(stages))


def test_handles_empty_input(spark):
    assert (
        mark_exact_duplicates(create_documents_df(spark, [])).isEmpty()
        and drop_exact_duplicates(create_documents_df(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, typical):
    expected = run_sql(load_reference_sql(queries.exact_dedup), typical)
    assert not diff_tables(queries.exact_dedup(spark, typical).toArrow(), expected)
