"""Tests for benchmark decontamination, using synthetic questions."""

from spinlake.llm import contamination, queries
from spinlake.llm.contamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from spinlake.llm.recipe import read_table
from spinlake.llm.templates import NAME, NUMBER, PRONOUN, UNIT, WORD, tokenize
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market while {} rides {} {} to the harbour. When {} meets {} again, how many {} more than {}"
    " has {} travelled in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "miles", "Sue", 8, "miles", "Tom", "Sue", "miles", "Tom", "Sue"
)
REWRITTEN_QUESTION = QUESTION_TEMPLATE.format(
    "Ana Li",
    "twenty-one",
    "km",
    "Éva",
    "1,250.5",
    "km",
    "Ana Li",
    "Éva",
    "km",
    "Ana Li",
    "Éva",
)
INCONSISTENT_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 3, "kg", "Ben", 4, "days", "Cy", "Dora", "euros", "Eli", "Fay"
)
SHORT_QUESTION = "which river runs through the oldest town of the north"
NUMERIC_TEXT = ", ".join(map(str, range(100, 120)))
CJK_QUESTION = "小明有一些苹果他给了朋友之后还剩下多少个苹果"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (4, CJK_QUESTION),
    (9, ORIGINAL_QUESTION),
    (5, None),
    (None, ""),
    (6, "word"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(create_documents_df(spark, items)).withColumnRenamed(
        "doc_id", "item_id"
    )


def surround_with_filler(text, seed=50, words=40):
    return f"{generate_text(seed, words)} {text}\n{generate_text(seed + 1, 40)}"


def test_tokenize_assigns_token_types():
    tokens = tokenize(["How far did Zoë carry her 2.5kg bag in three days?"])
    assert tokens.types.tolist() == [
        WORD,
        WORD,
        WORD,
        NAME,
        WORD,
        PRONOUN,
        NUMBER,
        UNIT,
        WORD,
        WORD,
        NUMBER,
        UNIT,
    ]


def test_detects_copies_and_consistent_rewrites_without_false_positives(spark):
    cases = {
        "verbatim": (surround_with_filler(ORIGINAL_QUESTION), 1),
        "in capitals": (surround_with_filler(ORIGINAL_QUESTION).upper(), 1),
        "without case or punctuation": (
            surround_with_filler(
                ORIGINAL_QUESTION.lower().replace(",", " ").replace(". ", "\n")
            ),
            1,
        ),
        "at the end of a long text": (
            surround_with_filler(ORIGINAL_QUESTION, words=60_000),
            1,
        ),
        "with words put in": (
            surround_with_filler(
                ORIGINAL_QUESTION.replace("When", "Think hard now. When")
            ),
            1,
        ),
        "rewritten": (surround_with_filler(REWRITTEN_QUESTION), 1),
        "muddled": (surround_with_filler(INCONSISTENT_QUESTION), None),
        "a few words": (
            surround_with_filler(" ".join(ORIGINAL_QUESTION.split()[:10])),
            None,
        ),
        "a short item": (surround_with_filler(SHORT_QUESTION), 2),
        "most of a short item": (
            surround_with_filler(SHORT_QUESTION.removesuffix("north")),
            None,
        ),
        "the same numbers": (surround_with_filler(NUMERIC_TEXT), 3),
        "other numbers": (
            surround_with_filler(", ".join(map(str, range(200, 220)))),
            None,
        ),
        "ideographs": (f"今天{CJK_QUESTION}呢", 4),
    }
    docs_df = create_documents_df(spark, enumerate(text for text, _ in cases.values()))
    rows = dict(
        zip(cases, sorted(find_contamination(docs_df, benchmark(spark)).collect()))
    )
    assert {name: row.item_id for name, row in rows.items()} == {
        name: item_id for name, (_, item_id) in cases.items()
    }
    assert all(
        row.contaminated == (row.item_id is not None) == row.n_items
        for row in rows.values()
    )
    assert (rows["verbatim"].matched_words, rows["verbatim"].changed_slots) == (
        len(ORIGINAL_QUESTION.split()),
        0,
    )
    assert (rows["rewritten"].matched_words, rows["rewritten"].changed_slots) == (
        len(ORIGINAL_QUESTION.split()),
        11,
    )


def test_inconsistent_rewrite_matches_with_slot_check_disabled_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(contamination, "_MAX_FILTER_BITS", 64)
    docs_df = create_documents_df(
        spark,
        [(1, surround_with_filler(INCONSISTENT_QUESTION)), (2, generate_text(2, 500))],
    )
    result_df = find_contamination(
        docs_df, benchmark(spark), MatchSettings(min_consistency=0)
    )
    assert to_multiset(result_df.select("doc_id", "contaminated")) == to_multiset(
        [(1, True), (2, False)]
    )


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    contaminated_docs = [
        (7, surround_with_filler(ORIGINAL_QUESTION)),
        (None, surround_with_filler(SHORT_QUESTION)),
        (8, REWRITTEN_QUESTION),
        (8, REWRITTEN_QUESTION),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents() + contaminated_docs)
    )
    assert_selected_documents(
        drop_contaminated(docs_df, benchmark(spark)),
        docs_df,
        make_edge_case_documents(),
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        create_documents_df(spark, []), benchmark(spark)
    ).isEmpty()
    result_df = find_contamination(
        create_documents_df(spark, [(1, ORIGINAL_QUESTION), (2, None)]),
        benchmark(spark, []),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, False, 0, 0, None, 0), (2, False, 0, 0, None, 0)]
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, typical):
    items = [
        item.text.upper() for item in read_table(spark, typical, "benchmark").collect()
    ]
    documents = read_table(spark, typical, "documents").collect()
    expected = [
        (doc.doc_id, any(item in doc.text.upper() for item in items))
        for doc in documents
    ]
    assert to_multiset(
        queries.decontamination(spark, typical).select("doc_id", "contaminated")
    ) == to_multiset(expected)
