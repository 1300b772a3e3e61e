"""Test the toxicity classifier on held-out documents. Made-up nonsense words stand in for toxic terms."""

import math
import zlib

import pytest
from pyspark.sql.functions import lit

from spinlake.llm import queries, recipe
from spinlake.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    compute_log_count_ratios,
    score_toxicity,
    train_toxicity,
)
from spinlake.workspace import create_small_df
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def generate_toxic_text(seed, toxic_word="grxwyk"):
    return f"{generate_text(seed, 30)} {toxic_word} {generate_text(-seed, 30)} {toxic_word}s"


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 60))
        for n in range(100, 300)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 4 == 0)) for n in range(100, 300)]
    labels += [(100, 0), (1, 0), (6, 0), (6, 0), (7, 0), (4, None), (None, 1), (999, 1)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, documents)
    ).withColumns({"toxic": lit(1), "label": lit(1)})
    return train_toxicity(
        docs_df, add_conflicting_columns(create_labels_df(spark, labels))
    )


def test_log_count_ratios_use_smoothed_capped_counts(spark):
    examples_df = create_small_df(
        spark, [(1, "x" * 50), *[(0, "y")] * 8], "label int, text string"
    )
    _, ratios = compute_log_count_ratios(examples_df, ToxicitySettings(lengths=(3,)))
    assert sorted(ratios) == pytest.approx([-math.log(8.5 / 0.5), math.log(6.5 / 0.5)])


def test_drop_toxic_detects_unseen_spellings_and_keeps_edge_case_rows(spark, model):
    toxic_documents = [
        (7, generate_toxic_text(1)),
        (None, generate_toxic_text(2, "unGRXWYKed")),
        (8, generate_text(3, 3000) + " grxwyk!" * 80),
    ]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents() + toxic_documents)
    )
    assert_selected_documents(
        drop_toxic(docs_df, model), docs_df, make_edge_case_documents()
    )


def test_scores_each_row_using_only_its_text(spark, model):
    rows = score_toxicity(
        add_conflicting_columns(create_documents_df(spark, make_edge_case_documents())),
        model,
    ).collect()
    expected_scores = [
        model.probabilities([text or ""])[0] for _, text in make_edge_case_documents()
    ]
    assert [row.score for row in rows] == pytest.approx(expected_scores) and all(
        0 < score < 0.3 for score in expected_scores
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_score_is_constant_for_empty_or_single_class_training_data(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(20)])
    held_out_labels_df = create_labels_df(
        spark, [(n, 1) for n in range(20) if zlib.crc32(str(n).encode()) % 4 == 2]
    )
    assert recipe.fit_toxicity_model(docs_df, held_out_labels_df).probabilities(
        ["", "any"]
    ).tolist() == [0, 0]
    single_class_model = train_toxicity(
        docs_df,
        create_labels_df(spark, [(n, 0) for n in range(20)]),
        ToxicitySettings(max_examples=9),
    )
    assert single_class_model.probabilities(["", "any"]).tolist() == pytest.approx(
        [0.05, 0.05]
    )


def test_toxicity_query_has_high_precision_and_recall_on_held_out_documents(
    spark, large
):
    scored_df = queries.toxicity_scores(spark, large).join(
        recipe.read_table(spark, large, "labels"), "doc_id", "left"
    )
    rows = scored_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = to_multiset(
        (row.toxic, row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
