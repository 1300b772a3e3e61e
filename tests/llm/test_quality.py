"""Tests for the label model against known accuracies, and for the quality scorer against held-out labels."""

import numpy as np
import pytest

from spinlake.llm import queries
from spinlake.llm.label_model import fit_label_model
from spinlake.llm.quality import (
    QualitySettings,
    drop_low_quality,
    measure,
    score_quality,
    train_quality,
)
from spinlake.llm.recipe import read_table
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def generate_low_quality_text(seed):
    """Generate text with one of four quality defects."""
    tokens = words(seed, 40)
    variants = [
        " | ".join(tokens),
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        f"{tokens[0]} " * 40,
    ]
    return variants[seed % 4]


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.55, 0.8])
    accuracy_on_bad = np.array([0.6, 0.9, 0.85, 0.55, 0.7])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((100_000, 5)) < np.where(
        true_labels == 1, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((100_000, 5)) < 0.8
    )

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)
    is_good = true_labels[:, 0] == 1
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        (votes.sum(axis=1) >= 0) == is_good
    ).mean() + 0.02


def test_quality_metrics_are_per_document_ratios():
    metrics = measure(["ha HA ha | ha.", "", "ha. x"])
    first_doc_metrics = {name: values[0] for name, values in metrics.items()}
    assert first_doc_metrics == pytest.approx(
        {
            "words": 5,
            "symbols_per_character": 0.1,
            "non_letters_per_character": 0.2,
            "capitals_per_character": 0.2,
            "words_with_symbols": 0.2,
            "words_without_letters": 0.2,
            "words_in_capitals": 0.2,
            "words_with_stops": 0.2,
            "stuttered_words": 0.4,
            "echoed_words": 0.2,
            "repeated_phrases": 0,
            "commonest_word": 0.6,
        }
    )
    assert (
        not any(values[1] for values in metrics.values())
        and metrics["stuttered_words"][2] == 0
    )


def test_drops_low_quality_and_blank_rows_but_keeps_other_edge_cases(spark):
    good_docs = [(n, generate_text(n, 10 + n % 70)) for n in range(100, 300)]
    docs_df = add_conflicting_columns(
        create_documents_df(
            spark,
            good_docs
            + make_edge_case_documents()
            + [(n, generate_low_quality_text(n)) for n in range(300, 360)],
        )
    )
    model = train_quality(docs_df, QualitySettings(max_examples=200))
    # A single word is neither prose nor a known defect, so its classification is undefined; only check it gets a score.
    multiword_docs = [
        (doc_id, text)
        for doc_id, text in make_edge_case_documents()
        if len((text or "").split()) > 1
    ]
    assert_selected_documents(
        drop_low_quality(docs_df, model).filter("NOT text <=> 'word'"),
        docs_df,
        good_docs + multiword_docs,
    )
    assert 0 < model.scorer.probabilities(["word"])[0] < 1
    assert to_multiset(
        score_quality(create_documents_df(spark, [(1, None), (None, " ")]), model)
    ) == to_multiset([(1, 0, False), (None, 0, False)])


def test_handles_empty_input(spark):
    model = train_quality(create_documents_df(spark, []))
    assert score_quality(create_documents_df(spark, []), model).isEmpty()
    assert model.scorer.probabilities(["any"]).tolist() == [0.5]


def test_query_agrees_with_ground_truth_labels(spark, typical):
    labelled_df = queries.quality_scores(spark, typical).join(
        read_table(spark, typical, "labels"), "doc_id"
    )
    confusion_matrix = to_multiset(labelled_df.select("quality", "kept"))
    assert confusion_matrix[1, True] >= 0.98 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, False] >= 0.95 * (
        confusion_matrix[0, False] + confusion_matrix[0, True]
    )
