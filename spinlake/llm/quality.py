"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. They may overlap, conflict or abstain, so a label model estimates
each one's accuracy from all the votes. Its posteriors then train a linear scorer on hashed words and word shapes, which
produces a continuous score and generalises to documents on which every function abstains.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, exp, lit, when, xxhash64

from spinlake.llm.arrays import (
    RaggedArray,
    chain,
    rechunk_batches,
    code_points,
    mix_hash,
    hash_runs,
    find_run_starts,
)
from spinlake.llm.characters import (
    LETTER,
    LOWER,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    classify,
    to_lowercase,
)
from spinlake.llm.corpus import select_keyed_texts, text_or_empty, schema_with_key
from spinlake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from spinlake.llm.linear import (
    SparseFeatures,
    TextScorer,
    build_count_matrix,
    fit_scorer,
)
from spinlake.workspace import materialize, working_tables

QUALITY_THRESHOLD = 0.5

# Smoothing term added to each word count, so that scores for very short texts stay near the prior.
_WORD_PADDING = 10


class LabellingFunction(NamedTuple):
    """A threshold rule on a ``measure`` where higher is worse. Abstains between thresholds and below ``min_words``."""

    measure: str
    good_up_to: float
    bad_from: float
    min_words: int = 1


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols_per_character", 0.02, 0.06),
    LabellingFunction("non_letters_per_character", 0.12, 0.22, min_words=8),
    LabellingFunction("capitals_per_character", 0.15, 0.4, min_words=3),
    LabellingFunction("words_with_symbols", 0.04, 0.15, min_words=3),
    LabellingFunction("words_without_letters", 0.1, 0.25, min_words=8),
    LabellingFunction("words_in_capitals", 0.15, 0.5, min_words=3),
    LabellingFunction("words_with_stops", 0.25, 0.6, min_words=8),
    LabellingFunction("stuttered_words", 0.05, 0.2, min_words=5),
    LabellingFunction("echoed_words", 0.08, 0.25, min_words=8),
    LabellingFunction("repeated_phrases", 0.3, 0.6, min_words=20),
    LabellingFunction("commonest_word", 0.12, 0.25, min_words=20),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    The label model is fitted on the votes for every document. The scorer has ``2 ** hash_bits`` weights and is trained
    on at most ``max_examples`` documents, sampled by a hash of id and text.
    """

    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS
    max_examples: int = 10_000
    hash_bits: int = 15
    penalty: float = 0.3


class QualityModel(NamedTuple):
    """The label model, with estimated accuracies in labeller order, and the scorer trained on its posteriors."""

    labels: LabelModel
    scorer: TextScorer

    def score(self) -> Column:
        """Return the probability that the ``text`` column is high quality. Null, empty and blank texts score 0."""
        return when(text_or_empty().rlike(r"(?U)\S"), self.scorer.score()).otherwise(
            0.0
        )


def train_quality(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a quality model on unlabelled documents.

    Every row contributes votes, but training examples are deduplicated. With no documents, the scorer predicts 0.5.
    """
    texts = select_keyed_texts(docs)
    with working_tables():
        doc_votes = materialize(
            texts.mapInArrow(
                partial(_apply_labelling_functions, settings.labellers),
                schema_with_key(texts, "votes array<byte>"),
            )
        )
        # The collect is bounded: there are at most 3 ** len(labellers) vote patterns.
        pattern_counts = sorted(doc_votes.groupBy("votes").count().collect())
        votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            -1, len(settings.labellers)
        )
        label_model = fit_label_model(
            votes, np.array([count for _, count in pattern_counts])
        )

        sampled = (
            doc_votes.distinct()
            .orderBy(xxhash64("key"), "key")
            .limit(settings.max_examples)
        )
        labelled = texts.join(
            broadcast(sampled.select("key", _posterior(label_model).alias("label"))),
            "key",
        )
        examples = materialize(labelled.dropDuplicates(["key"]).drop("key"))
        featurize = partial(_extract_hashed_features, settings.hash_bits)
        return QualityModel(
            label_model,
            fit_scorer(examples, featurize, 1 << settings.hash_bits, settings.penalty),
        )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the ``score`` of its full text from 0 to 1, and a ``kept`` flag.

    Null, empty and blank texts score 0. Identical texts get identical scores.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "kept", col("score") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score() >= threshold)


def measure(texts: list[str]) -> dict[str, np.ndarray]:
    """Compute the labelling functions' metrics as fractions of each text's non-whitespace characters or ``words``."""
    words = _Words(texts)
    per_word = 1 / np.maximum(words.counts, 1)

    def count_characters(class_mask: np.uint8) -> np.ndarray:
        return np.diff(
            np.flatnonzero(words.characters.values & class_mask > 0).searchsorted(
                words.characters.bounds
            )
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.rows[mask], minlength=len(texts)) * per_word

    per_character = 1 / np.maximum(
        words.characters.sizes() - count_characters(SPACE), 1
    )
    lag1_hashes = words.earlier(words.hashes, 1)
    lag2_hashes = words.earlier(words.hashes, 2)
    trigram_counts = build_count_matrix(
        words.rows,
        (chain(chain(lag2_hashes, lag1_hashes), words.hashes) >> 32).view(np.int64),
    )
    unigram_counts = build_count_matrix(words.rows, (words.hashes >> 32).view(np.int64))
    max_unigram_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_unigram_counts, unigram_counts.rows, unigram_counts.values)
    return {
        "words": words.counts,
        "symbols_per_character": count_characters(SYMBOL) * per_character,
        "non_letters_per_character": count_characters(~(LETTER | SPACE))
        * per_character,
        "capitals_per_character": count_characters(UPPER) * per_character,
        "words_with_symbols": word_fraction(words.classes & SYMBOL > 0),
        "words_without_letters": word_fraction(words.classes & LETTER == 0),
        "words_in_capitals": word_fraction(words.classes & (UPPER | LOWER) == UPPER),
        "words_with_stops": word_fraction(words.classes & STOP > 0),
        "stuttered_words": word_fraction(words.hashes == lag1_hashes),
        "echoed_words": word_fraction(words.hashes == lag2_hashes),
        "repeated_phrases": np.bincount(
            trigram_counts.rows, trigram_counts.values - 1, len(texts)
        )
        * per_word,
        "commonest_word": max_unigram_counts * per_word,
    }


class _Words:
    """Whitespace-delimited words in a batch of texts, with each word's row index, hash and character class mask."""

    def __init__(self, texts: list[str]):
        char_codes, bounds = code_points(texts)
        classes = classify(char_codes)
        starts = find_run_starts(classes != SPACE, bounds)
        starts_by_text = RaggedArray(starts, starts.searchsorted(bounds))
        self.characters = RaggedArray(classes, bounds)
        self.rows = starts_by_text.owners()
        self.counts = starts_by_text.sizes()
        self.hashes = hash_runs(
            to_lowercase(char_codes, classes), classes != SPACE, starts
        )
        self.classes = np.bitwise_or.reduceat(classes, starts) & ~SPACE

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Return the value ``lag`` words earlier in the same text for each word, or 0 if there is none."""
        shifted = np.zeros_like(values)
        shifted[lag:] = values[:-lag] * (self.rows[lag:] == self.rows[:-lag])
        return shifted


def _apply_labelling_functions(
    labellers: Sequence[LabellingFunction], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, 1 << 18):
        metrics = measure(batch["text"].to_pylist())
        votes = np.full((len(batch), len(labellers)), ABSTAIN, np.int8)
        for labeller_votes, labeller in zip(votes.T, labellers):
            labeller_votes[metrics[labeller.measure] <= labeller.good_up_to] = GOOD
            labeller_votes[metrics[labeller.measure] >= labeller.bad_from] = BAD
            labeller_votes[metrics["words"] < labeller.min_words] = ABSTAIN
        votes_by_text = RaggedArray(
            votes.ravel(), np.arange(len(batch) + 1) * len(labellers)
        )
        yield pa.record_batch({"key": batch["key"], "votes": votes_by_text.to_arrow()})


def _posterior(label_model: LabelModel) -> Column:
    bias, good_weights, bad_weights = label_model.log_odds()
    log_odds = lit(bias)
    for index, (good_weight, bad_weight) in enumerate(
        zip(good_weights.tolist(), bad_weights.tolist())
    ):
        vote = col("votes")[index]
        log_odds += (
            when(vote == GOOD, good_weight).when(vote == BAD, bad_weight).otherwise(0.0)
        )
    return 1 / (1 + exp(-log_odds))


def _extract_hashed_features(bits: int, texts: list[str]) -> SparseFeatures:
    """Return square-root frequencies of hashed words, word shapes, shape bigrams and word repeats at lags 1 and 2."""
    words = _Words(texts)
    shapes = words.classes.astype(np.int64)
    repeat_flags = sum(
        lag * (words.hashes == words.earlier(words.hashes, lag)) for lag in (1, 2)
    )
    feature_groups = (
        words.hashes.view(np.int64),
        shapes,
        shapes << 8 | words.earlier(shapes, 1),
        repeat_flags,
    )
    hashes = mix_hash(
        np.concatenate(
            [
                values * len(feature_groups) + group_id
                for group_id, values in enumerate(feature_groups)
            ]
        )
    )
    rows, columns, counts = build_count_matrix(
        np.tile(words.rows, len(feature_groups)), (hashes >> (64 - bits)).view(np.int64)
    )
    return SparseFeatures(
        rows, columns, np.sqrt(counts / (words.counts[rows] + _WORD_PADDING))
    )
