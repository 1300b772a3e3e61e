"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, ACL 2012).

The ratio measures how much more often an n-gram occurs in toxic texts than in others. Scaling by it lowers the
effective regularisation penalty on discriminative n-grams, which lets the model learn from few labels. Character
n-grams need no tokenizer and generalise to inflected and newly coined words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from spinlake.llm.arrays import chain, rechunk_batches, code_points
from spinlake.llm.characters import DIGIT, LETTER, classify, to_lowercase
from spinlake.llm.corpus import text_or_empty
from spinlake.llm.linear import (
    TRAINING_TASKS,
    SparseFeatures,
    TextScorer,
    build_count_matrix,
    fit_scorer,
)
from spinlake.workspace import materialize, working_tables

TOXICITY_THRESHOLD = 0.3

_HASH_BITS = 22

# Cap each text's contribution to an n-gram's count, so that a word repeated in one document cannot become a feature.
_MAX_COUNT_PER_TEXT = 6

# Counts are normalised to this many characters. Lengths are padded so that very short texts are not overweighted.
_TYPICAL_LENGTH = 1500
_LENGTH_PADDING = 300


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. At most ``max_examples`` labelled documents are sampled by a hash of their ids.

    The model uses the ``max_features`` most discriminative n-grams of the given ``lengths``.
    """

    lengths: tuple[int, ...] = (3, 4, 5, 6)
    max_examples: int = 20_000
    max_features: int = 2048
    penalty: float = 10.0


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> TextScorer:
    """Train a classifier on the documents that have ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Labels with nulls or no matching document are ignored. Duplicate ids are reduced to one example, which is toxic if
    any of its labels is and uses the maximum of its texts. With no examples, the model scores every text as 0.
    """
    sampled_labels = (
        labels.select("doc_id", col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(settings.max_examples)
    )
    labelled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    with working_tables():
        examples = materialize(
            labelled_docs.groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
        )
        grams, ratios = compute_log_count_ratios(examples, settings)
        featurize = partial(_extract_ngram_features, settings.lengths, grams, ratios)
        if examples.isEmpty():
            return TextScorer(featurize, ratios, -np.inf)
        return fit_scorer(examples, featurize, len(grams), settings.penalty)


def score_toxicity(
    docs: DataFrame, model: TextScorer, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return one row per input row: ``doc_id``, the ``score`` of its full text from 0 to 1, and a ``toxic`` flag.

    Null or empty text scores the same as text with none of the model's n-grams. Identical texts get identical scores.
    """
    return docs.select("doc_id", model.score().alias("score")).withColumn(
        "toxic", col("score") >= threshold
    )


def drop_toxic(
    docs: DataFrame, model: TextScorer, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score() < threshold)


def compute_log_count_ratios(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the n-grams with the highest G statistic, and their log-count ratios."""
    partial_counts = examples.repartition(TRAINING_TASKS).mapInArrow(
        partial(_count_ngrams_by_label, settings.lengths),
        "gram long, clean int, toxic int",
    )
    counts = materialize(
        partial_counts.groupBy("gram").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    n_clean, n_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).fillna(0).first()
    priors = {
        "toxic": (n_toxic + 1) / (n_clean + n_toxic + 2),
        "clean": (n_clean + 1) / (n_clean + n_toxic + 2),
    }

    g_statistic = " + ".join(
        f"{label} * ln(greatest({label}, 1) / ((clean + toxic) * {prior}D))"
        for label, prior in priors.items()
    )
    # Smooth with a pseudocount of one per n-gram, split between the labels in proportion to their priors.
    log_ratio = " - ".join(
        f"ln({label} / {prior}D + 1)" for label, prior in priors.items()
    )
    top_grams = (
        counts.filter("clean + toxic > 1")
        .orderBy(expr(g_statistic).desc(), "gram")
        .limit(settings.max_features)
    )
    table = top_grams.select("gram", expr(log_ratio)).toArrow().sort_by("gram")
    return table[0].to_numpy(), table[1].to_numpy()


def _count_ngrams_by_label(
    lengths: tuple[int, ...], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each n-gram in clean and in toxic texts."""
    totals = np.zeros((1 << _HASH_BITS, 2), np.int32)
    for batch in rechunk_batches(batches):
        rows, grams, counts = _count_ngrams(batch["text"].to_pylist(), lengths)
        flat_indices = 2 * grams + batch["label"].to_numpy()[rows]
        np.add.at(
            totals.ravel(),
            flat_indices,
            counts.clip(max=_MAX_COUNT_PER_TEXT).astype(np.int32),
        )
    seen_grams = np.flatnonzero(totals[:, 0] | totals[:, 1])
    yield pa.record_batch(
        {
            "gram": seen_grams,
            "clean": totals[seen_grams, 0],
            "toxic": totals[seen_grams, 1],
        }
    )


def _extract_ngram_features(
    lengths: tuple[int, ...], grams: np.ndarray, ratios: np.ndarray, texts: list[str]
) -> SparseFeatures:
    feature_mask = np.zeros(1 << _HASH_BITS, bool)
    feature_mask[grams] = True
    rows, matched_grams, counts = _count_ngrams(texts, lengths, feature_mask)
    columns = grams.searchsorted(matched_grams)
    scale = _TYPICAL_LENGTH / (np.fromiter(map(len, texts), np.int64) + _LENGTH_PADDING)
    return SparseFeatures(
        rows, columns, np.sqrt(counts * scale[rows]) * ratios[columns]
    )


def _count_ngrams(
    texts: list[str], lengths: tuple[int, ...], feature_mask: np.ndarray | None = None
) -> SparseFeatures:
    """Count hashed n-grams per text, after lowercasing and replacing non-alphanumeric characters with spaces."""
    codepoints, bounds = code_points([f" {text} " for text in texts])
    classes = classify(codepoints)
    chars = np.where(
        classes & (LETTER | DIGIT), to_lowercase(codepoints, classes), ord(" ")
    ).astype(np.uint64)
    hashes = np.zeros(len(chars) + 1, np.uint64)
    rows = []
    grams = []
    for length in range(1, max(lengths) + 1):
        hashes = chain(hashes[:-1], chars[length - 1 :])
        if length in lengths:
            buckets = (hashes >> (64 - _HASH_BITS)).view(np.int64)
            starts = (
                np.arange(len(buckets))
                if feature_mask is None
                else np.flatnonzero(feature_mask[buckets])
            )
            text_indices = bounds.searchsorted(starts, side="right") - 1
            in_bounds = starts + length <= bounds[text_indices + 1]
            rows.append(text_indices[in_bounds])
            grams.append(buckets[starts[in_bounds]])
    return build_count_matrix(np.concatenate(rows), np.concatenate(grams))
