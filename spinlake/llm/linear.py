"""Logistic regression on sparse text features, trained with MLlib and scored on executors."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from spinlake.llm.arrays import RaggedArray, rechunk_batches, chunks
from spinlake.llm.corpus import text_or_empty

# The training sample is bounded, so its partition count is fixed regardless of cluster size.
TRAINING_TASKS = 5

_MAX_ITERATIONS = 60
_NEGLIGIBLE_WEIGHT = 1e-3


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row and column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


Featurizer = Callable[[list[str]], SparseFeatures]


def build_count_matrix(rows: np.ndarray, columns: np.ndarray) -> SparseFeatures:
    """Count the occurrences of each (row, column) pair."""
    packed = np.sort(rows << 32 | columns)
    run_starts = np.flatnonzero(np.diff(packed, prepend=-1))
    return SparseFeatures(
        packed[run_starts] >> 32,
        packed[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(packed)),
    )


@dataclass(frozen=True)
class TextScorer:
    """A fitted model. Its size depends only on the number of features, so it is serialised in the task closure."""

    featurize: Featurizer
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        rows, columns, values = self.featurize(texts)
        margins = (
            np.bincount(rows, values * self.weights[columns], len(texts))
            + self.intercept
        )
        return np.exp(-np.logaddexp(0, -margins))

    def score(self) -> Column:
        """Return the probability of label 1 for the untruncated ``text`` column, treating nulls as empty strings."""

        @arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self.probabilities(texts[chunk].to_pylist())
                        for chunk in chunks(texts)
                    ]
                )
            )

        return probability(text_or_empty())


def fit_scorer(
    training_df: DataFrame, featurize: Featurizer, width: int, l2_penalty: float
) -> TextScorer:
    """Fit a model with ``width`` features on the ``text`` and ``label`` columns. Soft labels in [0, 1] are supported.

    Minimises the total log loss plus ``l2_penalty`` times half the sum of squared weights. If all examples have the
    same label, returns a constant model that predicts the smoothed label mean.
    """
    count, label_sum, min_label, max_label = (
        training_df.agg(*(f("label") for f in (F.count, F.sum, F.min, F.max)))
        .fillna(0)
        .first()
    )
    if min_label == max_label or not width:
        return TextScorer(
            featurize,
            np.zeros(width),
            float(np.log((label_sum + 0.5) / (count - label_sum + 0.5))),
        )

    schema = StructType().add("features", VectorUDT()).add("label", "double")
    features_df = training_df.repartition(TRAINING_TASKS).mapInArrow(
        partial(_vectorize_batches, featurize, width), schema
    )
    weighted_df = features_df.selectExpr(
        "features", "stack(2, 1D, label, 0D, 1 - label) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=l2_penalty / count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = estimator.fit(weighted_df.filter(col("weight") > _NEGLIGIBLE_WEIGHT))
    return TextScorer(featurize, model.coefficients.toArray(), model.intercept)


def _vectorize_batches(
    featurize: Featurizer, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        rows, columns, values = featurize(batch["text"].to_pylist())
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        sparse_vector = {
            "type": np.zeros(len(batch), np.int8),
            "size": np.full(len(batch), width, np.int32),
            "indices": RaggedArray(columns.astype(np.int32), bounds).to_arrow(),
            "values": RaggedArray(values, bounds).to_arrow(),
        }
        features = pa.record_batch(sparse_vector).to_struct_array()
        yield pa.record_batch(
            {"features": features, "label": batch["label"].cast(pa.float64())}
        )
