"""Benchmark contamination detection, including items whose numbers, names or units have been changed.

Documents and items are reduced to template windows and joined on the window hash. Matches at the same offset form an
alignment, which pairs each slot of the item with a value in the document. A re-parameterised question substitutes its
values one-to-one: every "Tom" becomes "Ana", and no other name does. Alignments that only share phrasing lack this
consistency and are filtered out.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, min_by, size, struct

from spinlake.llm.arrays import RaggedArray, rechunk_batches
from spinlake.llm.corpus import (
    document_key,
    select_keyed_texts,
    schema_with_key,
    exclude_keys,
)
from spinlake.llm.templates import build_template_windows
from spinlake.operators.joins import lookup_join
from spinlake.workspace import keeps_only_result, materialize

# A Bloom filter of the benchmark windows prunes nearly all of the corpus before the join. It is capped at 32 MB; a
# larger benchmark sends more false positives to the join but does not change the results.
_FILTER_BITS_PER_WINDOW = 512
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (36, 8)


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for matching documents to benchmark items.

    A document matches an item if windows of ``window`` words cover ``min_words`` of it, or all of a shorter item.

    An alignment counts only if its slot consistency is at least ``min_consistency``. Consistency is the smaller of the
    two sides' distinct value counts divided by the number of distinct value pairs; a one-to-one substitution scores 1.
    """

    window: int = 8
    min_words: int = 13
    min_consistency: float = 0.75


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Check whole documents against a ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, a ``contaminated`` flag and the matched item count ``n_items``.
    ``item_id`` and ``changed_slots`` describe the item with the most ``matched_words``; ties are broken by fewest
    changed slots, then smallest id. Clean documents have zero counts and a null ``item_id``.

    Documents and items shorter than one window, including null and empty texts, never match. Items are deduplicated by
    text, and an empty benchmark leaves every document clean. Duplicate documents get the same result.
    """
    joined_df = lookup_join(
        docs.select(document_key()),
        _find_matches(docs, benchmark, settings),
        "key",
        "left",
    )
    report_df = joined_df.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "n_items",
        "matched_words",
        "item_id",
        "changed_slots",
    )
    return report_df.fillna(0, ["n_items", "matched_words", "changed_slots"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags, leaving the other rows unchanged."""
    return exclude_keys(docs, _find_matches(docs, benchmark, settings))


@keeps_only_result
def _find_matches(
    docs: DataFrame, benchmark: DataFrame, settings: MatchSettings
) -> DataFrame:
    items_df = select_keyed_texts(benchmark.selectExpr("item_id AS doc_id", "text"))
    item_windows_df = materialize(
        _extract_windows(
            items_df.groupBy("text").agg(F.min("key").alias("key")),
            settings.window,
            None,
        )
    )
    window_matches_df = lookup_join(
        _extract_windows(
            select_keyed_texts(docs),
            settings.window,
            _build_bloom_filter(item_windows_df),
        ).drop("words"),
        item_windows_df.withColumnsRenamed(
            {"key": "item", "position": "item_position", "slots": "item_slots"}
        ),
        ["reading", "window"],
    )
    item_matches_df = (
        _compute_alignments(window_matches_df)
        .filter(f"least(n_originals, n_values) >= {settings.min_consistency} * n_pairs")
        .groupBy("key", "item", "reading", "words")
        .agg(
            expr(
                "size(array_distinct(flatten(collect_set(covered)))) AS matched_words"
            ),
            expr(
                "size(array_distinct(flatten(collect_set(changed)))) AS changed_slots"
            ),
        )
        .filter(f"matched_words >= least({settings.min_words}, words)")
    )
    best_match = min_by(
        struct("matched_words", col("item.doc_id").alias("item_id"), "changed_slots"),
        struct(-col("matched_words"), "changed_slots", "item"),
    )
    summary_df = item_matches_df.groupBy("key").agg(
        size(collect_set("item")).alias("n_items"), best_match.alias("closest")
    )
    return summary_df.select("key", "n_items", "closest.*")


def _compute_alignments(window_matches_df: DataFrame) -> DataFrame:
    """Aggregate covered and changed word positions and distinct slot counts by document, item and offset."""
    word_pairs_df = window_matches_df.selectExpr(
        "*",
        "position - item_position AS offset",
        "posexplode(arrays_zip(item_slots, slots)) AS (step, pair)",
    ).withColumns(
        {
            "place": expr("item_position + step"),
            "pair": expr("if(pair.item_slots = 0, NULL, pair)"),
        }
    )
    return word_pairs_df.groupBy("key", "item", "reading", "words", "offset").agg(
        expr("collect_set(place) AS covered"),
        expr(
            "collect_set(place) FILTER (WHERE pair.item_slots != pair.slots) AS changed"
        ),
        expr("size(collect_set(pair.item_slots)) AS n_originals"),
        expr("size(collect_set(pair.slots)) AS n_values"),
        expr("size(collect_set(pair)) AS n_pairs"),
    )


def _build_bloom_filter(windows_df: DataFrame) -> Broadcast:
    num_bits = min(
        1 << (_FILTER_BITS_PER_WINDOW * (windows_df.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    probes_sql = ", ".join(
        f"shiftrightunsigned(window, {shift}) & {num_bits - 1}"
        for shift in _PROBE_SHIFTS
    )
    set_bits_df = windows_df.selectExpr(f"explode(array({probes_sql})) AS bit")
    bitmasks = (
        set_bits_df.groupBy(expr("bit div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return windows_df.sparkSession.sparkContext.broadcast(bitset)


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    candidates = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_indices = (hashes[candidates] >> shift).view(np.int64) & (
            64 * len(bitset) - 1
        )
        candidates = candidates[bitset[bit_indices >> 6] >> (bit_indices & 63) & 1 == 1]
    return candidates


def _extract_windows(
    texts_df: DataFrame, width: int, bloom_filter: Broadcast | None
) -> DataFrame:
    schema = schema_with_key(
        texts_df,
        "reading long, window long, position long, words long, slots array<long>",
    )
    return texts_df.mapInArrow(
        partial(_extract_window_batches, width, bloom_filter), schema
    )


def _extract_window_batches(
    width: int, bloom_filter: Broadcast | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, 1 << 17):
        for variant, (hashes, starts, slots) in enumerate(
            build_template_windows(batch["text"].to_pylist(), width)
        ):
            candidates = (
                _probe_bloom_filter(hashes, bloom_filter.value)
                if bloom_filter
                else np.arange(len(hashes))
            )
            if not len(candidates):
                continue
            row_indices = np.searchsorted(starts.bounds, candidates, side="right") - 1
            window_slots = slots.values[
                starts.values[candidates, None] + np.arange(width)
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_indices),
                    "reading": np.full(len(candidates), variant),
                    "window": hashes[candidates].view(np.int64),
                    "position": candidates - starts.bounds[row_indices],
                    "words": slots.sizes()[row_indices],
                    "slots": RaggedArray(
                        window_slots.ravel(), np.arange(len(candidates) + 1) * width
                    ).to_arrow(),
                }
            )
