"""Exact substring deduplication across a corpus, using suffix arrays.

No single task can index a whole corpus, so it is partitioned to co-locate identical substrings. A *window* is a
substring of ``min_length`` bytes, and its *anchor* is its minimizer: the smallest hash of its ``anchor_length``-byte
substrings. Consecutive windows usually share an anchor and form a *piece* of their document. Identical windows have the
same anchor, so a piece only needs to be compared with pieces that share its anchor. Spark deduplicates and counts
identical pieces, then repartitions them by anchor. Each task indexes its partition as collections of short strings,
which is the case that the column-wise construction in ``bwt`` is designed for.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    expr,
    lit,
    sha2,
    sort_array,
    unhex,
)

from spinlake.llm.arrays import (
    chain,
    rechunk_batches,
    concat_ranges,
    find_run_starts,
    reduce_sliding_windows,
    utf8_bytes,
    window_starts,
)
from spinlake.llm.bwt import find_longest_matches, round_files
from spinlake.llm.corpus import select_keyed_texts, schema_with_key
from spinlake.operators.joins import lookup_join, repartition_by_keys
from spinlake.sources.folders import Folder
from spinlake.workspace import (
    keeps_only_result,
    materialize,
    release_shuffles,
    get_shared_folder,
)

_COLLECTION_BYTES = 1 << 22
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class RepeatSettings:
    """Settings for removing repeated substrings of at least ``min_length`` bytes. Other fields affect only performance.

    Anchors are hashes of ``anchor_length`` bytes. An anchor with more than ``crowd`` pieces is treated as skewed, and
    its pieces are repartitioned by full-window hash. ``round_folder`` stores the intermediate files of the BWT
    construction and defaults to the session's shared folder.
    """

    min_length: int = 200
    anchor_length: int = 64
    crowd: int = 2048
    round_folder: str | None = None

    def __post_init__(self) -> None:
        if not 0 < self.anchor_length <= self.min_length:
            raise ValueError("anchor_length must be between 1 and min_length.")


def remove_repeated_substrings(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs elsewhere in the corpus.

    Returns one row per input row: ``doc_id``, the text's ``n_bytes``, the maximal removed ``spans`` (``start`` and
    exclusive ``end`` as UTF-8 byte offsets) and the ``remaining`` bytes. A span may begin or end inside a character.

    All occurrences are removed, including the first, and overlapping occurrences within a document count. Matches never
    cross document boundaries, regardless of document length. Nothing is removed from null, empty or short texts. Rows
    with the same text count as duplicates regardless of id, and empty input produces empty output.
    """
    spark = docs.sparkSession
    settings = replace(
        settings,
        round_folder=Folder(
            spark, settings.round_folder or get_shared_folder(spark)
        ).uri(),
    )
    texts = select_keyed_texts(docs).withColumn("text", col("text").cast("binary"))
    with_runs = lookup_join(
        texts, _collect_runs_by_document(texts, settings), "key", "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, remaining binary"
    return with_runs.select("key.doc_id", "text", "runs").mapInArrow(
        _remove_spans, schema
    )


@keeps_only_result
def _collect_runs_by_document(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    runs = _find_repeated_runs(texts.withColumn("copies", lit(1)), settings)
    return runs.groupBy("key").agg(
        sort_array(collect_set(array("start", "end"))).alias("runs")
    )


def _find_repeated_runs(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return runs (``key``, ``start``, ``end``) of repeated windows. ``copies`` is each text's occurrence count."""
    pieces = _find_shared_anchor_pieces(texts, settings)
    digest = unhex(sha2("text", 256))

    def deduplicate(df: DataFrame) -> DataFrame:
        return df.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), bool_or("recurs").alias("recurs")
        )

    by_anchor = repartition_by_keys(
        deduplicate(pieces.filter("NOT crowded")), "anchor"
    ).sortWithinPartitions("anchor")
    runs = by_anchor.withColumn("key", digest).mapInArrow(
        partial(_index, settings), "key binary, start int, end int"
    )
    if not pieces.filter("crowded").isEmpty():
        skewed = materialize(
            deduplicate(pieces.filter("crowded")).select(
                digest.alias("key"), "text", "copies"
            )
        )
        windows = _find_repeated_runs(
            skewed, replace(settings, anchor_length=settings.min_length)
        )
        # All windows of a piece overlap each other, so its repeated windows form a single run.
        runs = runs.union(windows.groupBy("key").agg(F.min("start"), F.max("end")))

    piece_offsets = pieces.select("key", "first", digest.alias("piece"))
    matched = lookup_join(
        piece_offsets, runs.withColumnRenamed("key", "piece"), "piece"
    )
    return matched.selectExpr("key", "first + start AS start", "first + end AS end")


def _find_shared_anchor_pieces(texts: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the pieces whose anchor occurs more than once, since only these can contain a repeat."""
    schema = schema_with_key(
        texts, "anchor long, first int, size int, recurs boolean, copied boolean"
    )
    anchors = materialize(texts.mapInArrow(partial(_split_by_anchor, settings), schema))
    # If the anchor covers the whole window, its pieces are identical and deduplication removes any skew.
    can_split = settings.anchor_length < settings.min_length
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("pieces"), expr("bool_or(recurs OR copied) AS again"))
        .filter("pieces > 1 OR again")
        .selectExpr("anchor", f"{can_split} AND pieces > {settings.crowd} AS crowded")
    )
    candidates = (
        lookup_join(anchors, shared_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_set(struct(first, size, anchor, recurs, crowded))) AS pieces"
            )
        )
    )
    extracted = lookup_join(texts, candidates, "key").selectExpr(
        "key",
        "copies",
        """inline(transform(pieces, p -> struct(
            p.first, p.anchor, p.recurs, p.crowded, substring(text, p.first + 1, p.size) AS text)))""",
    )
    # Adjacent pieces overlap, so use a strong codec to compress the redundant bytes.
    pieces = materialize(extracted, compression="zstd")
    release_shuffles(texts.sparkSession)
    return pieces


def _split_by_anchor(
    settings: RepeatSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hashes_per_window = settings.min_length - settings.anchor_length + 1
    for batch in rechunk_batches(batches):
        texts = utf8_bytes(batch["text"])
        windows = window_starts(texts, settings.min_length)
        hashes = reduce_sliding_windows(
            texts.values.astype(np.uint64), settings.anchor_length, chain
        )
        anchors = reduce_sliding_windows(hashes, hashes_per_window, np.minimum)[
            windows.values
        ]
        is_boundary = np.ones(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        is_boundary[windows.bounds] = True
        # Periodic text has the same anchor throughout, so split long runs to bound the piece size.
        boundaries = np.flatnonzero(is_boundary)
        n_pieces = -(-np.diff(boundaries) // hashes_per_window)
        piece_starts = np.repeat(
            boundaries[:-1], n_pieces
        ) + hashes_per_window * concat_ranges(np.zeros_like(n_pieces), n_pieces)
        # A window can repeat within a piece only if the anchor slides out of a window and the minimum is unchanged.
        anchor_recurs = np.logical_or.reduceat(
            (hashes[windows.values] == anchors) & ~is_boundary[1:], piece_starts
        )

        rows = np.searchsorted(windows.bounds, piece_starts, side="right") - 1
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "anchor": anchors[piece_starts].view(np.int64),
                "first": (piece_starts - windows.bounds[rows]).astype(np.int32),
                "size": (
                    np.diff(piece_starts, append=len(anchors)) + settings.min_length - 1
                ).astype(np.int32),
                "recurs": anchor_recurs,
                "copied": batch["copies"].to_numpy()[rows] > 1,
            }
        )


def _index(
    settings: RepeatSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with round_files(settings.round_folder) as files:
        for batch in _rebatch_by_anchor(batches):
            pieces = utf8_bytes(batch["text"])
            is_repeat = np.zeros(len(pieces.values), bool)
            is_duplicate = batch["copies"].to_numpy() > 1
            is_repeat[
                concat_ranges(
                    pieces.bounds[:-1][is_duplicate],
                    pieces.sizes()[is_duplicate] - settings.min_length + 1,
                )
            ] = True

            # Skip pieces that contain the only occurrence of their anchor, as there is nothing to compare them with.
            anchors = batch["anchor"].to_numpy()
            same_anchor = np.concatenate(
                [[False], anchors[1:] == anchors[:-1], [False]]
            )
            is_candidate = (
                same_anchor[1:]
                | same_anchor[:-1]
                | batch["recurs"].to_numpy(zero_copy_only=False)
            )
            match_lengths = find_longest_matches(
                utf8_bytes(batch["text"].filter(is_candidate)),
                settings.min_length,
                files,
            )
            is_repeat[np.repeat(is_candidate, pieces.sizes())] |= (
                match_lengths == settings.min_length
            )

            first_windows = find_run_starts(is_repeat, pieces.bounds)
            last_windows = (
                len(is_repeat)
                - 1
                - find_run_starts(is_repeat[::-1], len(is_repeat) - pieces.bounds)[::-1]
            )
            rows = np.searchsorted(pieces.bounds, first_windows, side="right") - 1
            start, end = (
                (offsets - pieces.bounds[rows]).astype(np.int32)
                for offsets in (first_windows, last_windows + settings.min_length)
            )
            yield pa.record_batch(
                {"key": batch["key"].take(rows), "start": start, "end": end}
            )


def _rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup anchor-sorted pieces into batches of a few megabytes without splitting an anchor across batches."""
    buffer = None
    for batch in rechunk_batches(batches, _COLLECTION_BYTES // 4):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        if last_anchor_start and buffer["text"].nbytes >= _COLLECTION_BYTES:
            yield buffer[:last_anchor_start]
            buffer = buffer[last_anchor_start:]
    if buffer is not None:
        yield buffer


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, 1 << 20):
        texts = batch["text"].to_pylist()
        spans = [_merge_intervals(runs or []) for runs in batch["runs"].to_pylist()]
        remaining = [
            b"".join(
                text[prev_span[1] : next_span[0]]
                for prev_span, next_span in zip(
                    [(0, 0), *doc_spans], [*doc_spans, (len(text), 0)]
                )
            )
            for text, doc_spans in zip(texts, spans)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "remaining": pa.array(remaining, pa.binary()),
            }
        )


def _merge_intervals(sorted_runs: list[list[int]]) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in sorted_runs:
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans
