"""Test repeated substring removal and the underlying BWT construction against brute-force results."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from spinlake.llm import bwt, queries, repeats
from spinlake.llm.arrays import utf8_bytes
from spinlake.llm.recipe import read_table
from spinlake.llm.repeats import RepeatSettings, remove_repeated_substrings
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def brute_force_remove_repeats(documents, min_length):
    texts = [(text or "").encode() for _, text in documents]
    substring_counts = Counter(
        text[pos : pos + min_length]
        for text in texts
        for pos in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(documents, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - min_length + 1):
            if substring_counts[text[pos : pos + min_length]] > 1:
                removal_mask[pos : pos + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def collect_results(df):
    return to_multiset(
        (doc_id, size, tuple(map(tuple, spans)), bytes(remaining))
        for doc_id, size, spans, remaining in df.collect()
    )


@pytest.mark.parametrize("block_bits", [1, 3, 10])
def test_bwt_finds_longest_match_for_each_suffix(tmp_path, block_bits):
    rng = random.Random(block_bits)
    with bwt.round_files(tmp_path.as_uri()) as files:
        for max_length in [1, 3, 7, 300] * 8:
            alphabet = b"ab\0\xff"[: rng.randint(1, 4)]
            strings = [
                bytes(rng.choices(alphabet, k=rng.randint(0, 14)))
                for _ in range(rng.randint(0, 6))
            ]
            suffixes = [
                string[pos:] for string in strings for pos in range(len(string))
            ]
            match_lengths = [
                max(
                    [
                        0,
                        *(
                            len(os.path.commonprefix([suffix, other]))
                            for other in suffixes[:n] + suffixes[n + 1 :]
                        ),
                    ]
                )
                for n, suffix in enumerate(suffixes)
            ]
            actual = bwt.find_longest_matches(
                utf8_bytes(pa.array(strings, pa.binary())),
                max_length,
                files,
                block_bits,
            )
            assert actual.tolist() == [
                min(length, max_length) for length in match_lengths
            ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("highest", [253, 254, 255])
def test_bwt_handles_alphabets_at_single_byte_boundary(tmp_path, highest):
    strings = [bytes([1, highest, highest, 2]), bytes([highest, highest, 2, 0])]
    with bwt.round_files(tmp_path.as_uri()) as files:
        actual = bwt.find_longest_matches(
            utf8_bytes(pa.array(strings, pa.binary())), 200, files
        )
    assert actual.tolist() == [0, 3, 2, 1, 3, 2, 1, 0]


@pytest.mark.parametrize("crowd", [2, 10_000], ids=["crowded anchors", "roomy anchors"])
def test_dense_and_periodic_repeats_match_brute_force(spark, crowd):
    rng = random.Random(crowd)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 90))) for _ in range(150)]
    texts += [
        "x" * 11,
        "y" * 12,
        "z" * 13,
        "uv" * 40,
        "klmnopq" * 3,
        "0123456789AB-0123456789AB",
    ]
    texts += [
        f"{generate_text(n, 2)} a passage that many share {generate_text(-n, 2)}"
        for n in range(30)
    ]
    documents = list(enumerate(texts))
    result_df = remove_repeated_substrings(
        create_documents_df(spark, documents),
        RepeatSettings(min_length=12, anchor_length=4, crowd=crowd),
    )
    assert collect_results(result_df) == to_multiset(
        brute_force_remove_repeats(documents, 12)
    )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    short_text, exact_text, split_text = (
        generate_text(n, 99).encode("ascii", "ignore").decode() for n in (20, 21, 22)
    )
    documents = [
        *make_edge_case_documents(),
        *enumerate(
            [
                f"<{short_text[:199]}>",
                f"[{short_text[:199]}]",
                f"<{exact_text[:200]}>",
                f"[{exact_text[:200]}]",
            ],
            start=20,
        ),
        *enumerate([split_text[:150], split_text[150:300], split_text[:300]], start=30),
    ]
    actual = collect_results(
        remove_repeated_substrings(
            add_conflicting_columns(create_documents_df(spark, documents))
        )
    )
    assert actual == to_multiset(brute_force_remove_repeats(documents, 200))
    assert {doc_id for doc_id, _, spans, _ in actual if spans} == {6, 7, None, 22, 23}


def test_rebatching_limits_batch_size_without_splitting_anchors(monkeypatch):
    monkeypatch.setattr(repeats, "_COLLECTION_BYTES", 400)
    anchors = [n // 7 for n in range(200)]
    batch = pa.record_batch({"anchor": anchors, "text": [b"x" * 20] * 200})
    anchor_batches = [
        chunk["anchor"].to_pylist()
        for chunk in repeats._rebatch_by_anchor([batch[:90], batch[90:]])
    ]
    assert sum(anchor_batches, []) == anchors
    assert max(map(len, anchor_batches)) < 30
    assert sum(len(set(chunk)) for chunk in anchor_batches) == len(set(anchors))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()


def test_suffix_dedup_query_hashes_remaining_text(spark, tiny):
    documents = read_table(spark, tiny, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.suffix_dedup(spark, tiny)) == to_multiset(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in brute_force_remove_repeats(documents, 200)
    )
