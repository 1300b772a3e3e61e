"""Tests for near-duplicate grouping against a brute-force pairwise comparison of exact shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spinlake.llm import minhash, queries
from spinlake.llm.near_copies import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
    build_star_edges,
)
from spinlake.llm.recipe import read_table
from spinlake.workspace import create_small_df
from tests.llm.corpus import (
    assert_selected_documents,
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def shingles(text, shingle_size):
    tokens = (text or "").encode().lower().split()
    return (
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
        }
        if tokens
        else set()
    )


def brute_force_near_duplicates(documents, shingle_size):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in documents}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        passes_size_filter = (
            0
            < 4 * max(len(sets[a]), len(sets[b]))
            <= 5 * min(len(sets[a]), len(sets[b]))
        )
        if passes_size_filter and 9 * len(sets[a] & sets[b]) >= 4 * (
            len(sets[a]) + len(sets[b])
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def mutate_tokens(tokens, seed, num_edits):
    mutated = list(tokens)
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(seed, num_edits),
    ):
        mutated[index] = word
    return mutated


@pytest.mark.parametrize("size", [9, 90, 900])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    texts = [
        " ".join(f"w{pair}-{n + shift}" for n in range(size))
        for pair in range(400)
        for shift in (0, size // 9)
    ]
    signatures = minhash.compute_signatures(
        minhash.build_shingle_sets(pa.array(texts), 1), 240
    )
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(0.8, abs=0.01)
    assert not (signatures[0:-2:2] == signatures[2::2]).any()
    buckets = minhash.compute_band_buckets(signatures, 40).values.reshape(
        len(texts), 40
    )
    assert np.all((buckets[0::2] == buckets[1::2]).any(axis=1))


def test_star_edges_connect_bucket_members_to_most_central_node(spark):
    buckets = {node: [0] for node in range(900)} | {7: [0, 1], 900: [1]}
    nodes_df = create_small_df(
        spark, list(buckets.items()), "node int, buckets array<int>"
    )
    assert to_multiset(build_star_edges(nodes_df)) == to_multiset(
        (n, 7) for n in range(901) if n != 7
    )


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    base_tokens, chain_tokens = words(1, 120), words(2, 120)
    texts = [mutate_tokens(base_tokens, n, 2 + n % 7) for n in range(100, 200)]
    texts += [
        chain_tokens := mutate_tokens(chain_tokens, n, 4) for n in range(200, 240)
    ]
    texts += [base_tokens[:80] + words(n // 2, 30) + [str(n)] for n in range(300, 340)]
    letters = list("abcdefghijklmnopqrstuvwxyz")
    texts += [letters[:5], letters[:6], letters[10:14], letters[10:15]]
    texts += [["ÉA", "B"], ["Éa\n", "b"], ["éa", "b"], ["one"]]
    documents = list(enumerate(map(" ".join, texts)))
    grouped_df = group_near_duplicates(
        create_documents_df(spark, documents),
        SimilaritySettings(shingle_words=2, tile_size=16),
    )
    assert to_multiset(grouped_df) == to_multiset(
        brute_force_near_duplicates(documents, 2)
    )


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    documents = make_edge_case_documents() + [
        (30, generate_text(5, 60_000) + " more"),
        (31, "WORD"),
    ]
    docs_df = add_conflicting_columns(create_documents_df(spark, documents))
    expected = set(make_edge_case_documents()) - {(None, generate_text(7, 60))}
    assert_selected_documents(drop_near_duplicates(docs_df), docs_df, expected)


def test_handles_empty_input_and_blank_text(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).isEmpty()
    grouped_df = group_near_duplicates(
        create_documents_df(spark, [(1, None), (2, ""), (2, ""), (None, " ")])
    )
    assert to_multiset(grouped_df) == to_multiset(
        [(1, 0, 1, True), (2, 0, 2, True), (2, 0, 2, True), (None, 0, None, True)]
    )


def test_query_matches_brute_force_on_bigrams(spark, typical):
    documents = (
        read_table(spark, typical, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(queries.near_dedup(spark, typical)) == to_multiset(
        brute_force_near_duplicates(documents, 2)
    )
