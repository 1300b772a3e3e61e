"""Tests for lossless round trips of token pieces, and for sequence packing against bounds and a reference best fit."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from spinlake.llm import queries, recipe
from spinlake.llm.packing import assemble_sequences, pack
from spinlake.llm.packing_plan import (
    PackingLayout,
    pack_best_fit,
    build_linear_groups,
    plan_layouts,
    fill_configuration,
)
from spinlake.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_and_split,
    resolve_tokenizer_path,
)
from spinlake.workspace import create_small_df
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    add_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
EDGE_CASE_TEXT = "It's 'S e\N{COMBINING CARON} \N{COMBINING TILDE}x ΟΔΟΣ İ \x01 a\x1cb\x85c\xa0d 1,024<|endoftext|>z"


def expected_pieces(documents, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in documents:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def collect_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


def count_sequences(layouts, histogram, capacity):
    packed_counts = Counter()
    for layout in layouts:
        assert layout.sequences > 0 and 0 < layout.filled() <= capacity
        for length, num_pieces in layout.parts:
            packed_counts[length] += num_pieces * layout.sequences
    assert packed_counts == histogram
    return sum(layout.sequences for layout in layouts)


def test_linear_groups_have_equal_counts_and_round_lengths_up():
    groups = build_linear_groups({90: 1, 80: 3, 70: 1, 60: 4}, 3)
    assert {size: list(members) for size, members in groups.items()} == {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 1), (60, 1)],
        60: [(60, 3)],
    }


def test_plan_is_optimal_where_best_fit_is_suboptimal():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(plan_layouts(histogram, 100, 30), histogram, 100) < 1100
    histogram = {45: 1000, 40: 1000, 30: 2000, 28: 1000, 27: 1000}
    assert count_sequences(plan_layouts(histogram, 100, 6), histogram, 100) == 2000
    assert count_sequences(pack_best_fit([], histogram, 100), histogram, 100) > 2300


def test_slots_reuse_spare_capacity_from_rounding():
    remaining = Counter({52: 2, 47: 1, 38: 2})
    layouts = fill_configuration([40, 60], 2, remaining, 100)
    assert layouts == [
        PackingLayout(((52, 1), (47, 1)), 1),
        PackingLayout(((52, 1), (38, 1)), 1),
    ]
    assert +remaining == {38: 1}


@pytest.mark.parametrize("groups", [1, 3, 20])
def test_packs_each_piece_exactly_once_for_any_group_count(groups):
    rng = random.Random(groups)
    for _ in range(100):
        lengths = rng.sample(range(1, 101), rng.randint(1, 30))
        histogram = {length: rng.choice([1, 7, 500]) for length in lengths}
        lower_bound = sum(length * count for length, count in histogram.items()) / 100
        assert (
            count_sequences(plan_layouts(histogram, 100, groups), histogram, 100)
            < 2 * lower_bound + 1
        )


def test_histogram_best_fit_matches_per_piece_best_fit():
    lengths = random.Random(0).choices(range(1, 65), k=700)
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [i for i, load in enumerate(bin_loads) if load + length <= 64]
        if candidate_bins:
            bin_loads[max(candidate_bins, key=bin_loads.__getitem__)] += length
        else:
            bin_loads.append(length)
    layouts = pack_best_fit([], Counter(lengths), 64)
    assert sorted(
        layout.filled() for layout in layouts for _ in range(layout.sequences)
    ) == sorted(bin_loads)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_plans_are_near_optimal_and_bounded_in_size_at_any_scale(scale):
    lengths = (
        np.random.default_rng(0)
        .lognormal(6.4, 0.8, 20_000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    histogram = {length: count * scale for length, count in Counter(lengths).items()}
    layouts = plan_layouts(histogram, 2048, 256)
    assert (
        count_sequences(layouts, histogram, 2048) <= 1.005 * sum(lengths) * scale / 2048
    )
    assert sum(len(layout.parts) for layout in layouts) < 10 * 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_through_packing(spark, name):
    documents = [
        *make_edge_case_documents(),
        (20, EDGE_CASE_TEXT),
        (21, "a " * 62 + "a"),
        (22, "a " * 63 + "a"),
    ]
    packed_df = pack(
        tokenize_and_split(
            add_conflicting_columns(create_documents_df(spark, documents)),
            resolve_tokenizer_path(name),
            64,
            0,
        ),
        64,
    )
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_pieces(documents, name, 64)
    )
    assert {
        row.sequence_id: (row.ids, row.offsets)
        for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: (
            b"".join(row.ids for row in pieces),
            [row.offset for row in pieces],
        )
        for sequence_id, pieces in collect_sequences(rows, 64).items()
    }


def test_handles_skewed_lengths_and_conflicting_columns(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    pieces_df = add_conflicting_columns(
        create_small_df(spark, [(1, 0)] * 500, "doc_id long, piece int")
    ).drop("length")
    rows = pack(
        pieces_df.selectExpr("*", "10 AS length", "'old' AS offset"), 100
    ).collect()
    assert len(collect_sequences(rows, 100)) == 50 and {row.ticket for row in rows} == {
        "ticket"
    }


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(
        recipe.tokenize_documents(create_documents_df(spark, [])), 2048
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack(
            create_small_df(
                spark,
                [(1, 0, None), (2, 0, 0), (3, 0, 101), (4, 0, 100)],
                PIECES_SCHEMA,
            ),
            100,
        )


def test_query_packing_overhead_is_within_one_percent(spark, typical):
    documents = (
        recipe.read_table(spark, typical, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.sequence_packing(spark, typical).collect()
    expected = expected_pieces(documents, recipe.TOKENIZER_FILENAME, 2048)
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len(collect_sequences(rows, 2048))
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
