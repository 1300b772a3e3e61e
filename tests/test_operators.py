"""Test the generic operators against brute-force results, using small size limits to exercise every split path."""

import random
import subprocess
import sys
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, spark_partition_id
from spinlake.operators.communities import find_communities
from spinlake.operators.components import connected_components
from spinlake.operators.cooccurrence import SharedGroups
from spinlake.operators.joins import (
    TILE_COLUMNS,
    lookup_join,
    salt_into_tiles,
    tiled_join,
)
from spinlake.operators.ranking import (
    with_global_index,
    with_group_row_number,
    top_k_per_group,
)
from spinlake.operators.sequences import sum_by_asof_label, runs, with_next_values
from spinlake.operators.set_similarity import (
    BandLayout,
    generate_candidate_pairs,
    compute_signatures,
    find_similar_sets,
)
from spinlake.operators.walks import pagerank, random_walk_with_restart
from tests.plain import to_multiset, group_by_key, modularity, collect_tuples


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate production-sized tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


@pytest.fixture
def rng() -> random.Random:
    return random.Random(5)


def test_lookup_join_splits_skewed_key_when_lookup_is_aggregated_by_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS payload"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )
    assert sum(row["count"] for row in joined_df.collect()) == 90_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_tiled_join_matches_inner_join_with_bounded_tile_size(spark):
    left_df = spark.range(300).selectExpr("if(id < 200, 0, id % 7) AS key", "id AS a")
    right_df = spark.range(150).selectExpr("if(id < 100, 0, id % 9) AS key", "id AS b")
    assert to_multiset(tiled_join(left_df, right_df, "key", size=20)) == to_multiset(
        left_df.join(right_df, "key")
    )
    for salted_df in salt_into_tiles(left_df, right_df, "key", size=20):
        assert (
            salted_df.groupBy("key", *TILE_COLUMNS)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 40
        )


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id")
    top_k_df = top_k_per_group(df, ["key"], [desc("id")], 2, "rank")
    assert sorted(collect_tuples(top_k_df)) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert (
        "row_number(), 2, Partial"
        in top_k_df._jdf.queryExecution().executedPlan().toString()
    )


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "if(id % 3 = 0, NULL, id % 5) AS key", "id"
    )
    assert sorted(
        collect_tuples(
            with_global_index(df, [desc("id")], "index").select("id", "index")
        )
    ) == [(row_id, 999 - row_id) for row_id in range(1000)]
    expected = [
        (key, n, rank)
        for key, ids in group_by_key(collect_tuples(df)).items()
        for rank, n in enumerate(sorted(ids), 1)
    ]
    assert to_multiset(with_group_row_number(df, ["key"], ["id"], "rank")) == Counter(
        expected
    )


@pytest.mark.parametrize("widths", [(1,), (10,), (4, 32), (10_000,)])
def test_with_next_values_crosses_bucket_boundaries(spark, rng, widths):
    row_keys = [
        (rng.choice("aaabc"), rng.randrange(-99, 99), rng.randrange(3))
        for _ in range(300)
    ]
    values = {row_key: rng.choice([None, 1, 2]) for row_key in row_keys}
    expected = [
        (*row_key, values[row_key], next_key and next_key[1], values.get(next_key))
        for group in group_by_key(
            (row_key[0], row_key) for row_key in sorted(values)
        ).values()
        for row_key, next_key in pairwise([*group, None])
    ]
    df = spark.createDataFrame(
        [(*row_key, value) for row_key, value in values.items()],
        "key string, t long, n int, v int",
    )
    assert to_multiset(
        with_next_values(df, ["key"], ["t", "n"], ["t", "v"], widths)
    ) == Counter(expected)


def test_with_next_values_distributes_single_key_across_partitions(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr("id div 1000000 AS key", "id AS t")
    counts_df = (
        with_next_values(df, ["key"], ["t"], ["t"], [100])
        .groupBy(spark_partition_id())
        .agg(F.count("next_t"))
    )
    partition_sizes = [size for _, size in collect_tuples(counts_df)]
    assert sum(partition_sizes) == 99_999 and max(partition_sizes) < 30_000


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_sum_by_asof_label_forward_fills_labels_across_buckets(spark, rng, width):
    labels = [
        (rng.choice("ab"), rng.randrange(20, 200, 20), rng.choice("xyz"), 0)
        for _ in range(12)
    ]
    amounts = [
        (rng.choice("abc"), rng.randrange(200), None, rng.randrange(1, 9))
        for _ in range(400)
    ]
    expected = Counter()
    for key, time, _, amount in amounts:
        if prior_labels := [row for row in labels if row[0] == key and row[1] <= time]:
            expected[max(prior_labels)[2]] += amount
    df = spark.createDataFrame(
        labels + amounts, "key string, t long, label string, amount long"
    )
    assert (
        dict(
            collect_tuples(
                sum_by_asof_label(df, ["key"], "t", "label", ["amount"], width)
            )
        )
        == expected
    )


@pytest.mark.parametrize("width", [1, 10, 10_000])
def test_runs_are_merged_across_buckets(spark, rng, width):
    times = [
        (key, time) for key in "ab" for time in sorted(rng.sample(range(300), 120))
    ]
    rows = [(key, time, rng.choice("xxxxy"), rng.randrange(3)) for key, time in times]
    expected = []
    for key in "ab":
        state_runs = [
            list(run)
            for _, run in groupby(
                (row for row in rows if row[0] == key), lambda row: row[2]
            )
        ]
        for run_number, (run, next_run) in enumerate(pairwise([*state_runs, None]), 1):
            expected.append(
                (
                    key,
                    run_number,
                    run[0][2],
                    run[0][1],
                    next_run and next_run[0][1],
                    sum(row[3] for row in run),
                )
            )
    df = spark.createDataFrame(rows, "key string, t long, state string, amount long")
    assert to_multiset(runs(df, ["key"], "t", "state", "amount", width)) == Counter(
        expected
    )


def create_vector_df(spark, id_column: str, vectors: np.ndarray):
    return spark.createDataFrame(
        pd.DataFrame({id_column: range(len(vectors)), "vector": vectors.tolist()})
    )


def members(spark, sets: list, schema: str):
    return spark.createDataFrame(
        [(set_id, item) for set_id, items in enumerate(sets) for item in items], schema
    )


@pytest.mark.parametrize(
    ("minimum", "block_items", "tile_memberships"),
    [(1, 64, 10_000), (3, 4, 10_000), (12, 7, 40)],
)
def test_cooccurrence_counts_are_exact_for_any_tiling(
    spark, rng, minimum, block_items, tile_memberships
):
    groups = [set(range(30))] * 2 + [
        {int(30 * rng.random() ** 2) for _ in range(rng.randrange(9))}
        for _ in range(150)
    ]
    df = members(spark, groups, "group int, label int")
    cooccurrence = SharedGroups.of(df, minimum)
    label_by_item = dict(collect_tuples(cooccurrence.items.select("item", "label")))
    pairs_df = cooccurrence.pairs(None, block_items, tile_memberships)
    for size, itemsets_df in [(2, pairs_df), (3, cooccurrence.triples(pairs_df))]:
        counts = Counter(
            subset for labels in groups for subset in combinations(sorted(labels), size)
        )
        actual = [
            (tuple(sorted(label_by_item[item] for item in items)), count)
            for *items, count in collect_tuples(itemsets_df)
        ]
        assert sorted(actual) == sorted(
            entry for entry in counts.items() if entry[1] >= minimum
        )


def test_top_k_pairs_are_bounded_when_groups_contain_every_item(spark):
    cooccurrence = SharedGroups.of(
        members(spark, [range(1000)] * 4, "group int, label int"), minimum=3
    )
    pairs = collect_tuples(cooccurrence.pairs(best=2))
    assert sorted(pairs) == [(a, b, 4) for a in range(999) for b in (998, 999) if a < b]


def test_large_groups_bypass_tiled_product_so_pair_count_is_linear(spark, monkeypatch):
    original_tiles, tile_dfs = SharedGroups.tiles, []
    monkeypatch.setattr(
        SharedGroups,
        "tiles",
        lambda *args: tile_dfs.append(original_tiles(*args)) or tile_dfs[-1],
    )
    dense_df = spark.range(5 * 20_000).selectExpr(
        "id % 5 AS group", "id div 5 AS label"
    )
    assert SharedGroups.of(dense_df, minimum=3).pairs(best=2).count() <= 3 * 20_000
    assert tile_dfs[0].isEmpty()


def test_both_sides_of_every_tile_are_bounded(spark):
    groups = [[*range(16), 16 + group_id % 160] for group_id in range(480)]
    tiles_df = SharedGroups.of(members(spark, groups, "group int, label int"), 3).tiles(
        [], 16, 200
    )
    sizes_df = tiles_df.groupBy("left_block", "block", "part").agg(
        F.sum(F.size("left_codes") + F.size("codes"))
    )
    assert max(size for *_, size in collect_tuples(sizes_df)) <= 3 * 200


def test_find_similar_sets_returns_all_identical_sets_and_no_false_positives(
    spark, rng
):
    base_sets = [set(rng.sample(range(400), 24)) for _ in range(15)]
    sets = [
        set(rng.sample(sorted(rng.choice(base_sets)), rng.randrange(8, 24)))
        for _ in range(120)
    ] + [base_sets[0]] * 60
    df = members(spark, [[*items, *items] for items in sets], "owner int, item int")
    eligible = [(owner, items) for owner, items in enumerate(sets) if len(items) >= 10]
    jaccard_scores = [
        (a, b, len(x & y) / len(x | y)) for (a, x), (b, y) in combinations(eligible, 2)
    ]
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.5}
    high_recall_layout = BandLayout(miss_chance=0.005)
    actual, actual_low_limit = (
        sorted(
            collect_tuples(
                find_similar_sets(df, 0.5, 10, high_recall_layout, bucket_limit)
            )
        )
        for bucket_limit in (1000, 2)
    )
    assert actual == actual_low_limit
    assert len(set(actual)) == len(actual) >= 0.99 * len(expected)
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_sets_sharing_only_popular_items_are_rarely_candidates(spark):
    sets = [
        [*range(10), *range(100 * owner, 100 * owner + 15)] for owner in range(1, 2001)
    ]
    df = members(spark, sets, "owner int, item int").withColumn("size", lit(25))
    total_pairs = 2000 * 1999 / 2
    assert (
        generate_candidate_pairs(df, 0.5, hashes=3, bands=40, crowd=20).count()
        < 0.002 * total_pairs
    )


@pytest.mark.parametrize("size", [20, 600])
def test_dissimilar_sets_colliding_in_small_buckets_are_not_candidates(spark, size):
    common_items = range(size * 2 // 5)
    sets = [
        [*common_items, *range(size * owner, size * (owner + 1) - len(common_items))]
        for owner in range(1, 41)
    ]
    # The last two sets are exactly at the Jaccard threshold and have different bitmap widths.
    sets += [range(-size, 0), range(-2 * size, 0)]
    df = members(spark, sets, "owner int, item int").withColumn(
        "size", expr(f"if(owner = 41, 2, 1) * {size}")
    )
    assert collect_tuples(
        generate_candidate_pairs(df, 0.5, hashes=3, bands=80).select("a", "b")
    ) == [(40, 41)]


def test_random_collisions_on_popular_items_yield_fewer_candidates_than_sets(
    spark, rng
):
    weights = [1 / rank for rank in range(1, 2001)]
    sets = [set(rng.choices(range(2000), weights, k=40)) for _ in range(1500)]
    rows = [
        (owner, item, len(items)) for owner, items in enumerate(sets) for item in items
    ]
    df = spark.createDataFrame(rows, "owner int, item int, size int")
    assert generate_candidate_pairs(df, 0.5, hashes=3, bands=23).count() < len(sets)


def test_minhash_signatures_estimate_jaccard_regardless_of_chunk_size(spark):
    df = members(
        spark, [range(300), range(100, 400)], "owner int, item int"
    ).withColumn("size", lit(300))
    unchunked, chunked = (
        sorted(collect_tuples(compute_signatures(df, 2000, chunk_size)))
        for chunk_size in (300, 40)
    )
    assert unchunked == chunked and np.mean(
        np.equal(unchunked[0][2], unchunked[1][2])
    ) == pytest.approx(0.5, abs=0.04)


@pytest.mark.parametrize("hashes", [3, 5, 9])
def test_band_layout_uses_fewest_bands_for_false_negative_rate(hashes):
    num_bands = BandLayout(hashes, 0.05).bands(0.5)
    assert (1 - 0.5**hashes) ** num_bands <= 0.05 < (1 - 0.5**hashes) ** (num_bands - 1)


def test_connected_components_finds_long_chain_star_and_pair(spark):
    edges = [
        *pairwise(range(300)),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    components = sorted(
        map(
            sorted,
            group_by_key(
                (component, node) for node, component in collect_tuples(result_df)
            ).values(),
        )
    )
    assert components == [list(range(300)), [*range(400, 600), 999], [700, 701]]


@pytest.mark.parametrize(
    "walk",
    [
        lambda edges_df, hub_edges: pagerank(
            edges_df, iterations=3, hub_edges=hub_edges
        ),
        lambda edges_df, hub_edges: random_walk_with_restart(
            edges_df, seeds=2, iterations=2, restart=0.3, hub_edges=hub_edges
        ),
    ],
)
def test_salting_hub_nodes_preserves_walk_scores(spark, rng, walk):
    weights = Counter(
        (rng.choice([0, rng.randrange(20)]), rng.choice([1, rng.randrange(30)]))
        for _ in range(200)
    )
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "source int, target int, weight int")
    unsalted, salted = (
        {row[:-1]: row[-1] for row in collect_tuples(walk(edges_df, hub_edges))}
        for hub_edges in (1000, 3)
    )
    assert salted == pytest.approx(unsalted)


def test_find_communities_recovers_planted_cliques(spark):
    cliques = [
        (a, b, 3)
        for start in range(0, 24, 6)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    bridges = [(start + 5, (start + 6) % 24, 1) for start in range(0, 24, 6)]
    result_df = find_communities(
        spark.createDataFrame(cliques + bridges, "a int, b int, weight int")
    )
    assert {node: community for node, _, community in collect_tuples(result_df)} == {
        node: node - node % 6 for node in range(24)
    }


@pytest.mark.parametrize(
    "edges",
    [[(0, 1)], [(0, leaf) for leaf in range(1, 9)], list(combinations(range(5), 2))],
)
def test_modularity_is_non_negative_without_community_structure(spark, edges):
    result_df = find_communities(
        spark.createDataFrame(edges, "a int, b int").withColumn("weight", lit(1))
    )
    assert (
        modularity(
            dict.fromkeys(edges, 1),
            {node: community for node, _, community in collect_tuples(result_df)},
        )
        >= 0
    )
