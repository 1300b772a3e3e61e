"""Test shard assignment against a single-process cumulative sum."""

import re
import zlib
from collections import Counter

import pytest

from spinlake.llm import queries
from spinlake.llm.recipe import read_table
from spinlake.llm.shards import assign_shards, write_shards
from tests.llm.corpus import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def expected_shards(documents, num_shards):
    sizes = [len((text or "").encode()) + 1 for _, text in documents]
    offset = 0
    total_size = sum(sizes)
    shard_counts = Counter()
    for (doc_id, text), size in zip(documents, sizes):
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        yield doc_id, text, size, shard, shard_counts[shard]
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1


def test_offsets_accumulate_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 13,
        }
    )
    documents = [(n, generate_text(n, n * 37 % 90)) for n in range(300)]
    sharded_df = assign_shards(create_documents_df(spark, reversed(documents)), 7)
    assert to_multiset(sharded_df) == to_multiset(expected_shards(documents, 7))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(sharded_df)
    )


def test_edge_case_and_duplicate_rows_get_unique_slots(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    documents = make_edge_case_documents() + [(9, "the same row " * 100)] * 200
    rows = assign_shards(
        add_conflicting_columns(create_documents_df(spark, documents)), 4
    ).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(documents)
    assert all(
        row.row == "row" and row.size == len((row.text or "").encode()) + 1
        for row in rows
    )
    shard_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in shard_counts for n in range(shard_counts[shard])
    }
    doc_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))


def test_write_shards_round_trip(spark, tmp_path):
    documents = [(n, generate_text(n, 20)) for n in range(40)]
    write_shards(create_documents_df(spark, documents), 3, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "size", "shard", "slot"
    )
    assert to_multiset(written_df) == to_multiset(expected_shards(documents, 3))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(create_documents_df(spark, []), 8).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(create_documents_df(spark, []), 0)


def test_sharding_query_returns_eight_balanced_shards(spark, typical):
    documents = sorted(
        read_table(spark, typical, "documents").select("doc_id", "text").collect()
    )
    rows = queries.sharding(spark, typical).collect()
    assert to_multiset(rows) == to_multiset(
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, size, shard, slot in expected_shards(documents, 8)
    )
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert all(
        abs(shard_size - sum(shard_sizes) / 8) <= max(row.size for row in rows)
        for shard_size in shard_sizes
    )
