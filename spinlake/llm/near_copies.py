"""Near-duplicate detection with MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets collapse into one node. Each node in a bucket is compared only with the bucket's
hub, so a bucket produces fewer edges than it has nodes. Candidate edges are verified against the full shingle sets.

An *unmatched* spoke, one below the similarity threshold with its hub, may still match another spoke. Many can be pruned
because they have too many unique shingles. The rest become hubs of task-local stars in tiles of bounded size, which
emit only the edges that merge components. This preserves connectivity between all matching nodes in a bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    collect_list,
    count,
    explode,
    expr,
    first,
    size,
    xxhash64,
)

from spinlake.llm.arrays import sizes_to_bounds, rechunk_batches
from spinlake.llm.corpus import (
    document_key,
    select_keyed_texts,
    pack_row,
    unpack_rows,
    schema_with_key,
)
from spinlake.llm.minhash import (
    compute_band_buckets,
    compute_set_digests,
    build_shingle_sets,
    compute_signatures,
)
from spinlake.operators.components import connected_components
from spinlake.operators.joins import TILE_COLUMNS, lookup_join, salt_into_tiles
from spinlake.workspace import keeps_only_result, materialize

_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace and with A-Z lowercased. Signatures have
    ``bands`` bands of ``band_rows`` bins each. With the defaults, a pair exactly at the threshold shares no bucket about
    five times in a million. A task compares about ``tile_size`` unmatched spokes with as many spokes at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    tile_size: int = 256


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group documents into connected components of near duplicates, comparing their full texts.

    Returns one row per input row: ``doc_id``, the shingle set size ``n_shingles``, the group's smallest id as
    ``component_id``, and ``kept``, which marks the group's representative.

    A text with too few words has one shingle. A null, empty or blank text has none and never matches. A null id is
    kept only if its group has no other id. Ties between different texts with the smallest id are broken by hash. Rows
    with the same id and text get the same result, and empty input produces empty output.
    """
    return _assign_representatives(docs, similarity).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key <=> leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return exactly one unchanged row for each group found by ``group_near_duplicates``."""
    duplicate_keys = (
        _assign_representatives(docs, similarity)
        .filter("NOT key <=> leader")
        .select("key")
        .distinct()
    )
    rows = docs.select(pack_row(), document_key()).dropDuplicates(["key"])
    return unpack_rows(rows.join(duplicate_keys, "key", "left_anti"))


@keeps_only_result
def _assign_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    texts = select_keyed_texts(docs)
    schema = schema_with_key(texts, "n_shingles long, node binary, buckets array<long>")
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_batches, similarity), schema)
    )
    non_empty = sketches.filter("n_shingles > 0")
    nodes = materialize(
        non_empty.groupBy("node").agg(
            F.min("key").alias("key"), first("buckets").alias("buckets")
        )
    )

    edges = materialize(build_star_edges(nodes))
    endpoints = edges.selectExpr("explode(array(node, hub)) AS node").distinct()
    candidate_texts = lookup_join(
        texts, nodes.select("node", "key").join(endpoints, "node"), "key"
    )
    candidate_texts = candidate_texts.select("node", "text").dropDuplicates(["node"])
    shingle_sets = materialize(
        candidate_texts.mapInArrow(
            partial(_shingle_batches, similarity), "node binary, shingles array<long>"
        )
    )
    spokes = materialize(_verify_edges(edges, shingle_sets, similarity.percent))
    verified_edges = (
        spokes.filter("linked")
        .selectExpr("node AS a", "hub AS b")
        .union(_link_unmatched_spokes(spokes, similarity))
    )

    members = nodes.select("node", "key").join(
        connected_components(verified_edges), "node", "left"
    )
    members = materialize(
        members.withColumn("component", coalesce("component", "node"))
    )
    representatives = lookup_join(
        members,
        members.groupBy("component").agg(F.min("key").alias("leader")),
        "component",
    )
    assigned = lookup_join(
        sketches, representatives.select("node", "leader"), "node", "left"
    )
    return assigned.select(
        "key", "n_shingles", coalesce("leader", "key").alias("leader")
    )


def build_star_edges(nodes: DataFrame) -> DataFrame:
    """Build a candidate edge from every ``node`` to the ``hub`` of each of its ``buckets``.

    The hub is the member with the most collisions across its buckets. Among edited copies of a document, that is the
    one closest to the original, so most edges pass verification and different bands produce the same edges.
    """
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    scored_nodes = materialize(
        lookup_join(memberships, shared_buckets.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(
            F.sum("others").alias("popularity"), collect_list("bucket").alias("buckets")
        )
    )
    memberships = scored_nodes.select(
        "node", "popularity", explode("buckets").alias("bucket")
    )
    hubs = memberships.groupBy("bucket").agg(
        expr("max(struct(popularity, node)).node AS hub")
    )
    return (
        lookup_join(memberships, hubs, "bucket")
        .filter("node != hub")
        .select("node", "hub")
        .distinct()
    )


def _verify_edges(edges: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    pairs = lookup_join(
        lookup_join(edges, shingle_sets, "node"),
        shingle_sets.toDF("hub", "hub_shingles"),
        "hub",
    )
    overlap = size(array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = size("shingles").cast("long") + size("hub_shingles")
    return pairs.select(
        "hub",
        "node",
        "shingles",
        ((100 + percent) * overlap >= percent * total_size).alias("linked"),
    )


def _link_unmatched_spokes(
    spokes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect each unmatched spoke to all similar spokes of the same hub."""
    candidates = materialize(_filter_candidate_spokes(spokes, similarity.percent))
    sides = salt_into_tiles(
        candidates.filter("NOT linked"), candidates, "hub", similarity.tile_size
    )
    # Both sides derive from the same DataFrame, so re-alias their columns to avoid ambiguous references.
    unmatched, peers = (
        side.toDF(*side.columns).groupBy("hub", *TILE_COLUMNS) for side in sides
    )
    return unmatched.cogroup(peers).applyInArrow(
        lambda left, right: _link_tile(left, right, similarity.percent),
        "a binary, b binary",
    )


def _filter_candidate_spokes(spokes: DataFrame, percent: int) -> DataFrame:
    """For hubs with an unmatched spoke, keep the spokes that share enough shingles to possibly match another spoke."""
    hub_stats = spokes.groupBy("hub").agg(
        expr("count(*) > 1 AND NOT every(linked) AS unsettled"),
        expr("min(size(shingles)) AS smallest"),
    )
    members = lookup_join(spokes, hub_stats.filter("unsettled"), "hub").withColumn(
        "holder", xxhash64("node")
    )
    spoke_shingles = members.select(
        "hub", "holder", explode("shingles").alias("shingle")
    )
    shingle_counts = spoke_shingles.groupBy("hub", "shingle").agg(
        count("*").alias("n"), F.min("holder").alias("holder")
    )
    unique_counts = (
        shingle_counts.filter("n = 1")
        .groupBy("hub", "holder")
        .agg(count("*").alias("own"))
    )
    return (
        lookup_join(members, unique_counts, ["hub", "holder"], "left")
        .withColumns(
            {
                "n": size("shingles").cast("long"),
                "shared": expr("size(shingles) - coalesce(own, 0)"),
            }
        )
        .filter(
            f"100 * shared >= {percent} * n AND {100 + percent} * shared >= {percent} * (n + smallest)"
        )
        .select(*spokes.columns)
    )


def _link_tile(unmatched: pa.Table, peers: pa.Table, percent: int) -> pa.Table:
    """Compare each unmatched spoke with the spokes in its tile, emitting one edge per newly merged component."""
    (tile,) = (
        pa.concat_tables([unmatched, peers], promote_options="default")
        .combine_chunks()
        .to_batches()
    )
    shingle_ids = tile["shingles"].flatten().dictionary_encode().indices.to_numpy()
    sizes = tile["shingles"].value_lengths().to_numpy().astype(np.int64)
    bounds = sizes_to_bounds(sizes)
    matches_hub = tile["linked"].to_numpy(zero_copy_only=False)
    components = np.where(
        matches_hub, -1, tile["node"].dictionary_encode().indices.to_numpy()
    )
    edges = []
    for spoke in range(len(unmatched)):
        in_spoke = np.zeros(len(shingle_ids), bool)
        in_spoke[shingle_ids[bounds[spoke] : bounds[spoke + 1]]] = True
        overlap = np.add.reduceat(in_spoke[shingle_ids], bounds[:-1], dtype=np.int64)
        is_similar = (100 + percent) * overlap >= percent * (sizes + sizes[spoke])
        matches = np.flatnonzero(is_similar & (components != components[spoke]))
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[spoke]
        edges += [(spoke, neighbour) for neighbour in matches[first_indices]]
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": tile["node"].take(a), "b": tile["node"].take(b)})


def _sketch_batches(
    similarity: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, _CHUNK_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        buckets = compute_band_buckets(
            compute_signatures(shingle_sets, similarity.bands * similarity.band_rows),
            similarity.bands,
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": shingle_sets.sizes(),
                "node": compute_set_digests(shingle_sets),
                "buckets": buckets.to_arrow(),
            }
        )


def _shingle_batches(
    similarity: SimilaritySettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches, _CHUNK_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"node": batch["node"], "shingles": shingle_sets.to_arrow()}
        )
