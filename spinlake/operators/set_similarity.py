"""Set similarity join: MinHash LSH candidate generation followed by exact Jaccard verification."""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    xxhash64,
)

from spinlake.operators.joins import lookup_join, tiled_join
from spinlake.operators.kernels import min_hashes
from spinlake.operators.ranking import with_group_row_number
from spinlake.workspace import materialize

# Maximum number of sets in a bucket before prefix filtering is applied.
HOT_BUCKET_THRESHOLD = 100

# Larger sets are split into parts so that their signatures are computed across several tasks.
_ITEMS_PER_PART = 50_000

# Minimum bitmap bits per item, and the bounds on bitmap width in 64-bit words.
_BITS_PER_ITEM = 4
_FEWEST_WORDS, _MOST_WORDS = 2, 2048

# Maximum width of a bitmap that is replicated to each of its set's buckets.
_INLINE_BITMAP_WORDS = 16


@dataclass(frozen=True)
class BandLayout:
    """LSH banding parameters: ``hashes`` per band and the false negative rate ``miss_chance`` at the threshold.

    Longer bands yield fewer false positives, but each extra hash roughly doubles the band count at a threshold of 0.5.
    """

    hashes: int = 3
    miss_chance: float = 0.05

    def bands(self, threshold: float) -> int:
        """Return the number of bands needed to achieve ``miss_chance`` at ``threshold``."""
        return math.ceil(
            math.log(self.miss_chance) / math.log1p(-min(threshold**self.hashes, 0.999))
        )


def find_similar_sets(
    members: DataFrame,
    threshold: float,
    min_size: int,
    layout: BandLayout = BandLayout(),
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find owner pairs ``a < b`` whose sets have a ``jaccard`` similarity of at least ``threshold``.

    ``members`` has ``owner`` and ``item`` columns; sets smaller than ``min_size`` are excluded. Identical sets are
    deduplicated before the search, so they are never missed and do not inflate buckets.
    """
    members = materialize(members.select("owner", "item").distinct())
    owners = materialize(_assign_representatives(members, min_size))
    distinct_sets = owners.filter("owner = delegate").select("owner", "size")
    representative_members = lookup_join(members, distinct_sets, "owner")
    candidates = materialize(
        generate_candidate_pairs(
            representative_members,
            threshold,
            layout.hashes,
            layout.bands(threshold),
            crowd,
        )
    )
    candidate_owners = materialize(
        candidates.selectExpr("explode(array(a, b)) AS owner").distinct()
    )
    candidate_members = lookup_join(members, candidate_owners, "owner")
    verified_pairs = (
        lookup_join(candidates, candidate_members.toDF("a", "item"), "a")
        .join(candidate_members.toDF("b", "item"), ["b", "item"], "left_semi")
        .groupBy("a", "b", "size_a", "size_b")
        .agg(expr("count(*) / (size_a + size_b - count(*)) AS jaccard"))
        .filter(col("jaccard") >= threshold)
        .select("a", "b", "jaccard")
    )
    return _expand_to_owner_pairs(verified_pairs, owners)


def generate_candidate_pairs(
    members: DataFrame,
    threshold: float,
    hashes: int,
    bands: int,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``(a, b, size_a, size_b)`` that share an LSH bucket and pass the size and bitmap filters.

    A few popular items can put a large share of all sets into one bucket, so buckets larger than ``crowd`` are split
    by prefix filtering, which drops no similar pairs. Random collisions grow faster than the number of sets, so the
    bitmap filter prunes them within the join task. Only pairs involving a large set are shuffled before that filter.
    """
    buckets_expr = f"transform(sequence(0, {bands - 1}), n -> xxhash64(n, slice(signature, n * {hashes} + 1, {hashes})))"
    band_hashes = materialize(
        compute_signatures(members, hashes * bands).selectExpr(
            f"{buckets_expr} AS buckets", "owner", "size"
        )
    )
    bucketed = band_hashes.selectExpr("explode(buckets) AS bucket", "owner", "size")
    shared_buckets = materialize(_drop_singleton_buckets(bucketed))
    buckets = shared_buckets.filter(col("count") <= crowd).drop("count")
    hot_buckets = shared_buckets.filter(col("count") > crowd)
    if not hot_buckets.isEmpty():
        prefix_items = _select_prefix_items(
            lookup_join(members, hot_buckets.select("owner").distinct(), "owner"),
            threshold,
        )
        sub_buckets = lookup_join(prefix_items, hot_buckets, "owner").select(
            xxhash64("bucket", "item").alias("bucket"), "owner", "size"
        )
        sub_buckets = materialize(sub_buckets)
        buckets = buckets.unionByName(
            _drop_singleton_buckets(sub_buckets).drop("count")
        )

    bitmaps = materialize(_build_bitmaps(members))
    buckets_with_bitmaps = materialize(
        lookup_join(
            buckets,
            bitmaps.filter(size("bits") <= _INLINE_BITMAP_WORDS),
            "owner",
            "left",
        )
    )
    left, right = (
        buckets_with_bitmaps.toDF("bucket", side, f"size_{side}", f"bits_{side}")
        for side in "ab"
    )
    pairs = (
        tiled_join(left, right, "bucket")
        .filter(
            f"a < b AND least(size_a, size_b) / greatest(size_a, size_b) >= {threshold!r}D"
        )
        .filter(isnull("bits_a") | isnull("bits_b") | _passes_bitmap_filter(threshold))
        .drop("bucket", "bits_a", "bits_b")
        .distinct()
    )
    pairs_with_bitmaps = lookup_join(
        lookup_join(pairs, bitmaps.toDF("a", "bits_a"), "a"),
        bitmaps.toDF("b", "bits_b"),
        "b",
    )
    return pairs_with_bitmaps.filter(_passes_bitmap_filter(threshold)).drop(
        "bits_a", "bits_b"
    )


def _drop_singleton_buckets(df: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one row, and add the bucket size as ``count``."""
    return lookup_join(df, df.groupBy("bucket").count().filter("count > 1"), "bucket")


def _build_bitmaps(members: DataFrame) -> DataFrame:
    """Hash each owner's items into the bitmap ``bits``, whose word count is a power of two that grows with set size."""
    width_expr = f"pow(2, ceil(log2(size * {_BITS_PER_ITEM} / 64)))"
    bit_positions = members.selectExpr(
        "owner",
        f"int(least(greatest({width_expr}, {_FEWEST_WORDS}), {_MOST_WORDS})) AS width",
        "int(pmod(xxhash64(item), 64 * width)) AS place",
    )
    return (
        bit_positions.groupBy("owner", "width", expr("int(place div 64) AS word"))
        .agg(expr("bit_or(shiftleft(1L, place % 64)) AS bits"))
        .groupBy("owner", "width")
        .agg(expr("map_from_entries(collect_list(struct(word, bits))) AS words"))
        .selectExpr(
            "owner",
            "transform(sequence(0, width - 1), n -> coalesce(try_element_at(words, n), 0L)) AS bits",
        )
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check whether a pair's bitmaps allow it to reach the threshold, with no false negatives.

    Each bit set only in the wider bitmap implies at least one item outside the intersection.
    Bitmaps of equal width are compared in both directions.
    """

    def build_overlap_bound(large: str, small: str) -> str:
        unmatched_bits = f"transform(bits_{large}, (word, n) -> bit_count(word & ~bits_{small}[n % size(bits_{small})]))"
        upper_bound = f"size_{large} - aggregate({unmatched_bits}, 0, (total, bits) -> total + bits)"
        return (
            f"if(size(bits_{large}) >= size(bits_{small}), {upper_bound}, size_{large})"
        )

    max_overlap = expr(
        f"least({build_overlap_bound('a', 'b')}, {build_overlap_bound('b', 'a')})"
    )
    return (
        max_overlap * (1 + threshold + 1e-9)
        >= (col("size_a") + col("size_b")) * threshold
    )


def _select_prefix_items(members: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each set's rarest items that any two similar sets share at least one (prefix filtering)."""
    with_frequency = lookup_join(members, members.groupBy("item").count(), "item")
    ranked = with_group_row_number(
        with_frequency, ["owner"], ["count", "item"], "rarity"
    )
    return ranked.filter(
        col("rarity") <= ceil(col("size") * (1 - threshold)) + 1
    ).select("owner", "item")


def _assign_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Return each owner's set ``size`` and ``delegate``, the smallest owner ID with the same 128-bit fingerprint."""
    fingerprint = [
        bit_xor(xxhash64(lit(seed), "item")).alias(f"print_{seed}") for seed in range(2)
    ]
    sets = (
        members.groupBy("owner")
        .agg(count("*").alias("size"), *fingerprint)
        .filter(col("size") >= min_size)
    )
    dedup_keys = ["size", "print_0", "print_1"]
    representatives = sets.groupBy(*dedup_keys).agg(F.min("owner").alias("delegate"))
    return lookup_join(sets, representatives, dedup_keys).select(
        "owner", "delegate", "size"
    )


def _expand_to_owner_pairs(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand representative pairs to all their owners, and add the pairs of owners with identical sets."""
    self_pairs = (
        owners.filter("owner != delegate")
        .selectExpr("delegate AS a", "delegate AS b", "1D AS jaccard")
        .distinct()
    )
    left_expanded = materialize(
        lookup_join(
            owners.selectExpr("owner AS one", "delegate AS a"),
            pairs.unionByName(self_pairs),
            "a",
        )
    )
    return (
        tiled_join(
            left_expanded, owners.selectExpr("owner AS other", "delegate AS b"), "b"
        )
        .filter("a != b OR one < other")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b", "jaccard")
    )


def compute_signatures(
    members: DataFrame, num_hashes: int, items_per_part: int = _ITEMS_PER_PART
) -> DataFrame:
    """Compute the MinHash ``signature`` of each ``owner`` from rows with an ``item`` and the set's ``size``."""

    @arrow_udf("array<int>")
    def minhash_udf(item_hashes: pa.Array) -> pa.Array:
        return min_hashes(item_hashes, num_hashes)

    def compute_part_signatures(sets: DataFrame) -> DataFrame:
        hashed = sets.selectExpr(
            "owner",
            "size",
            "hash(item) AS code",
            f"pmod(code, ceil(size / {items_per_part})) AS part",
        )
        parts = hashed.groupBy("owner", "size", "part").agg(
            collect_list("code").alias("codes")
        )
        return parts.select("owner", "size", minhash_udf("codes").alias("signature"))

    merged_signatures = (
        compute_part_signatures(members.filter(col("size") > items_per_part))
        .select("owner", "size", posexplode_outer("signature"))
        .groupBy("owner", "size", "pos")
        .agg(F.min("col").alias("minimum"))
        .groupBy("owner", "size")
        .agg(
            sort_array(collect_list(struct("pos", "minimum")))["minimum"].alias(
                "signature"
            )
        )
    )
    return compute_part_signatures(
        members.filter(col("size") <= items_per_part)
    ).unionByName(merged_signatures)
