"""Exact co-occurrence counts of items in groups, such as listeners of two songs or sessions with three artists."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    when,
)

from spinlake.operators.joins import lookup_join, repartition_by_keys
from spinlake.operators.kernels import among_last, tile_counts
from spinlake.operators.ranking import with_global_index, top_k_per_group
from spinlake.workspace import run_concurrently, materialize, create_small_df

BLOCK_ITEMS = 1024
TILE_MEMBERSHIPS = 500_000

# A group with this many items has over two million pairs.
HEAVY_ITEMS = 2048

# An item is encoded as its index followed by a bitmask of this width, with one bit for each of the largest groups.
_MARK_BITS = 12


@dataclass(frozen=True)
class SharedGroups:
    """Frequent itemsets: sets of items that co-occur in at least ``minimum`` groups.

    ``memberships`` holds distinct (``group``, ``label``) rows. ``items`` holds the labels that meet the minimum
    support, with their group count as ``size`` and a dense index ``item`` in descending order of size and label.
    ``largest_groups`` lists the groups with the most labels, along with their label counts.
    """

    memberships: DataFrame
    items: DataFrame
    minimum: int
    largest_groups: list[tuple]

    @classmethod
    def of(cls, memberships: DataFrame, minimum: int) -> "SharedGroups":
        """Index ``memberships``, which should be materialized because it is read several times."""
        frequent_items = (
            memberships.groupBy("label")
            .agg(count("*").alias("size"))
            .filter(col("size") >= minimum)
        )
        groups_by_size = (
            memberships.groupBy("group").count().orderBy(desc("count"), "group")
        )
        items, largest_groups = run_concurrently(
            memberships.sparkSession,
            [
                lambda: with_global_index(
                    frequent_items, [desc("size"), desc("label")], "item"
                ),
                lambda: groups_by_size.take(_MARK_BITS),
            ],
        )
        return cls(memberships, items, minimum, list(map(tuple, largest_groups)))

    def pairs(
        self,
        best: int | None = None,
        block_items: int = BLOCK_ITEMS,
        tile_memberships: int = TILE_MEMBERSHIPS,
        heavy_items: int = HEAVY_ITEMS,
    ) -> DataFrame:
        """Return the item pairs ``a`` < ``b`` with their number of ``shared`` groups.

        Set ``best`` to k if only each item's top k partners are needed, ranked by descending count and then descending
        index. Pairs that are provably outside the top k of both items may then be missing or undercounted.

        This is a tiled sparse matrix product, where each tile pairs two blocks of items. A group sends each tile only
        its items in those two blocks, and tasks return only totals, so a group's pairs are never exploded into rows. A
        tile of very frequent items is salted by group into parts of about ``tile_memberships`` memberships.

        The largest groups are the most expensive, so they are excluded from the product and their contribution is
        added from a per-item bitmask. As long as fewer than ``minimum`` are excluded, every qualifying pair is still
        found through another group. With ``best``, up to twelve groups of at least ``heavy_items`` items are excluded,
        and pairs that occur only in those groups are recovered from the masks.
        """
        minimum = self.minimum
        excluded_groups = [
            group
            for rank, (group, group_size) in enumerate(self.largest_groups, start=1)
            if rank < minimum or (best and group_size >= heavy_items)
        ]
        encoded_items = self._coded_items(excluded_groups)

        def count_tile(tile: pa.Table) -> pa.Table:
            left, right, counts = tile_counts(tile["left_codes"], tile["codes"])
            mask_counts = np.bitwise_count(
                left & right & ((1 << _MARK_BITS) - 1)
            ).astype(np.int64)
            keep = np.flatnonzero(left != right)
            # Prune only unsplit tiles, because each part of a split tile has only partial counts.
            if tile["parts"][0].as_py() == 1:
                support = counts + mask_counts
                keep = keep[support[keep] >= minimum]
                if best:
                    in_left_top_k, in_right_top_k = (
                        among_last(side[keep], support[keep], best)
                        for side in (left, right)
                    )
                    keep = keep[in_left_top_k | in_right_top_k]
            keep = keep[left[keep] < right[keep]]
            columns = {
                "a": left >> _MARK_BITS,
                "b": right >> _MARK_BITS,
                "count": counts,
                "in_largest": mask_counts,
            }
            return pa.table({name: values[keep] for name, values in columns.items()})

        tiles = repartition_by_keys(
            self.tiles(excluded_groups, block_items, tile_memberships),
            "left_block",
            "block",
            "part",
        )
        partial_counts = tiles.groupBy("left_block", "block", "part").applyInArrow(
            count_tile, "a bigint, b bigint, count bigint, in_largest bigint"
        )
        if len(excluded_groups) >= minimum:
            partial_counts = partial_counts.unionByName(
                self._best_by_mask(encoded_items, best)
            )
        totals = partial_counts.groupBy("a", "b").agg(
            (F.sum("count") + F.max("in_largest")).alias("shared")
        )
        return totals.filter(col("shared") >= minimum)

    def tiles(
        self, excluded_groups: list, block_items: int, tile_memberships: int
    ) -> DataFrame:
        """Return one row per non-excluded group and block pair, with its items as ``left_codes`` and ``codes``.

        Each (``left_block``, ``block``) tile is split into ``parts`` based on the measured size of both sides.
        """
        included_df = self.memberships.filter(~col("group").isin(excluded_groups))
        members = lookup_join(included_df, self._coded_items(excluded_groups), "label")
        by_block = members.groupBy("group", expr(f"item div {block_items} AS block"))
        segments = materialize(
            by_block.agg(collect_list("code").alias("codes"), count("*").alias("n"))
        )

        # Generate block pairs from each group's list of block ids, so that no task self-joins an entire group.
        blocks = segments.groupBy("group").agg(
            expr("collect_list((block AS left_block, n AS left_n)) AS blocks")
        )
        block_pairs = (
            repartition_by_keys(
                lookup_join(segments, blocks, "group"), "group", "block"
            )
            .selectExpr("group", "block", "codes", "n", "inline(blocks)")
            .filter("left_block < block OR left_block = block AND n > 1")
        )
        tile_splits = block_pairs.groupBy("left_block", "block").agg(
            expr(f"ceil(sum(n + left_n) / {tile_memberships}) parts")
        )
        left_segments = segments.selectExpr(
            "group", "block AS left_block", "codes AS left_codes"
        )
        return (
            lookup_join(
                lookup_join(block_pairs, left_segments, ["group", "left_block"]),
                tile_splits.filter("parts > 1"),
                tile_splits.columns[:2],
                "left",
            )
            .fillna(1, "parts")
            .selectExpr(
                "left_block",
                "block",
                "parts",
                "pmod(xxhash64(group), parts) AS part",
                "left_codes",
                "codes",
            )
        )

    def triples(self, pairs: DataFrame) -> DataFrame:
        """Return the triples ``a`` < ``b`` < ``c`` with their ``shared`` group count, given materialized ``pairs``.

        A triple can be frequent only if all three of its pairs are (the Apriori property), so each group is searched
        only for triangles of frequent pairs, starting from the rarest item. Array lengths are bounded by the item
        count, which is at most the membership count divided by ``minimum``; this suits a minimum support that is a
        fixed fraction of the groups.
        """
        partners = pairs.groupBy("b").agg(collect_list("a").alias("partners"))
        members = lookup_join(self.memberships, self.items, "label")
        groups = members.groupBy("group").agg(collect_list("item").alias("rest"))
        candidates = repartition_by_keys(
            groups.filter("size(rest) > 2"), "group"
        ).select("rest")
        for item_col in ("c", "b"):
            exploded_df = lookup_join(
                candidates.withColumn(item_col, explode("rest")),
                partners.toDF(item_col, "partners"),
                item_col,
            )
            candidates = exploded_df.withColumn(
                "rest", array_intersect("partners", "rest")
            ).drop("partners")
        return (
            candidates.select(explode("rest").alias("a"), "b", "c")
            .groupBy("a", "b", "c")
            .agg(count("*").alias("shared"))
            .filter(col("shared") >= self.minimum)
        )

    def _coded_items(self, excluded_groups: list) -> DataFrame:
        """Return each item with a ``mask`` of the excluded groups it is in, and a ``code`` packing index and mask."""
        bits = [
            when(col("group") == group, 1 << bit)
            for bit, group in enumerate(excluded_groups)
        ]
        excluded_df = self.memberships.filter(col("group").isin(excluded_groups))
        masks = excluded_df.groupBy("label").agg(
            F.sum(coalesce(*bits, lit(0))).alias("mask")
        )
        items_with_masks = self.items.join(masks, "label", "left").fillna(0, "mask")
        return items_with_masks.selectExpr(
            "label", "item", "mask", f"shiftleft(item, {_MARK_BITS}) + mask AS code"
        )

    def _best_by_mask(self, encoded_items: DataFrame, best: int) -> DataFrame:
        """Return the candidate pairs that could rank in the top ``best`` from the excluded groups alone.

        Among items that share the same number of excluded groups with a given item, only the highest indices can
        qualify. Those are also among the highest indices for their own mask, and there are at most 4,096 masks.
        """
        eligible_items = encoded_items.filter(bit_count("mask") >= self.minimum)
        top_items = top_k_per_group(
            eligible_items, ["mask"], [desc("item")], best + 1, "place"
        ).select("item", "mask")
        items, masks = (
            column.to_numpy() for column in top_items.toArrow().sort_by("item")
        )
        candidates = []
        for mask in np.unique(masks).tolist():
            overlaps = np.bitwise_count(masks & mask)
            for overlap in range(self.minimum, mask.bit_count() + 1):
                candidates.append(
                    (mask, overlap, items[overlaps == overlap][-best - 1 :].tolist())
                )
        candidates_df = create_small_df(
            encoded_items.sparkSession,
            candidates,
            "mask bigint, in_largest bigint, others array<bigint>",
        )
        candidate_pairs = eligible_items.join(
            broadcast(candidates_df), "mask"
        ).withColumn("other", explode("others"))
        return candidate_pairs.filter("item != other").selectExpr(
            "least(item, other) AS a",
            "greatest(item, other) AS b",
            "0L AS count",
            "in_largest",
        )
