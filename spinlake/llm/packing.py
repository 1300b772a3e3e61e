"""Pack document pieces into a small number of training sequences without splitting them further.

Only a histogram of piece lengths is collected to the driver. The resulting plan maps index ranges of each length to
sequence positions, and Spark assigns each piece a global index and joins it to the plan. The packing is therefore
global and independent of how the corpus is partitioned.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    when,
)

from spinlake.llm.corpus import pack_row, unpack_rows
from spinlake.llm.packing_plan import PackingLayout, plan_layouts
from spinlake.operators.ranking import with_global_index
from spinlake.workspace import materialize, create_small_df

_PLACEMENT_SCHEMA = "length long, first long, last long, per_sequence long, first_sequence long, first_offset long"


def pack(pieces: DataFrame, capacity: int, max_groups: int = 256) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a gapless ``offset`` to ``pieces`` (``doc_id``, ``piece``, ``length``).

    Large lengths are rounded to at most ``max_groups`` sizes for the optimisation; more groups reduce padding but take
    longer. Pieces of equal length are placed in order of id and piece number. Duplicate pieces and pieces with a null
    id are packed like any other, and empty input produces empty output. Raises ``ValueError`` if a length is null or
    outside 1 to ``capacity``. Other columns are preserved unless their name collides with an added column.
    """
    staged = pieces.select(
        pack_row(),
        "length",
        "doc_id",
        "piece",
        monotonically_increasing_id().alias("ticket"),
    )
    staged = materialize(staged, compression="zstd")
    # Group all invalid lengths under null so that the histogram size is bounded by the capacity.
    histogram = dict(
        staged.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )

    # Each length adds at most a few layouts, so the plan size is independent of the corpus size.
    layouts = plan_layouts(histogram, capacity, max_groups)
    placements = create_small_df(
        pieces.sparkSession,
        list(_iter_placements(layouts, histogram)),
        _PLACEMENT_SCHEMA,
    )
    indexed = with_global_index(
        staged.drop("row"), ["length", "doc_id", "piece", "ticket"], "number"
    )
    placed = indexed.join(broadcast(placements), "length").filter(
        "number BETWEEN first AND last"
    )
    assigned = placed.selectExpr(
        "ticket",
        "first_sequence + (number - first) div per_sequence AS sequence_id",
        "first_offset + (number - first) % per_sequence * length AS offset",
    )
    return unpack_rows(
        staged.select("row", "ticket").join(assigned, "ticket"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and its pieces' start ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces")
    )
    concat_expr = "reduce(pieces.ids, binary(''), (so_far, ids) -> concat(so_far, ids))"
    return sequences.selectExpr(
        "sequence_id", f"{concat_expr} AS ids", "pieces.offset AS offsets"
    )


def _iter_placements(
    layouts: list[PackingLayout], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece indices for each part of each layout, with pieces indexed by ascending length."""
    lengths = sorted(histogram)
    next_index = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    first_sequence = 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.parts:
            first_index = next_index[length]
            next_index[length] += n_pieces * layout.sequences
            yield length, first_index, next_index[
                length
            ] - 1, n_pieces, first_sequence, offset
            offset += n_pieces * length
        first_sequence += layout.sequences
