"""Bin-pack document pieces into as few training sequences as possible, without splitting them further."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from branchwork.llm.arrays import lengths_to_offsets, segment_ids_at
from branchwork.llm.bin_plan import (
    MAX_PRICING_ROUNDS,
    PackingPattern,
    plan_packing_patterns,
)
from branchwork.llm.tasks import stored, stored_with

PIECES_PER_LANE = 10_000
_MIN_LANES = 16


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    keys: Sequence[str] = ("doc_id", "piece"),
    max_pricing_rounds: int | None = MAX_PRICING_ROUNDS,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within that sequence. Sequences have no gaps.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; any other value raises an error. One packing plan is built
    for the whole corpus from the length histogram. Pieces are then ranked within each length, salted by ``lane`` to
    spread a common length over many tasks, and each is assigned the slot in the plan that matches its rank.
    ``max_pricing_rounds`` limits the search for a tighter plan, as in :func:`plan_packing_patterns`.

    Pieces of equal length are ordered by their ``keys``, which may be null or duplicated, so the result does not depend
    on the partitioning. Other columns are passed through, but existing ``sequence_id`` and ``offset`` columns are
    replaced. Empty input produces no rows.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        col("length").alias("length"), struct("*").alias("row")
    )
    rows, metrics = stored_with(
        rows,
        misfits=count_if(~coalesce(col("length").between(1, capacity), lit(False))),
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length from 1 to {capacity}."
        )
    sort_keys = [col("row")[key] for key in keys]
    num_lanes = max(_MIN_LANES, metrics["rows"] // PIECES_PER_LANE)
    rows = rows.withColumn("lane", pmod(xxhash64(*sort_keys), lit(num_lanes)))
    counts = stored(rows.groupBy("length", "lane").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    patterns = plan_packing_patterns(
        histogram, capacity, most_pricings=max_pricing_rounds
    )

    lane_window = Window.partitionBy("length").orderBy("lane")
    lane_offsets = counts.select(
        "length",
        "lane",
        (F.sum("count").over(lane_window) - col("count")).alias("first"),
    )
    rank_in_lane = (
        row_number().over(Window.partitionBy("length", "lane").orderBy(*sort_keys)) - 1
    )
    ranked = rows.withColumn("in_lane", rank_in_lane).join(
        lane_offsets, ["length", "lane"]
    )
    placement = _locate_piece(
        patterns, capacity, col("length"), col("first") + col("in_lane")
    )
    return ranked.select("row", placement.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``lengths`` for masking."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = "aggregate(pieces.ids, X'', (joined, piece) -> concat(joined, piece)) AS ids"
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.selectExpr(
        "sequence_id", ids, "pieces.doc_id AS doc_ids", "pieces.length AS lengths"
    )


def _locate_piece(
    patterns: list[PackingPattern], capacity: int, length: Column, rank: Column
) -> Column:
    """Return the sequence id and offset of a piece, given its ``rank`` among pieces of the same length."""
    slots, sequence_id = [], 0
    for pattern in patterns:
        offset = 0
        for size, count in sorted(pattern.lengths.items(), reverse=True):
            slots.append((size, sequence_id, offset, count, count * pattern.sequences))
            offset += size * count
        sequence_id += pattern.sequences
    sizes, sequence_ids, offsets, per_sequence, totals = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    bounds = lengths_to_offsets(totals)
    first_rank_by_length = bounds[np.searchsorted(sizes, np.arange(capacity + 1))]

    @arrow_udf("sequence_id long, offset long")
    def look_up_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        global_ranks = first_rank_by_length[lengths.to_numpy()] + ranks.to_numpy()
        slot = segment_ids_at(bounds, global_ranks)
        sequence_delta, index_in_slot = np.divmod(
            global_ranks - bounds[slot], per_sequence[slot]
        )
        columns = [
            sequence_ids[slot] + sequence_delta,
            offsets[slot] + index_in_slot * sizes[slot],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return look_up_placement(length, rank)
