"""Bin packing of document pieces into training sequences using large-item matching and best-fit decreasing.

A sequence holds at most two pieces longer than a third of its capacity, so placing those is a matching
problem, which the greedy algorithm below solves with the fewest sequences. Smaller pieces are then placed
by best-fit decreasing. Pieces are hash-partitioned into lots that are packed in parallel. Each lot has
the same length distribution as the corpus, so partitioning adds less than one sequence in thousands.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.documents import unique_column_name
from marketflow.workspace import store

SEQUENCE_CAPACITY = 4096
PIECES_PER_TASK = 25_000


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    lot_pieces: int = PIECES_PER_TASK,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, filling each sequence contiguously from 0.

    ``lot_pieces`` is the mean number of pieces that one task packs at once. Every row is placed exactly
    once, including duplicates, and pieces of equal length are processed in input order. A null length
    is treated as zero; a negative length or one above the capacity raises ``ValueError``. Other columns
    pass through, and empty input returns no rows.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    aliases = [f"column_{index}" for index in range(len(pieces.columns))]
    # Materialize the table so that row ids stay stable if tasks are retried.
    indexed = store(
        pieces.select("*", F.monotonically_increasing_id(), length).toDF(
            *aliases, "row", "room"
        ),
        "pieces",
    )
    count, shortest, longest = indexed.agg(
        F.count("*"), F.min("room"), F.max("room")
    ).first()
    if count and not 0 <= shortest <= longest <= capacity:
        raise ValueError(
            f"Lengths must be from 0 to {capacity}, but reach from {shortest} to {longest}."
        )
    num_lots = max(math.ceil(count / lot_pieces), 1)

    def pack_lot(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("row")
        bin_ids, offsets = pack_lengths(lot["room"].to_pylist(), capacity)
        lot_id = lot["lot"][0].as_py()
        return pa.table(
            {
                "row": lot["row"],
                "sequence": [i * num_lots + lot_id for i in bin_ids],
                "at": offsets,
            }
        )

    bucketed = indexed.select(
        "row", "room", F.pmod(F.xxhash64("row"), F.lit(num_lots)).alias("lot")
    )
    assignments = bucketed.groupBy("lot").applyInArrow(
        pack_lot, "row long, sequence long, at long"
    )
    seq_col = unique_column_name(pieces, "sequence")
    offset_col = unique_column_name(pieces, "offset")
    packed = indexed.join(assignments.hint("shuffle_hash"), "row").select(
        *aliases, "sequence", "at"
    )
    packed = packed.toDF(*pieces.columns, seq_col, offset_col)
    return packed.withColumns(
        {"sequence_id": F.col(seq_col), "offset": F.col(offset_col)}
    ).drop(seq_col, offset_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per sequence with its ``ids``, ``length`` and ordered ``pieces``.

    The sequence capacity bounds the amount of data collected per group.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
        F.sum("length").alias("length"),
        F.transform(pieces, lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Pack items of the given lengths and return each item's bin id and offset within that bin."""
    items_asc = sorted(range(len(lengths)), key=lambda item: (lengths[item], -item))
    small_items = [item for item in items_asc if 3 * lengths[item] <= capacity]
    bins = _pack_large_items(items_asc[len(small_items) :], lengths, capacity)
    _pack_best_fit(bins, small_items[::-1], lengths, capacity)

    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for bin_id, items in enumerate(bins):
        offset = 0
        for item in items:
            bin_ids[item], offsets[item] = bin_id, offset
            offset += lengths[item]
    return bin_ids, offsets


def _pack_large_items(
    items_asc: list[int], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Start each bin with the longest remaining item and pair it with the longest item that still fits."""
    bins = []
    while items_asc:
        longest = items_asc.pop()
        num_fitting = bisect_right(
            items_asc, capacity - lengths[longest], key=lengths.__getitem__
        )
        bins.append(
            [longest, items_asc.pop(num_fitting - 1)] if num_fitting else [longest]
        )
    return bins


def _pack_best_fit(
    bins: list[list[int]], items_desc: list[int], lengths: Sequence[int], capacity: int
) -> None:
    """Add each item to the fullest bin that can hold it, or to a new bin, updating ``bins`` in place."""
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    for items in bins:
        bins_by_free_space[capacity - sum(lengths[item] for item in items)].append(
            items
        )
    free_spaces = sorted(bins_by_free_space)

    for item in items_desc:
        best_index = bisect_left(free_spaces, lengths[item])
        if best_index == len(free_spaces):
            free_space, items = capacity, []
            bins.append(items)
        else:
            free_space = free_spaces[best_index]
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_index]
        items.append(item)
        free_space -= lengths[item]
        if not bins_by_free_space[free_space]:
            insort(free_spaces, free_space)
        bins_by_free_space[free_space].append(items)
