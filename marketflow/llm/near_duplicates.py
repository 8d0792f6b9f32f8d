"""Near-duplicate detection using SimHash and a similarity join on a segment-popcount embedding.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment
popcounts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is
a lower bound on the fingerprints' Hamming distance. Points within the threshold differ on only a few
axes, so they are indexed in several grids, each with unit cells along some axes and unbounded along the
rest, such that every matching pair shares a cell. Candidates that pass the bound are verified exactly.

Fingerprints are deduplicated, skewed cells are split into tiles, and each task emits only a spanning
forest of the edges it finds. This avoids materializing every pair in a group of duplicates.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import long_array
from marketflow.llm.batches import rebatch_by_group
from marketflow.llm.documents import (
    DOC_KEY,
    to_utf8_bytes,
    key_columns,
    unique_column_name,
)
from marketflow.llm.pigeonhole import BITS, choose_block_combinations, to_signed_int64
from marketflow.operators.graph import connected_components
from marketflow.operators.joins import join_lookup
from marketflow.operators.ordering import top_k_per_group
from marketflow.workspace import store

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Popcounts of wider segments concentrate around their mean and are less selective on random fingerprints.
SEGMENT_BITS = 2
TILE_POINTS = 1024

_HASH_SEED = 42
_TARGET_CELL_SIZE = 256
_CHUNK_BYTES = 256 * 1024
_WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingle_simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's signed 64-bit SimHash: each bit is set if it is set in over half the shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for chunk in _iter_shingle_chunks(data, shingle_words):
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, chunk), repeat(_HASH_SEED))
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def _iter_shingle_chunks(
    data: bytes, shingle_words: int
) -> Iterator[Iterable[Iterable[bytes]]]:
    """Yield a text's shingles one chunk at a time to limit memory use on long texts."""
    words, start, has_full_shingle = [], 0, False
    while start < len(data):
        separator = _WHITE_SPACE.search(data, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(data)
        words, start = words + data[start:end].lower().split(), end
        if len(words) >= shingle_words:
            yield zip(*(words[offset:] for offset in range(shingle_words)))
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield [words]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the document key, ``fingerprint``, ``group`` and ``component_id`` for each input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``group`` is the
    minimum fingerprint and ``component_id`` the minimum id in the document's connected component.

    Null and empty texts have fingerprint zero and are matched normally; long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are grouped too, but ``component_id`` is null
    only if every id in the group is null. Other columns are ignored. Empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingle_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashes = store(
        docs.select(
            "doc_id", *key_columns(), simhash(to_utf8_bytes()).alias("fingerprint")
        ),
        "simhashes",
    )
    points = store(
        hashes.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")),
        "simhash-points",
    )
    components = connected_components(
        find_spanning_edges(points, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    group = F.coalesce("component", "fingerprint").alias("group")
    grouped = store(
        points.join(components, "fingerprint", "left").select(
            "fingerprint", "least_id", group
        ),
        "groups",
    )
    component_ids = grouped.groupBy("group").agg(
        F.min("least_id").alias("component_id")
    )
    labelled = join_lookup(grouped.drop("least_id"), component_ids, "group")
    return hashes.join(labelled, "fingerprint").select(
        "doc_id", *DOC_KEY, "fingerprint", "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the lowest id, nulls last.

    Duplicate rows collapse to one row, as do all texts without words. The input columns are preserved.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    min_keys = store(
        groups.groupBy("group")
        .agg(F.min(F.struct(*DOC_KEY)).alias("key"))
        .select("key.*"),
        "keepers",
    )
    join_keys = [unique_column_name(docs, name) for name in DOC_KEY]
    keyed = docs.withColumns(dict(zip(join_keys, key_columns())))
    tiebreak_col = unique_column_name(docs, "details")
    rank_col = unique_column_name(docs, "rank")
    with_tiebreak = keyed.withColumn(
        tiebreak_col, F.to_json(F.struct("*").dropFields("text"))
    )
    deduplicated = top_k_per_group(
        with_tiebreak, join_keys, [tiebreak_col], 1, rank_col
    ).drop(tiebreak_col, rank_col)
    return deduplicated.join(
        min_keys.toDF(*join_keys).hint("merge"), join_keys, "left_semi"
    ).drop(*join_keys)


def popcount_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment of the fingerprint with its popcount, encoded in unary.

    With this encoding, a bit mask gives the grid cell and the popcount of an XOR gives the Manhattan distance.
    """
    counts = {
        shift: F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        for shift in range(0, BITS, segment_bits)
    }
    unary = long_array([(1 << count) - 1 for count in range(segment_bits + 1)])
    return reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.shiftleft(unary[count], shift) for shift, count in counts.items()),
    )


def find_spanning_edges(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of the distinct ``fingerprint`` values.

    ``segment_bits`` and ``tile_points`` affect performance but not connectivity.
    """
    if segment_bits not in (1, 2, 4, 8, 16):
        raise ValueError("A segment has 1, 2, 4, 8 or 16 bits.")
    match_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    grids = choose_block_combinations(
        BITS // segment_bits,
        max_distance,
        points.count(),
        match_prob,
        _TARGET_CELL_SIZE,
    )
    axis_mask = (1 << segment_bits) - 1
    masks = [
        to_signed_int64(
            sum(axis_mask << axis * segment_bits for axes in grid for axis in axes)
        )
        for grid in grids
    ]

    embedded = points.select(
        "fingerprint",
        popcount_embedding(F.col("fingerprint"), segment_bits).alias("point"),
    )
    with_masks = embedded.withColumn("mask", F.explode(long_array(masks)))
    cells = with_masks.select(
        "fingerprint", "point", F.xxhash64("mask", F.expr("point & mask")).alias("cell")
    )
    band_counts = cells.groupBy("cell").agg(
        F.ceil(F.count("*") / tile_points).alias("bands")
    )
    banded = join_lookup(
        cells, band_counts.filter(F.col("bands") > 1), "cell", "left"
    ).fillna({"bands": 1})

    # Split skewed cells into bands and assign each pair of bands to its own tile.
    band_pairs = banded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("bands") - 1))
    )
    band = F.pmod(F.xxhash64("fingerprint"), "bands")
    tile = F.xxhash64("cell", F.least(band, "other"), F.greatest(band, "other")).alias(
        "tile"
    )
    tiles = band_pairs.select(tile, "fingerprint", "point").repartition("tile")
    sorted_tiles = tiles.sortWithinPartitions("tile", F.bit_count("point"))
    return sorted_tiles.mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "a long, b long"
    )


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find each tile's spanning edges by sweeping coordinate sums, which are within ``max_distance`` for matches."""
    for tiles in rebatch_by_group(batches, "tile"):
        tile = tiles["tile"].to_numpy()
        fingerprint = tiles["fingerprint"].to_numpy()
        bits = fingerprint.view(np.uint64)
        point = tiles["point"].to_numpy().view(np.uint64)
        coord_sum = np.bitwise_count(point).astype(np.int16)
        roots = np.arange(len(tile))
        active, offset = np.arange(len(tile)), 0
        while len(active):
            offset += 1
            a = active[active + offset < len(tile)]
            active = a = a[
                (tile[a + offset] == tile[a])
                & (coord_sum[a + offset] - coord_sum[a] <= max_distance)
            ]
            a = a[np.bitwise_count(point[a] ^ point[a + offset]) <= max_distance]
            a = a[np.bitwise_count(bits[a] ^ bits[a + offset]) <= max_distance]
            roots = _union_sets(roots, a, a + offset)
        min_fingerprint = fingerprint.copy()
        np.minimum.at(min_fingerprint, roots, fingerprint)
        needs_edge = min_fingerprint[roots] != fingerprint
        yield pa.record_batch(
            {"a": min_fingerprint[roots][needs_edge], "b": fingerprint[needs_edge]}
        )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find sets containing ``a[i]`` and ``b[i]`` and return each element's root."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = a[disjoint], b[disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
