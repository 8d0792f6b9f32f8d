"""Exact substring deduplication using suffix arrays and longest previous factors.

A suffix array over the whole corpus would not fit on one machine, so suffixes are partitioned into buckets
by a content-defined anchor (see ``segments``). Suffixes with the same first ``min_bytes`` bytes always share
a bucket, so the bucket's longest-previous-factor array identifies exactly which have an earlier match.

Three optimizations reduce the number and size of buckets without missing any matches:

* A segment whose anchor occurs only once in the corpus cannot match, so it is pruned before sorting.
* Identical segments are deduplicated by a 128-bit digest, and only the earliest copy is indexed.
* A bucket that is still too large is searched in slices. Windows with no earlier match in their
  slice are then repartitioned by longer anchors, and finally by their full content.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.expressions import let_bind
from marketflow.llm.batches import run_starts, rebatch_by_group
from marketflow.llm.documents import (
    DOC_KEY,
    join_on_doc_key,
    to_utf8_bytes,
    key_columns,
    get_shuffle_partitions,
    unique_column_name,
)
from marketflow.llm.segments import BLOCK_WINDOWS, split_into_segments
from marketflow.llm.suffix_arrays import (
    longest_next_factors,
    longest_previous_factors,
    build_suffix_array,
)
from marketflow.llm.word_codes import CODE_BYTES, word_spans_to_byte_spans, word_codes
from marketflow.operators.joins import join_lookup
from marketflow.workspace import store

MIN_BYTES = 400
BUCKET_BYTES = 64 * 1024

# Each repartitioning pass divides the number of anchor candidates per window by this factor.
_REFINEMENT = 18
# Small buckets share a suffix array of about this many bytes, which fits in the CPU cache.
_ARRAY_BYTES = 32 * 1024
_TEXTS_PER_BATCH = 256

# A text is a document or, in later passes, a segment starting at byte offset ``origin`` in a document.
_TEXT_KEY = [*DOC_KEY, "origin"]
_SEGMENTS_SCHEMA = "doc long, version long, origin long, anchor long, start long, windows long, recurs boolean, digest binary"
# A run of windows with null ``data`` is a confirmed repeat; otherwise its ``data`` goes to the next pass.
_RUNS_SCHEMA = "doc long, version long, start long, end long, data binary"
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
    word_column: str = "spans",
) -> DataFrame:
    """Add ``spans``: the sorted, maximal byte ranges ``[start, end)`` covered by repeated substrings.

    A substring of ``min_bytes`` UTF-8 bytes is repeated if it also occurs earlier in the same document or in
    one with a smaller id; without ``keep_first``, any other occurrence counts. Matches may overlap but
    never cross documents. ``bucket_bytes`` bounds memory per task and does not affect the result.
    If ``min_words`` is set, repeated runs of that many words (see ``word_codes``) also count, at any byte length.
    Set ``word_column`` to put those spans in a separate column, leaving only byte-level matches in ``spans``.

    Null, empty and short texts have no spans; long texts are searched in full. Null ids sort last.
    Rows with the same id and text match each other but tie for first occurrence, so ``keep_first`` treats
    them as one document. Other columns pass through, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1.")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be at least 1.")
    texts = docs.select(
        *key_columns(),
        F.lit(0).cast("long").alias("origin"),
        to_utf8_bytes().alias("data"),
    )
    matches = {
        "spans": _find_repeated_spans(
            texts,
            min_bytes,
            _num_anchor_candidates(min_bytes),
            keep_first,
            bucket_bytes,
        )
    }
    if min_words:
        word_spans = _find_repeated_word_spans(
            texts, min_words, keep_first, bucket_bytes
        )
        matches[word_column] = (
            matches[word_column].unionByName(word_spans)
            if word_column in matches
            else word_spans
        )
    merged_spans = (
        _merge_spans(spans).withColumnRenamed("spans", name)
        for name, spans in matches.items()
    )
    repeats = store(
        reduce(partial(DataFrame.join, on=DOC_KEY, how="full"), merged_spans), "repeats"
    )
    # Spans grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting the texts.
    marked = join_on_doc_key(docs, repeats.hint("shuffle_hash"))
    return marked.withColumns(
        {name: F.coalesce(name, F.array().cast(_SPANS_TYPE)) for name in matches}
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    keep_first: bool = True,
    min_words: int | None = None,
) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from ``text`` and drop documents they cover entirely.

    A character split by a span boundary is also removed. Texts without spans are unchanged, including
    null and empty texts. The input columns are preserved.
    """
    backup_col = unique_column_name(docs, "own_spans")
    marked = mark_repeats(
        docs.withColumnRenamed("spans", backup_col),
        min_bytes,
        keep_first,
        min_words=min_words,
    )
    remaining = marked.filter(
        count_removed_bytes() < F.greatest(F.length(to_utf8_bytes()), F.lit(1))
    )
    text = F.when(
        F.size("spans") > 0, retained_bytes(whole_characters=True).cast("string")
    ).otherwise(F.col("text"))
    return remaining.withColumn("text", text).drop("spans").toDF(*docs.columns)


def count_removed_bytes(spans: str = "spans") -> Column:
    """Return the number of bytes covered by a marked document's ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def retained_bytes(whole_characters: bool = False) -> Column:
    """Return the bytes of a marked document's ``text`` that lie outside its ``spans``."""

    @F.arrow_udf("binary")
    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                data and _remove_spans(data, ranges, whole_characters)
                for data, ranges in rows
            ],
            pa.binary(),
        )

    return F.coalesce(
        strip_spans(F.when(F.size("spans") > 0, to_utf8_bytes()), "spans"),
        to_utf8_bytes(),
    )


def _remove_spans(data: bytes, spans: list[dict], whole_characters: bool) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    pieces = (data[start:end] for start, end in zip(starts, ends))
    return b"".join(
        piece.decode(errors="ignore").encode() if whole_characters else piece
        for piece in pieces
    )


def _num_anchor_candidates(window: int) -> int:
    return min(max(window * 2 // 3, 1), BLOCK_WINDOWS)


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, keep_first: bool, bucket_bytes: int
) -> DataFrame:
    """Return byte spans that cover all repeated runs of ``min_words`` words."""

    @F.arrow_udf("binary")
    def encode_words(data: pa.Array) -> pa.Array:
        return pa.array(word_codes(data), pa.binary())

    @F.arrow_udf(_SPANS_TYPE)
    def to_byte_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(word_spans_to_byte_spans(data, spans.to_pylist()), spans.type)

    # Materialize the codes: encoding and segmenting in the same task would need two Python workers per core.
    codes = store(texts.withColumn("data", encode_words("data")), "word-codes")
    window = min_words * CODE_BYTES
    matches = _find_repeated_spans(
        codes, window, _num_anchor_candidates(window), keep_first, bucket_bytes
    )
    # A match may begin or end inside a code, but only whole words count.
    start = F.ceil(F.col("start") / CODE_BYTES)
    end = F.floor(F.col("end") / CODE_BYTES)
    word_spans = matches.filter(end - start >= min_words).select(
        *DOC_KEY, start.alias("start"), end.alias("end")
    )
    marked = texts.join(
        store(_merge_spans(word_spans), "repeated-words").hint("shuffle_hash"), DOC_KEY
    )
    return marked.select(*DOC_KEY, F.inline(to_byte_spans("data", "spans"))).distinct()


def _find_repeated_spans(
    texts: DataFrame, window: int, choices: int, keep_first: bool, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover all repeated windows in the texts."""
    segments = store(
        texts.mapInArrow(
            partial(_segment_batches, window=window, choices=choices), _SEGMENTS_SCHEMA
        ),
        "segments",
    )
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(_can_match())
        .filter("can_match")
        .select("anchor")
    )
    candidates = store(
        join_lookup(segments, repeated_anchors, "anchor", "left_semi"), "candidates"
    )

    position = F.struct(*DOC_KEY, "start", "origin")
    size = F.col("windows") + (window - 1)
    by_content = candidates.groupBy("anchor", "digest", "windows", "recurs")
    distinct = store(
        by_content.agg(F.min(position).alias("first"), F.count("*").alias("copies")),
        "distinct-segments",
    )
    duplicates = candidates.join(
        distinct.filter(F.col("copies") > 1).select("digest", "first"), "digest"
    )
    if keep_first:
        duplicates = duplicates.filter(position != F.col("first"))
    spans = duplicates.select(
        *DOC_KEY, "start", (F.col("start") + size).alias("end")
    ).distinct()

    # Anchors that span the whole window only collide by chance, so their buckets need no slicing.
    num_slices = F.ceil(F.sum(size) / bucket_bytes) if choices > 1 else F.lit(1)
    buckets = (
        distinct.groupBy("anchor")
        .agg(_can_match(), num_slices.alias("slices"))
        .filter("can_match")
    )
    bucket = F.xxhash64("anchor", F.pmod(F.xxhash64("digest"), "slices")).alias(
        "bucket"
    )
    is_sliced = (F.col("slices") > 1).alias("sliced")
    segment_refs = join_lookup(distinct, buckets, "anchor").select(
        "first.*", bucket, is_sliced, size.alias("size")
    )

    bucketed = (
        _with_segment_bytes(segment_refs, texts)
        .repartition(get_shuffle_partitions(texts), "bucket")
        .sortWithinPartitions("bucket")
    )
    runs = store(
        bucketed.mapInArrow(
            partial(_search_buckets, window=window, keep_first=keep_first), _RUNS_SCHEMA
        ),
        "runs",
    )
    spans = spans.unionByName(runs.filter(F.col("data").isNull()).drop("data"))
    unresolved = runs.filter(F.col("data").isNotNull()).select(
        *DOC_KEY, F.col("start").alias("origin"), "data"
    )
    if unresolved.isEmpty():
        return spans
    next_choices = max(choices // _REFINEMENT, 1)
    return spans.unionByName(
        _find_repeated_spans(unresolved, window, next_choices, keep_first, bucket_bytes)
    )


def _can_match() -> Column:
    return ((F.count("*") > 1) | F.bool_or("recurs")).alias("can_match")


def _with_segment_bytes(segment_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each referenced segment's ``data`` once, in a single pass over its text.

    The join does not group duplicate rows, so adaptive query execution can split a skewed key.
    Duplicate output rows are dropped within each task before the shuffle.
    """
    requests = segment_refs.groupBy(*_TEXT_KEY).agg(
        F.collect_list(F.struct("bucket", "sliced", "start", "size")).alias("parts")
    )
    joined = join_lookup(texts, requests.hint("shuffle_hash"), _TEXT_KEY)

    def attach_bytes(data: Column, part: Column) -> Column:
        return part.withField(
            "data", data.substr(part["start"] - F.col("origin") + 1, part["size"])
        )

    parts = let_bind(
        F.col("data"),
        lambda data: F.transform("parts", lambda part: attach_bytes(data, part)),
    )
    return joined.select(*DOC_KEY, F.inline(parts)).distinct()


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one array per document. The text length bounds the array size."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    runs = flagged.withColumn("run", F.count_if("opens").over(doc_window)).groupBy(
        *DOC_KEY, "run"
    )
    merged = runs.agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _segment_batches(
    batches: Iterable[pa.RecordBatch], window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row in range(0, batch.num_rows, _TEXTS_PER_BATCH):
            texts = batch.slice(start_row, _TEXTS_PER_BATCH)
            eligible = {
                row: data
                for row, data in enumerate(texts["data"].to_pylist())
                if len(data) >= window
            }
            if eligible:
                data, offsets = (
                    b"".join(eligible.values()),
                    np.cumsum([0, *map(len, eligible.values())])[:-1],
                )
                anchor, start, windows, recurs = split_into_segments(
                    data, window, choices, offsets.tolist()
                )
                bounds = zip(start.tolist(), (start + windows + (window - 1)).tolist())
                digests = pa.array(
                    [xxhash.xxh3_128_digest(data[a:b]) for a, b in bounds], pa.binary()
                )
                text_idx = np.searchsorted(offsets, start, "right") - 1
                columns = {
                    name: texts[name].to_numpy()[list(eligible)][text_idx]
                    for name in _TEXT_KEY
                }
                columns |= {
                    "anchor": anchor,
                    "start": columns["origin"] + start - offsets[text_idx],
                    "windows": windows,
                }
                yield pa.record_batch(columns | {"recurs": recurs, "digest": digests})


def _search_buckets(
    batches: Iterable[pa.RecordBatch], window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for buckets in rebatch_by_group(batches, "bucket"):
        sizes = buckets["size"].to_numpy()
        bucket_starts = run_starts(buckets["bucket"].to_numpy())
        chunk_starts = bucket_starts[
            run_starts((np.cumsum(sizes) - sizes)[bucket_starts] // _ARRAY_BYTES)
        ].tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], buckets.num_rows]):
            yield from _find_repeated_runs(
                buckets.slice(start, end - start), window, keep_first
            )


def _find_repeated_runs(
    segments: pa.Table, window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows in the given buckets, and runs whose earlier match may be in another slice."""
    # Sort in corpus order so that a lower array position means an earlier occurrence in the corpus.
    segments = segments.sort_by([(name, "ascending") for name in (*DOC_KEY, "start")])
    strings = segments["data"].to_pylist()
    suffixes = build_suffix_array(strings, window, depth=window)
    has_earlier = longest_previous_factors(suffixes, window) >= window
    repeated = (
        has_earlier
        if keep_first
        else has_earlier | (longest_next_factors(suffixes, window) >= window)
    )

    sizes = segments["size"].to_numpy() + 1
    position_to_segment = np.repeat(np.arange(len(sizes)), sizes)
    offsets = np.cumsum(sizes) - sizes
    unresolved = (
        ~has_earlier
        & segments["sliced"].to_numpy()[position_to_segment[suffixes.positions]]
    )
    for mask in (repeated, unresolved):
        positions = np.sort(suffixes.positions[mask])
        run_start_idx = run_starts(positions - np.arange(len(positions)))
        segment_idx = position_to_segment[positions[run_start_idx]]
        start = positions[run_start_idx] - offsets[segment_idx]
        end = start + np.diff(run_start_idx, append=len(positions)) + (window - 1)
        data = [
            strings[i][a:b] if mask is unresolved else None
            for i, a, b in zip(segment_idx, start, end)
        ]
        origin = segments["start"].to_numpy()[segment_idx]
        run_columns = {
            "start": origin + start,
            "end": origin + end,
            "data": pa.array(data, pa.binary()),
        }
        yield pa.record_batch(
            {name: segments[name].to_numpy()[segment_idx] for name in DOC_KEY}
            | run_columns
        )
