"""Detect benchmark contamination in training documents with spaced seeds, using only built-in Spark functions.

A seed is the hash of the words at the 1 positions of a fixed mask; the 0 positions are wildcards
(Ma, Tromp and Li, 2002). Joining benchmark and document seeds yields candidate alignments, which
are then verified word by word. The masks are lossless for their overlap rule (Kucherov, Noe and
Roytberg, 2005), so the result matches a brute-force search over all alignments.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import evaluate_once
from marketflow.llm.documents import DOC_KEY, join_on_doc_key, key_columns
from marketflow.llm.words import words
from marketflow.workspace import store

# Seed and document key rows hold only a few numbers, so broadcast up to this many and shuffle above it.
MAX_BROADCAST_ROWS = 4_000_000


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    An item shorter than the window must match over its full length: with at most one substitution if it has
    at least ``short_window`` words, and exactly otherwise. Case, punctuation and whitespace are ignored.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11101011", "11001111")
    short_window: int = 8
    short_masks: tuple[str, ...] = ("111011", "110111")

    def __post_init__(self) -> None:
        for width in range(self.window, 0, -1):
            masks = self.masks_for(width)
            if not masks or any(
                set(mask) - {"0", "1"} or "1" not in mask for mask in masks
            ):
                raise ValueError("A mask consists of zeros and at least one one.")
            mask_shifts = (
                (mask, shift)
                for mask in masks
                for shift in range(width - len(mask) + 1)
            )
            seed_positions = [
                {shift + offset for offset in _set_bit_positions(mask)}
                for mask, shift in mask_shifts
            ]
            for mismatches in combinations(range(width), self.substitutions_for(width)):
                if not any(
                    positions.isdisjoint(mismatches) for positions in seed_positions
                ):
                    raise ValueError(
                        f"The masks would miss an overlap whose words {mismatches} were replaced."
                    )
        if self.window < 1:
            raise ValueError("The window has at least one word.")

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return the seed masks for a window of ``width`` words."""
        if width >= self.window:
            return self.masks
        return self.short_masks if width >= self.short_window else ("1" * width,)

    def substitutions_for(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of ``width`` words."""
        if width >= self.window:
            return self.substitutions
        return min(self.substitutions, 1) if width >= self.short_window else 0


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the verified alignments between ``benchmark`` items (``item_id``, ``text``) and documents.

    Each row has the document key, ``doc_id``, ``item_id``, the document span ``[start_word, end_word)``
    from the first overlapping window to the last, and the number of ``matched_words`` in that span.

    Null and empty texts on either side never match, and long texts are not truncated. Items with
    identical words are deduplicated to the lowest id, and duplicate document rows count once. Null ids
    are preserved and other columns are ignored. If either input is empty, the result is empty.
    """
    tokenized_items = benchmark.select("item_id", words(F.col("text")).alias("words"))
    distinct_items = tokenized_items.groupBy("words").agg(
        F.min("item_id").alias("item_id")
    )
    items = store(
        distinct_items.withColumn("item", F.monotonically_increasing_id()),
        "benchmark-items",
    )
    # Generate document seeds only for masks that at least one benchmark item needs.
    widths_by_mask: dict[str, list[int]] = {}
    for (width,) in sorted(
        items.filter(F.size("words") > 0)
        .select(_window_size(rule))
        .distinct()
        .collect()
    ):
        for mask in rule.masks_for(width):
            widths_by_mask.setdefault(mask, []).append(width)
    item_seeds = _generate_seeds(
        items,
        ["item"],
        {
            mask: _window_size(rule).isin(widths)
            for mask, widths in widths_by_mask.items()
        },
    )
    seed_index = store(
        item_seeds.withColumnRenamed("position", "item_position"), "benchmark-seeds"
    )

    tokenized_docs = docs.select(*key_columns(), words(F.col("text")).alias("words"))
    doc_seeds = _generate_seeds(
        tokenized_docs, DOC_KEY, dict.fromkeys(widths_by_mask, F.lit(True))
    )
    hits = doc_seeds.join(_broadcast_if_small(seed_index, broadcast_rows), "seed")
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    alignments = store(hits.select(*DOC_KEY, "item", shift).distinct(), "alignments")

    candidate_keys = _broadcast_if_small(
        alignments.select(*DOC_KEY).distinct(), broadcast_rows
    )
    candidate_docs = docs.select(*key_columns(), "doc_id", "text").join(
        candidate_keys, DOC_KEY, "left_semi"
    )
    tokenized_candidates = candidate_docs.dropDuplicates(DOC_KEY).select(
        *DOC_KEY, "doc_id", words(F.col("text")).alias("doc_words")
    )
    return _verify_alignments(
        tokenized_candidates.join(alignments.join(items, "item"), DOC_KEY), rule
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, ``first_item_id`` and the maximum ``matched_words`` from ``find_overlaps``.

    Returns one row per input row. Uncontaminated documents have zero items and zero matched words.
    """
    summary = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(*DOC_KEY)
        .agg(
            F.lit(True).alias("contaminated"),
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min("item_id").alias("first_item_id"),
            F.max("matched_words").alias("matched_words"),
        )
    )
    defaults = {"contaminated": False, "n_items": 0, "matched_words": 0}
    flagged = join_on_doc_key(docs, _broadcast_if_small(store(summary, "contaminated")))
    return flagged.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents matched by ``find_overlaps`` and return the remaining rows unchanged."""
    contaminated_keys = store(
        find_overlaps(docs, benchmark, rule).select(*DOC_KEY).distinct(), "contaminated"
    )
    return join_on_doc_key(docs, _broadcast_if_small(contaminated_keys), "left_anti")


def _broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join if ``df`` has at most ``max_rows`` rows, and a sort-merge join otherwise.

    Contamination is usually rare, so broadcasting typically avoids shuffling the corpus.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def _window_size(rule: OverlapRule) -> Column:
    """Return an item's comparison window size: its word count, capped at ``rule.window``."""
    return F.least(F.size("words"), F.lit(rule.window))


def _generate_seeds(
    df: DataFrame, key_cols: list[str], mask_conditions: dict[str, Column]
) -> DataFrame:
    """Generate a ``seed`` for each mask whose condition holds, at every ``position`` in ``words`` where it fits."""
    position = F.col("position")

    def hash_seed(mask_index: int, mask: str) -> Column:
        word_hashes = (
            F.col("hashes")[position + offset] for offset in _set_bit_positions(mask)
        )
        return F.when(
            position <= F.col(f"last_{mask_index}"),
            F.xxhash64(F.lit(mask_index), *word_hashes),
        )

    last_positions = (
        F.when(mask_conditions[mask], F.size("words") - len(mask)).alias(f"last_{i}")
        for i, mask in enumerate(mask_conditions)
    )
    hashed = df.select(
        *key_cols,
        *last_positions,
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    exploded = hashed.select(
        "*", F.posexplode_outer("hashes").alias("position", "hash")
    )
    seeds = F.array(
        *(hash_seed(i, mask) for i, mask in enumerate(mask_conditions))
    ).cast("array<bigint>")
    return exploded.select(
        *key_cols, "position", F.explode(seeds).alias("seed")
    ).filter(F.col("seed").isNotNull())


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare ``words`` with ``doc_words`` at offset ``shift`` and keep the alignments that satisfy ``rule``."""
    doc_start = F.greatest("shift", F.lit(0))
    item_start = F.greatest(-F.col("shift"), F.lit(0))
    overlap_length = F.least(
        F.size("doc_words") - doc_start, F.size("words") - item_start
    )
    # Slice out the aligned words first to avoid copying a long document for each of its alignments.
    sliced = alignments.withColumn(
        "facing", evaluate_once(F.slice("doc_words", doc_start + 1, overlap_length))
    )
    match_flags = F.zip_with(
        "facing",
        F.slice("words", item_start + 1, F.size("facing")),
        lambda a, b: a == b,
    )
    width = _window_size(rule)
    compared = sliced.select(
        *DOC_KEY,
        "doc_id",
        "item_id",
        doc_start.alias("doc_start"),
        width.alias("width"),
        evaluate_once(match_flags).alias("equal"),
    )

    def count_matches(start: Column, length: Column) -> Column:
        return F.size(F.array_remove(F.slice("equal", start + 1, length), False))

    width = F.col("width")
    min_matches = F.lit(
        [length - rule.substitutions_for(length) for length in range(rule.window + 1)]
    )[width]
    starts = F.filter(
        F.sequence(F.lit(0), F.size("equal") - width),
        lambda start: count_matches(start, width) >= min_matches,
    )
    verified = (
        compared.filter(F.size("equal") >= width)
        .withColumn("starts", evaluate_once(starts))
        .filter(F.size("starts") > 0)
    )
    start = F.array_min("starts")
    end = F.array_max("starts") + width
    return verified.select(
        *DOC_KEY,
        "doc_id",
        "item_id",
        (F.col("doc_start") + start).alias("start_word"),
        (F.col("doc_start") + end).alias("end_word"),
        count_matches(start, end - start).alias("matched_words"),
    )
