"""Weighted SimHash fingerprints and Hamming-radius search, using only built-in Spark functions.

Fingerprints follow Charikar (2002). The search uses the permuted tables of Manku, Jain and
Das Sarma (2007): the bits are split into blocks, each table uses a subset of the blocks as its prefix,
and fingerprints within the radius share a prefix in at least one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.expressions import let_bind, long_array
from marketflow.llm.documents import expand_copies, unique_column_name
from marketflow.llm.pigeonhole import BITS, choose_block_combinations, to_signed_int64
from marketflow.llm.words import words
from marketflow.operators.joins import join_lookup
from marketflow.workspace import store

RADIUS = 3
PAGE_SIZE = 512

# Terms are weighted by byte length, up to this cap, because short words tend to be common and uninformative.
_MAX_WEIGHT = 24
_TARGET_BUCKET_SIZE = 16


def fingerprint_texts(
    df: DataFrame, keep_cols: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """Return ``keep_cols`` and a 64-bit SimHash ``fingerprint`` of the text for each input row.

    Terms are word bigrams plus the final word as a unigram. Each occurrence adds its weight to the bits
    set in its hash and subtracts it from the others. A fingerprint bit is set if its sum is positive.
    No corpus statistics are used, so identical texts always have the same fingerprint.

    Null texts and texts without words have fingerprint zero, and long texts are not truncated. Duplicate
    rows and null ids are preserved, and columns not in ``keep_cols`` are dropped. Weights are aggregated
    map-side, so the shuffle carries one row per text. Empty input yields an empty result.
    """
    keep_cols = [name for name in keep_cols if name.lower() != "fingerprint"]
    temp_names = [f"kept_{i}" for i in range(len(keep_cols))]
    doc_terms = df.select(
        *keep_cols,
        F.xxhash64(text_col),
        let_bind(words(F.col(text_col)), _word_bigrams),
    ).toDF(*temp_names, "version", "terms")
    weighted_terms = doc_terms.select(
        *temp_names, "version", F.posexplode_outer("terms").alias("term_no", "term")
    ).withColumns(
        {
            "hash": F.xxhash64("term"),
            "weight": F.expr(f"least(coalesce(octet_length(term), 0), {_MAX_WEIGHT})"),
        }
    )
    # Duplicate rows are aggregated together, which scales each sum without changing its sign.
    bit_sums = weighted_terms.groupBy(*temp_names, "version").agg(
        F.count_if(F.coalesce("term_no", F.lit(0)) == 0).alias("copies"),
        *(
            F.expr(f"sum(weight * ((hash >>> {bit} & 1) * 2 - 1)) AS vote_{bit}")
            for bit in range(BITS)
        ),
    )
    fingerprint = F.expr(
        " | ".join(f"if(vote_{bit} > 0, 1L << {bit}, 0L)" for bit in range(BITS))
    )
    expanded = expand_copies(
        bit_sums.select(*temp_names, fingerprint.alias("fingerprint"), "copies")
    )
    return expanded.drop("copy_no").toDF(*keep_cols, "fingerprint")


def _word_bigrams(text_words: Column) -> Column:
    next_words = F.slice(text_words, 2, F.size(text_words))
    return F.zip_with(
        text_words,
        next_words,
        lambda word, next_word: F.concat_ws(" ", word, next_word),
    )


def hamming_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    a, b = (F.col(column) if isinstance(column, str) else column for column in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def find_neighbour_pairs(
    fingerprints: DataFrame, radius: int = RADIUS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each pair of distinct fingerprints ``a < b`` within ``radius`` once, with its Hamming ``distance``.

    Identical fingerprints are deduplicated and not paired with each other. Null fingerprints are ignored.
    """
    matches = _search_neighbours(
        _group_by_fingerprint(fingerprints), radius, page_size
    ).select(F.col("probe").alias("a"), F.inline("hits"))
    pairs = matches.select("a", F.col("fingerprint").alias("b")).filter("a < b")
    return pairs.withColumn("distance", F.expr("bit_count(a ^ b)"))


def count_neighbours(
    fingerprints: DataFrame, radius: int = RADIUS, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``n_neighbours``: the number of other rows with a ``fingerprint`` within ``radius``, including exact matches.

    Duplicate rows count as each other's neighbours, and null fingerprints get a null count. Pairs are counted
    without being materialized. ``page_size`` limits memory per row and does not affect the result.
    """
    fingerprint_counts = _group_by_fingerprint(fingerprints)
    near_match_count = F.aggregate(
        "hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["members"]
    )
    exact_match_counts = fingerprint_counts.select(
        "fingerprint", (F.col("members") - 1).alias("members")
    )
    grouped = exact_match_counts.union(
        _search_neighbours(fingerprint_counts, radius, page_size).select(
            "probe", near_match_count
        )
    ).groupBy("fingerprint")
    count_col = unique_column_name(fingerprints, "neighbours")
    joined = join_lookup(
        fingerprints,
        grouped.agg(F.sum("members").alias(count_col)),
        "fingerprint",
        "left",
    )
    return joined.withColumn("n_neighbours", F.col(count_col)).drop(count_col)


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    non_null = fingerprints.filter(F.col("fingerprint").isNotNull())
    return store(
        non_null.groupBy("fingerprint").agg(F.count("*").alias("members")),
        "fingerprint-classes",
    )


def _search_neighbours(
    fingerprint_counts: DataFrame, radius: int, page_size: int
) -> DataFrame:
    """Return (``probe``, ``hits``) rows. Each neighbouring fingerprint appears once across a probe's rows."""
    tables = choose_block_combinations(
        BITS, radius, fingerprint_counts.count(), 0.5, _TARGET_BUCKET_SIZE
    )
    prefixes = F.array(*(_permuted_prefix(blocks) for blocks in tables))
    entries = fingerprint_counts.select(
        "*", F.posexplode(prefixes).alias("table", "front")
    )
    bucket_key = ["table", "front"]
    bucket_sizes = entries.groupBy(*bucket_key).count().filter(F.col("count") > 1)
    page_counts = bucket_sizes.select(
        *bucket_key, F.ceil(F.col("count") / page_size).alias("pages")
    )
    candidates = store(
        join_lookup(entries, page_counts, bucket_key), "fingerprint-tables"
    )

    # Split each bucket into pages of bounded size; each fingerprint probes every page in its bucket.
    page = F.pmod(F.xxhash64("fingerprint"), "pages").alias("page")
    pages = candidates.groupBy(*bucket_key, page).agg(
        F.collect_list(F.struct("fingerprint", "members")).alias("entries")
    )
    probe_page = F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page")
    probes = candidates.select(
        *bucket_key, F.col("fingerprint").alias("probe"), probe_page
    )
    masks = long_array(
        [
            to_signed_int64(sum(1 << bit for block in blocks for bit in block))
            for blocks in tables
        ]
    )

    def is_new_hit(entry: Column) -> Column:
        diff_bits = entry["fingerprint"].bitwiseXOR(F.col("probe"))
        in_earlier_table = F.exists(
            F.slice(masks, 1, F.col("table")),
            lambda mask: diff_bits.bitwiseAND(mask) == 0,
        )
        return F.bit_count(diff_bits).between(1, radius) & ~in_earlier_table

    return probes.join(pages, [*bucket_key, "page"]).select(
        "probe", F.filter("entries", is_new_hit).alias("hits")
    )


def _permuted_prefix(blocks: Sequence[range]) -> Column:
    """Concatenate the given bit blocks of the fingerprint to form its permuted-table prefix."""
    prefix = "0L"
    for block in blocks:
        prefix = f"({prefix} << {len(block)} | fingerprint << {BITS - block.stop} >>> {BITS - len(block)})"
    return F.expr(prefix)
