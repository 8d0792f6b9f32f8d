"""Search quality: spelling correction for unknown words and ranking evaluation against purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.functions.times import HOUR, shift, utc_date
from marketflow.operators.joins import bloom_filter_by_keys
from marketflow.operators.ordering import as_of_join
from marketflow.operators.orders import select_line_fields, parse_order_timestamps
from marketflow.operators.search import SearchIndex, filter_search_requests
from marketflow.operators.search_index import PRODUCT_FIELDS, distinct_words
from marketflow.workspace import materialize

# If two words are within edit distance k, their prefixes match after at most k deletions from each.
# Candidates are generated from prefixes of this length and verified on the full words, so no match is missed.
_PREFIX_LENGTH = 16


def suggest_corrections(
    requests: DataFrame, documents: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the closest term within ``max_edits``, if any, for each searched ``word`` found in no document.

    Ties are broken by highest document frequency, then lexicographically. Words and terms are joined
    on their deletion variants (Mor and Fraenkel, 1982), which avoids a cross join.
    """
    vocabulary = materialize(
        _count_document_frequency(documents, PRODUCT_FIELDS).toDF(
            "suggestion", "documents"
        )
    )
    query_words = _count_document_frequency(
        filter_search_requests(requests), ["query"]
    ).toDF("word", "searches")
    unknown_words = materialize(
        query_words.join(vocabulary, F.col("word") == F.col("suggestion"), "left_anti")
    )
    candidates = unknown_words.select(
        "word", _explode_deletion_variants("word", max_edits)
    ).join(
        vocabulary.select("*", _explode_deletion_variants("suggestion", max_edits)),
        "remnant",
    )
    matches = candidates.withColumn(
        "distance", F.levenshtein("word", "suggestion", max_edits)
    ).filter("distance >= 0")
    sort_key = F.struct(
        "distance", (-F.col("documents")).alias("rarity"), "suggestion", "documents"
    )
    best_matches = (
        matches.groupBy("word")
        .agg(F.min(sort_key).alias("best"))
        .select("word", "best.*")
    )
    return unknown_words.join(best_matches, "word", "left").select(
        "word", "searches", "suggestion", "distance", "documents"
    )


def _count_document_frequency(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return (
        df.select(F.explode(distinct_words(fields)).alias("word"))
        .groupBy("word")
        .count()
    )


def _explode_deletion_variants(word: str, max_deletions: int) -> Column:
    """Generate one row per distinct variant of a word's prefix with up to ``max_deletions`` characters deleted."""

    def delete_up_to_one_char(text: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(text))
        return F.transform(
            positions, lambda pos: F.concat(F.left(text, pos), F.substr(text, pos + 2))
        )

    variants = F.array(F.left(word, F.lit(_PREFIX_LENGTH)))
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, delete_up_to_one_char))
        )
    return F.explode(variants).alias("remnant")


def evaluate_ranking(
    requests: DataFrame,
    entries: DataFrame,
    orders: DataFrame,
    name_boosts: Sequence[int] = (1, 3),
    attribution_window: timedelta = HOUR,
) -> DataFrame:
    """Evaluate search hits against the user's purchases within ``attribution_window``, per name boost and day.

    A search counts as ``judged`` if any purchase followed it, and as ``found`` if one of its hits was purchased.
    ``mrr`` is the mean reciprocal rank of the first purchased hit; judged searches without one score zero.
    """
    order_lines = select_line_fields(
        parse_order_timestamps(orders), "product_id"
    ).filter(F.col("product_id").isNotNull())
    purchases = order_lines.select(
        F.col("customer_id").alias("user_id"),
        "product_id",
        F.col("sent_at").alias("bought_at"),
    )

    def get_purchase_times(df: DataFrame, join_keys: list[str]) -> DataFrame:
        candidates = bloom_filter_by_keys(
            purchases,
            df.select(join_keys).to(purchases.select(join_keys).schema.toNullable()),
        )
        return candidates.select(*join_keys, "bought_at").distinct()

    def filter_converted(
        df: DataFrame, purchase_times: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        purchase_times = purchase_times.withColumn("requested_at", F.col("bought_at"))
        joined = as_of_join(
            df, purchase_times, join_keys, "requested_at", "bought_at", forward=True
        )
        return joined.filter(
            F.col("bought_at") <= shift(F.col("requested_at"), attribution_window)
        ).drop("bought_at")

    user_key = ["user_id"]
    purchase_key = ["user_id", "product_id"]
    ranking_key = ["request_id", "name_boost"]
    searches = filter_search_requests(requests).select(
        "request_id", "user_id", "query", "requested_at"
    )
    judged_searches = materialize(
        filter_converted(searches, get_purchase_times(searches, user_key), user_key)
    )
    results = SearchIndex.of(entries, "entry_no").search(
        judged_searches, entries, name_boosts=name_boosts
    )
    hits = materialize(
        results.select(*ranking_key, "rank", "product_id").join(
            judged_searches.drop("query"), "request_id"
        )
    )

    # Most hits are never purchased by the user who searched, so prune them before the as-of join.
    purchase_times = materialize(get_purchase_times(hits, purchase_key))
    # Align the key types for the Bloom filter: equal IDs hash to the same value only if their types match.
    typed_hits = hits.withColumns(
        {
            name: F.col(name).cast(purchase_times.schema[name].dataType)
            for name in purchase_key
        }
    )
    purchased_hits = filter_converted(
        bloom_filter_by_keys(typed_hits, purchase_times.select(purchase_key)),
        purchase_times,
        purchase_key,
    )
    best_ranks = purchased_hits.groupBy(*ranking_key).agg(F.min("rank").alias("rank"))
    return (
        judged_searches.withColumn("name_boost", F.explode(F.lit(list(name_boosts))))
        .join(best_ranks, ranking_key, "left")
        .groupBy("name_boost", utc_date(F.col("requested_at")).alias("day"))
        .agg(
            F.count("*").alias("judged"),
            F.count("rank").alias("found"),
            F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mrr"),
        )
    )
