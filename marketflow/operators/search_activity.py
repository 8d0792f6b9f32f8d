"""Search analytics: query statistics, sessionization, conversion and order attribution."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketflow.functions.text import normalize_query, tokens
from marketflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    floor_time,
    format_time,
    seconds_between,
    shift,
    time_steps_micros,
)
from marketflow.operators.joins import join_lookup
from marketflow.operators.moderation import flag_blocked
from marketflow.operators.ordering import (
    as_of_join,
    preceding_sum,
    preceding_value,
    with_preceding_aggregates,
    top_k_per_group,
)
from marketflow.operators.orders import parse_order_timestamps
from marketflow.operators.records import RECORD_ORDER
from marketflow.operators.search import filter_search_requests
from marketflow.operators.search_index import distinct_words

SEARCH_TYPE = "search"
SESSION_GAP = timedelta(minutes=30)


def build_search_events(requests: DataFrame) -> DataFrame:
    """Convert each search request to a log event that matches the search schema."""
    return filter_search_requests(requests).select(
        "request_id",
        F.lit(SEARCH_TYPE).alias("type"),
        "user_id",
        "query",
        format_time(F.col("requested_at")).alias("timestamp"),
    )


def _with_query_text(searches: DataFrame) -> DataFrame:
    return searches.withColumn("query_text", normalize_query(F.col("query"))).filter(
        F.col("query_text") != ""
    )


def find_zero_hit_queries(
    requests: DataFrame, catalog: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Return queries with no hits; ``only_blocked`` flags those that would have matched a blocked product."""
    vocabulary = (
        flag_blocked(catalog, stop_list)
        .select(F.explode(distinct_words()).alias("term"), "blocked")
        .groupBy("term")
        .agg(F.bool_or(~F.col("blocked")).alias("findable"))
    )
    query_stats = (
        _with_query_text(filter_search_requests(requests))
        .groupBy("query_text")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.max("requested_at").alias("last_searched_at"),
        )
    )
    query_terms = query_stats.withColumn(
        "term", F.explode(F.array_distinct(F.split("query_text", " ")))
    )
    return (
        join_lookup(query_terms, vocabulary, "term", "left")
        .groupBy(*query_stats.columns)
        .agg(
            F.count_if("findable").alias("found"),
            (F.count("findable") > 0).alias("only_blocked"),
        )
        .filter(F.col("found") == 0)
        .drop("found")
    )


def compute_conversion_by_query(
    requests: DataFrame, orders: DataFrame, attribution_window: timedelta = HOUR
) -> DataFrame:
    """Compute the conversion rate and mean time to order for each query.

    A search converts if the user's next order is placed within ``attribution_window``.
    """
    searches = _with_query_text(
        filter_search_requests(requests).filter(F.col("user_id").isNotNull())
    ).select("request_id", "user_id", F.col("requested_at").alias("at"), "query_text")
    order_times = parse_order_timestamps(orders).select(
        F.col("customer_id").alias("user_id"), F.col("sent_at").alias("at")
    )
    with_next_order = as_of_join(
        searches,
        order_times.distinct().withColumn("next_order", F.col("at")),
        ["user_id"],
        "at",
        "next_order",
        True,
    )
    search_ts = F.col("at")
    next_order_ts = F.col("next_order")
    seconds_to_order = F.when(
        next_order_ts <= shift(search_ts, attribution_window),
        seconds_between(search_ts, next_order_ts),
    )
    return with_next_order.groupBy("query_text").agg(
        F.count("*").alias("searches"),
        F.count(seconds_to_order).alias("converted"),
        (F.count(seconds_to_order) / F.count("*")).alias("conversion_rate"),
        F.avg(seconds_to_order).alias("mean_seconds"),
    )


def find_frequent_terms(
    requests: DataFrame, min_support: float = 0.003, max_error: float = 0.001
) -> DataFrame:
    """Find the most searched terms using one frequent-items sketch whose size depends only on ``max_error``.

    Every term that makes up at least ``min_support`` of all tokens is returned, and none below
    ``min_support - max_error``.
    """
    # A sketch with m counters has an error of at most 3.5 / m of the total; this keeps it under max_error / 2.
    num_counters = 2 ** math.ceil(math.log2(7 / max_error))
    threshold = min_support - max_error / 2
    terms = filter_search_requests(requests).select(
        F.explode(tokens(F.col("query"))).alias("term")
    )
    sketch = F.call_function(
        "approx_top_k",
        F.col("term"),
        F.lit(math.ceil(1 / (min_support - max_error))),
        F.lit(num_counters),
    )
    return (
        terms.agg(sketch.alias("top"), F.count("*").alias("total_tokens"))
        .select(F.inline("top").alias("term", "estimate"), "total_tokens")
        .filter(F.col("estimate") >= threshold * F.col("total_tokens"))
    )


def count_queries_by_window(
    searches: DataFrame, window_size: timedelta = DAY, slide: timedelta = 6 * HOUR
) -> DataFrame:
    """Count logged searches per query and sliding window. Counts are additive across batches."""
    next_microsecond = shift(F.col("record_ts"), MICROSECOND)
    window_starts = time_steps_micros(
        shift(next_microsecond, -window_size), next_microsecond, slide
    )
    return (
        _with_query_text(searches)
        .withColumn("start", F.explode(window_starts))
        .groupBy(F.timestamp_micros("start").alias("window_start"), "query_text")
        .agg(F.count("*").alias("searches"))
    )


def trending_queries(query_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent queries in each window."""
    top_queries = top_k_per_group(
        query_counts, ["window_start"], [F.desc("searches"), "query_text"], k
    )
    return top_queries.select("window_start", "rank", "query_text", "searches")


def to_single_search_sessions(searches: DataFrame) -> DataFrame:
    """Convert each logged search to a single-search session, as input for ``merge_sessions``."""
    search_struct = F.struct(*RECORD_ORDER, "query")
    return searches.select(
        "user_id",
        F.col("record_ts").alias("started_at"),
        F.col("record_ts").alias("ended_at"),
        F.lit(1).cast("long").alias("searches"),
        search_struct.alias("first_search"),
        search_struct.alias("last_search"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of length ``gap`` always merge, so they are
    pre-aggregated. The window functions then process one row per bucket, even for very active users.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("searches").alias("searches"),
        F.min("first_search").alias("first_search"),
        F.max("last_search").alias("last_search"),
    ]
    buckets = sessions.groupBy(
        "user_id", floor_time(F.col("started_at"), gap).alias("stretch")
    ).agg(*session_aggs)
    window_spec = Window.partitionBy("user_id").orderBy("stretch")
    previous_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("opens", F.col("started_at") > shift(previous_end, gap))
        .withColumn("session_no", F.count_if("opens").over(window_spec))
        .groupBy("user_id", "session_no")
        .agg(*session_aggs)
        .drop("session_no")
    )


def attribute_orders(
    order_records: DataFrame, searches: DataFrame, attribution_window: timedelta = HOUR
) -> DataFrame:
    """Attribute each order to the customer's last search in the preceding ``attribution_window``.

    Also counts the searches in that window. Searches, orders and window starts are unioned into one
    timeline per customer. An order's count is the difference between two running counts, which avoids
    a range join between orders and searches.
    """
    window_start_kind, search_kind, order_kind = range(3)
    order_struct = F.struct(
        "partition_no",
        "offset_no",
        "order_id",
        "customer_id",
        F.col("record_ts").alias("ordered_at"),
    )

    def build_marker(ts: Column, kind: int) -> Column:
        return F.struct(ts.alias("at"), F.lit(kind).alias("kind"))

    record_ts = F.col("record_ts")
    kind = F.col("kind")
    order_markers = order_records.select(
        F.col("customer_id").alias("user_id"),
        F.inline(
            F.array(
                build_marker(shift(record_ts, -attribution_window), window_start_kind),
                build_marker(record_ts, order_kind),
            )
        ),
        "partition_no",
        "offset_no",
        order_struct.alias("order"),
    )
    search_events = searches.select(
        "user_id",
        record_ts.alias("at"),
        F.lit(search_kind).alias("kind"),
        "partition_no",
        "offset_no",
        F.struct("query", record_ts.alias("searched_at")).alias("search"),
    )
    timeline = with_preceding_aggregates(
        order_markers.unionByName(search_events, allowMissingColumns=True),
        ["user_id"],
        ["at", "kind", "partition_no", "offset_no"],
        {
            "so_far": preceding_sum((kind == search_kind).cast("long")),
            "latest": preceding_value(F.col("search")),
        },
    )
    running_count = F.coalesce("so_far", F.lit(0))
    in_window = (kind == order_kind) & (
        F.col("latest.searched_at") >= shift(F.col("at"), -attribution_window)
    )
    attributed_orders = (
        timeline.filter(kind != search_kind)
        .groupBy("order")
        .agg(
            F.sum(
                F.when(kind == order_kind, running_count).otherwise(-running_count)
            ).alias("searches"),
            F.max(F.when(in_window, F.col("latest"))).alias("latest"),
        )
    )
    return attributed_orders.select("order.*", "searches", "latest.*")
