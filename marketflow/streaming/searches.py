"""Consumers of the search log: trending queries, sessionisation and order attribution."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import HOUR, floor_time, shift
from marketflow.operators import search_activity as activity
from marketflow.operators.joins import join_lookup
from marketflow.operators.records import RECORD_ORDER, parse_valid_bodies
from marketflow.operators.series import get_time_bounds
from marketflow.schemas import ORDERS, SEARCHES
from marketflow.sources.layouts import by_day
from marketflow.sources.reductions import latest_revision_by_key, sum_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.sources.timelines import TimePartitionedTable
from marketflow.streaming.base import LogConsumer
from marketflow.workspace import materialize


def _parse_searches(records: DataFrame) -> DataFrame:
    searches = parse_valid_bodies(records, SEARCHES).filter(
        F.col("type") == activity.SEARCH_TYPE
    )
    return searches.select("user_id", *RECORD_ORDER, "query")


class TrendingQueries(LogConsumer):
    """Maintains the top ``k`` queries per sliding one-day window.

    Counts only increase, so only a window's previous top queries and those in the current batch need ranking.
    """

    schemas = (SEARCHES,)

    def __init__(self, spark: SparkSession, output: str, k: int = 10) -> None:
        super().__init__(spark, output)
        self._k = k
        key_columns = ["window_start", "query_text"]
        layout = by_day("window_start", sort_by="query_text")
        self.counts = StoredTable(
            spark, f"{output}/counts", layout, sum_by_key(key_columns, "searches")
        )
        self.top = StoredTable(spark, f"{output}/top", by_day("window_start"))

    def consume(self, records: DataFrame, load: LoadId) -> None:
        self.counts.append(
            activity.count_queries_by_window(_parse_searches(records)), load
        )
        updated_keys = self.counts.read_latest().drop("searches")
        partitions = self.counts.parts_of(updated_keys)
        candidates = self.counts.read(partitions, keys=updated_keys)
        if self.top.exists():
            combined = candidates.unionByName(self.top.read(partitions).drop("rank"))
            candidates = combined.groupBy(*updated_keys.columns).agg(
                F.max("searches").alias("searches")
            )
        self.top.replace(
            activity.trending_queries(candidates, self._k), load, partitions
        )


class SearchSessions(LogConsumer):
    """Maintains search sessions per user. A late search can extend a stored session or merge two.

    Sessions are partitioned by end date. A batch re-merges only the sessions that belong to its users
    and end late enough to be affected by that user's new searches.
    """

    schemas = (SEARCHES,)

    def __init__(
        self, spark: SparkSession, output: str, gap: timedelta = activity.SESSION_GAP
    ) -> None:
        super().__init__(spark, output)
        self._gap = gap
        layout = by_day("ended_at", sort_by="user_id")
        self.sessions = TimePartitionedTable(
            spark,
            f"{output}/sessions",
            layout,
            latest_revision_by_key("user_id", "ended_at"),
        )

    def consume(self, records: DataFrame, load: LoadId) -> None:
        sessions = activity.to_single_search_sessions(_parse_searches(records))
        affected_sessions = None
        if self.sessions.exists():
            cutoff = shift(F.min("started_at"), -self._gap).alias("reach")
            user_cutoffs = materialize(sessions.groupBy("user_id").agg(cutoff))
            recent_sessions = self.sessions.since(
                get_time_bounds(user_cutoffs, "reach")[0],
                keys=user_cutoffs.select("user_id"),
            )
            affected_sessions = materialize(
                recent_sessions.join(user_cutoffs, "user_id")
                .filter("ended_at >= reach")
                .drop("reach")
            )
            sessions = sessions.unionByName(affected_sessions)
        self.sessions.revise(
            affected_sessions, activity.merge_sessions(sessions, self._gap), load
        )

    def read(self) -> DataFrame:
        """Return all sessions, including open ones, with their first and last query."""
        query_columns = {
            "first_query": F.col("first_search.query"),
            "last_query": F.col("last_search.query"),
        }
        return (
            self.sessions.read()
            .withColumns(query_columns)
            .drop("first_search", "last_search")
        )


class OrderAttribution(LogConsumer):
    """Joins the order and search streams, attributing each order to the last preceding search.

    A late search triggers re-attribution of the stored orders that followed it.
    """

    schemas = (ORDERS, SEARCHES)

    def __init__(
        self, spark: SparkSession, output: str, lookback: timedelta = HOUR
    ) -> None:
        super().__init__(spark, output)
        self._within = lookback
        self.searches = TimePartitionedTable(
            spark, f"{output}/searches", by_day("record_ts")
        )
        reduction = latest_revision_by_key(
            "ordered_at", "customer_id", "partition_no", "offset_no"
        )
        self.orders = TimePartitionedTable(
            spark, f"{output}/orders", by_day("ordered_at"), reduction
        )

    def consume(self, records: DataFrame, load: LoadId) -> None:
        lookback, zero_offset = self._within, timedelta(0)
        new_searches = materialize(_parse_searches(records))
        self.searches.append(new_searches, load)
        orders = parse_valid_bodies(records, ORDERS).select(
            *RECORD_ORDER, "order_id", F.col("customer_id").alias("user_id")
        )
        if self.orders.exists():
            stored_orders = self.orders.around(
                new_searches, "record_ts", zero_offset, lookback
            )
            stored_orders = stored_orders.withColumnsRenamed(
                {"ordered_at": "record_ts", "customer_id": "user_id"}
            )
            orders = orders.unionByName(
                self._near(
                    stored_orders.select(*orders.columns), new_searches, lookback
                )
            )
        orders = materialize(orders)
        candidates = self._near(
            self.searches.around(orders, "record_ts", lookback, zero_offset),
            orders,
            -lookback,
        )
        attributed_orders = activity.attribute_orders(
            orders.withColumnRenamed("user_id", "customer_id"), candidates, lookback
        )
        self.orders.append(attributed_orders, load)

    def _near(self, df: DataFrame, events: DataFrame, offset: timedelta) -> DataFrame:
        """Return rows matching an event's user and either its time bucket or that bucket shifted by ``offset``."""
        time_bucket = floor_time(F.col("record_ts"), self._within)
        join_keys = events.select(
            "user_id",
            F.explode(F.array(time_bucket, shift(time_bucket, offset))).alias("cell"),
        ).distinct()
        return join_lookup(
            df.withColumn("cell", time_bucket),
            join_keys,
            ["user_id", "cell"],
            "left_semi",
        ).drop("cell")
