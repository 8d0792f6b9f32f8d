"""Batch jobs over the order archive: publishing totals and offers, compaction, and refreshing offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import parse_time, utc_month
from marketflow.jobs.concurrency import run_concurrently
from marketflow.operators import offers
from marketflow.operators.joins import join_null_safe
from marketflow.operators.orders import deduplicate_orders_by_day, parse_archive_lines
from marketflow.operators.records import encode_json_records
from marketflow.schemas import OFFERS_TOPIC, TOTALS_TOPIC
from marketflow.sources.files import read_archive_files
from marketflow.sources.folders import Folder
from marketflow.sources.layouts import by_date, by_key
from marketflow.sources.reductions import latest_revision_by_key, sum_by_key
from marketflow.sources.stored import LoadId, StoredTable, save_table
from marketflow.sources.topics import Topic
from marketflow.streaming.base import StreamJob
from marketflow.workspace import materialize, get_scratch_dir


def read_text_archive(lines: DataFrame, output: str) -> DataFrame:
    """Parse archive lines, and write the text and file name of malformed ones to the ``unreadable`` table."""
    parsed = parse_archive_lines(lines)
    parsed = materialize(
        parsed.withColumn("line_text", F.when(~F.col("readable"), F.col("line_text")))
    )
    save_table(
        parsed.filter(~F.col("readable")).select(*lines.columns).hint("rebalance"),
        f"{output}/unreadable",
    )
    return parsed.drop("line_text")


def publish_results(
    orders: DataFrame, output: str, load: LoadId | None = None
) -> tuple[Topic, Topic]:
    """Publish customer totals in descending order and each customer's top products, and return both topics."""
    totals_topic = Topic(orders.sparkSession, f"{output}/topics", TOTALS_TOPIC)
    offers_topic = Topic(orders.sparkSession, f"{output}/topics", OFFERS_TOPIC)
    if totals_topic.has(load) and offers_topic.has(load):
        return totals_topic, offers_topic
    counts = materialize(offers.count_user_products(orders))
    totals = counts.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.sum("product_cnt").alias("items_purchased")
    )
    totals_with_sort_key = totals.withColumn("place", -F.col("items_purchased"))
    total_records = encode_json_records(
        totals_with_sort_key, "customer_id", "items_purchased"
    )
    offer_records = encode_json_records(
        offers.select_top_products(counts), "user_id", "product_id"
    )
    run_concurrently(
        orders.sparkSession,
        lambda: totals_topic.append(total_records, ["place", "customer_id"], load),
        lambda: offers_topic.append(offer_records, ["user_id", "rank"], load),
    )
    return totals_topic, offers_topic


def analyze_text_archive(
    spark: SparkSession, archive_path: str, output: str
) -> tuple[Topic, Topic]:
    """Read a directory of order files, one order per line, and publish totals and offers."""
    return publish_results(
        read_text_archive(read_archive_files(spark, archive_path), output).filter(
            "readable"
        ),
        output,
    )


def compact_archive(lines: DataFrame, output: str) -> StoredTable:
    """Rewrite archive lines as the typed ``orders`` table, deduplicated and partitioned by day."""
    table = StoredTable(lines.sparkSession, f"{output}/orders", by_date("day"))
    table.replace(
        deduplicate_orders_by_day(read_text_archive(lines, output).filter("readable"))
    )
    return table


class OfferRefresh(StreamJob):
    """Incrementally updates ``offers`` from new orders, month by month, and logs the diffs to ``changes``.

    Only users with new purchases are re-ranked. Late-arriving orders are accepted for any past month.
    """

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output)
        layout = by_key("user_id", buckets)
        self.counts = StoredTable(
            spark,
            f"{output}/counts",
            layout,
            sum_by_key(["user_id", "product_id"], "product_cnt"),
        )
        self.offers = StoredTable(
            spark, f"{output}/offers", layout, latest_revision_by_key("user_id", "rank")
        )
        self.changes = StoredTable(spark, f"{output}/changes")
        self.untimed = StoredTable(spark, f"{output}/untimed")

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        """Load new orders month by month, oldest first. Orders with unparseable timestamps go to ``untimed``."""
        with_month = batch.withColumn(
            "month", utc_month(parse_time(F.col("timestamp")))
        )
        monthly_counts = offers.count_user_products(
            with_month.filter(F.col("month").isNotNull()), per=["month"]
        )
        # Stage the counts by month in a single pass over the orders, so each load reads only its own partition.
        staging_dir = Folder(self.spark, get_scratch_dir(self.spark, "monthly-counts"))
        monthly_counts.write.partitionBy("month").parquet(staging_dir.path)
        staged_counts = self.spark.read.schema(monthly_counts.schema).parquet(
            staging_dir.path
        )
        months = sorted(
            name.removeprefix("month=")
            for name in staging_dir.children()
            if name.startswith("month=")
        )
        self.untimed.append(
            with_month.filter(F.col("month").isNull()).drop("month"), load
        )
        # If there are no months, run an empty load so the tables are still created.
        for month in months or [date.min.isoformat()]:
            month_load = LoadId(
                load.writer,
                load.number * date.max.toordinal()
                + date.fromisoformat(month).toordinal(),
            )
            self._load_month(
                staged_counts.filter(F.col("month") == month), month, month_load
            )

    def _load_month(self, new_counts: DataFrame, month: str, load: LoadId) -> None:
        if self.changes.has(load):
            return
        self.counts.append(
            new_counts.select("user_id", "product_id", "product_cnt"), load
        )
        buyers = new_counts.select("user_id")
        counts = materialize(self.counts.read(keys=buyers))
        previous_offers = (
            self.offers.read(keys=buyers) if self.offers.exists() else None
        )
        self.offers.revise(previous_offers, offers.select_top_products(counts), load)
        changes = _diff_offers(*self.offers.latest_change(), counts)
        self.changes.append(
            changes.select(F.lit(month).cast("date").alias("month"), "*"), load
        )


def _diff_offers(before: DataFrame, after: DataFrame, counts: DataFrame) -> DataFrame:
    keys = ["user_id", "product_id"]
    deltas = before.select(*keys, F.lit(-1).alias("side")).unionByName(
        after.select(*keys, F.lit(1).alias("side"))
    )
    changed_offers = (
        deltas.groupBy(*keys)
        .agg(F.sum("side").alias("side"))
        .filter(F.col("side") != 0)
    )
    change_type = F.when(F.col("side") > 0, "added").otherwise("removed")
    return join_null_safe(counts, changed_offers, keys).select(
        *keys, change_type.alias("change"), "product_cnt"
    )
