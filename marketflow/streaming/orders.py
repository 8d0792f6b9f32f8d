"""Consumers of the orders topic that maintain the order archive and running customer totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.operators.records import parse_valid_bodies
from marketflow.schemas import ORDERS
from marketflow.sources.layouts import by_key
from marketflow.sources.reductions import sum_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.streaming.base import LogConsumer


class OrderArchive(LogConsumer):
    """Appends every valid order, parsed and with its raw ``body``, to an archive bucketed by customer.

    Using hash buckets instead of a directory per customer makes any id safe to store and keeps the
    file count independent of the number of customers.
    """

    schemas = (ORDERS,)

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output)
        self.orders = StoredTable(
            spark, f"{output}/orders", by_key("customer_id", buckets)
        )

    def consume(self, records: DataFrame, load: LoadId) -> None:
        self.orders.append(parse_valid_bodies(records, ORDERS, "body"), load)

    def of_customer(self, customer_id: str) -> DataFrame:
        """Return a customer's orders, reading only one bucket."""
        return self.orders.lookup(customer_id)


class CustomerTotals(LogConsumer):
    """Maintains purchase totals per customer by merging new orders into the stored aggregates."""

    schemas = (ORDERS,)

    def __init__(
        self, spark: SparkSession, output: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, output)
        reduction = sum_by_key(
            ["customer_id"],
            "orders",
            "lines_bought",
            "items_purchased",
            last_order_at="max",
        )
        self.totals = StoredTable(
            spark, f"{output}/totals", by_key("customer_id", buckets), reduction
        )

    def consume(self, records: DataFrame, load: LoadId) -> None:
        line_count = F.array_size("items").cast("long")
        orders = parse_valid_bodies(records, ORDERS).filter(line_count > 0)
        increments = orders.select(
            "customer_id",
            F.lit(1).alias("orders"),
            line_count.alias("lines_bought"),
            (line_count * line_count).alias("items_purchased"),
            F.col("record_ts").alias("last_order_at"),
        )
        self.totals.merge(increments, load)
