"""Operators that assemble nested orders, parse them from text and explode them into order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from marketflow.functions.expressions import evaluate_once
from marketflow.functions.json_values import OBJECT_START_PATTERN
from marketflow.functions.text import parse_int
from marketflow.functions.times import parse_time, seconds_between, utc_date
from marketflow.operators.ordering import preceding_value, with_preceding_aggregates
from marketflow.operators.records import RECORD_ORDER
from marketflow.schemas import ORDER, ORDER_LINE

ORDER_HEADER_COLUMNS = tuple(name for name in ORDER.names if name != "items")


def order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into lines with the order columns, a 1-based ``position``, ``weight`` and the line fields.

    ``weight`` is the number of lines in the order. Published totals and offers count a line that
    many times; weighting gives the same sums without n * n rows. Orders without lines are dropped.
    """
    exploded_df = orders.select("*", F.array_size("items").alias("weight")).select(
        "*", F.posexplode("items").alias("position", "line")
    )
    return (
        exploded_df.withColumn("position", F.col("position") + 1)
        .select("*", "line.*")
        .drop("items", "line")
    )


def select_line_fields(orders: DataFrame, *fields: str) -> DataFrame:
    """Like ``order_lines``, but omit positions and prune the file scan to the given line fields."""
    columns = [F.col("items")[name].alias(name) for name in fields]
    pruned_df = orders.withColumn("items", F.arrays_zip(*columns))
    return (
        pruned_df.withColumn("weight", F.array_size("items"))
        .select("*", F.inline("items"))
        .drop("items")
    )


def get_typed_order_lines(orders: DataFrame) -> DataFrame:
    """Return order lines with a parsed timestamp and an integer product ID, each null if unparseable."""
    lines_df = order_lines(
        orders.withColumn("timestamp", parse_time(F.col("timestamp")))
    )
    return lines_df.withColumn("product_id", parse_int(F.col("product_id")))


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``sent_at``, dropping orders where it cannot be parsed."""
    return orders.withColumn("sent_at", parse_time(F.col("timestamp"))).filter(
        F.col("sent_at").isNotNull()
    )


def to_order_line(products: DataFrame) -> Column:
    """Build an order line struct from product columns, filling missing fields with null."""
    null_string = F.lit(None).cast("string")
    return F.struct(
        *(
            (F.col(name) if name in products.columns else null_string).alias(name)
            for name in ORDER_LINE.names
        )
    )


def assemble_orders(
    headers: DataFrame, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Nest ``lines`` (order_id, line_no, product_id) under their headers, enriched with product details.

    Items are sorted by line number, nulls last, then by product ID. Lines with unknown
    products are dropped, and an order without lines gets an empty array.
    """
    details_df = products.select(
        "product_id", to_order_line(products).cast(ORDER_LINE).alias("item")
    )
    line_no = F.col("line_no")
    sortable_item = F.struct(
        line_no.isNull().alias("unnumbered"), line_no, "product_id", "item"
    )
    items_df = (
        lines.join(details_df, "product_id")
        .groupBy("order_id")
        .agg(F.collect_list(sortable_item).alias("items"))
    )
    return headers.join(items_df, "order_id", "left").withColumns(
        {
            "order_id": F.col("order_id").cast("string"),
            "items": F.coalesce(F.sort_array("items")["item"], F.array()),
        }
    )


def parse_archive_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text`` as an order, adding ``readable`` and the order's fields.

    A line is readable if it is exactly one JSON object; single-quoted strings are allowed. The
    fields of any other line are null.
    """
    text = F.col("line_text")
    # The parser ignores anything after the first value. Append a sentinel order containing the
    # line's hash: it parses intact only if the line was exactly one object.
    line_hash = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"order_id":"'), line_hash, F.lit('"}]}')
    )
    schema = StructType().add("pair", ArrayType(ORDER)).add("damage", StringType())
    options = {"columnNameOfCorruptRecord": "damage", "allowNonNumericNumbers": "false"}
    parsed = F.col("_parsed")
    is_well_formed = parsed["damage"].isNull() & F.get(parsed["pair"], 1)[
        "order_id"
    ].eqNullSafe(line_hash)
    return (
        lines.filter(text.rlike(r"(?U)\S"))
        .withColumn(
            "_parsed", evaluate_once(F.from_json(wrapped_json, schema, options))
        )
        .withColumn("readable", text.rlike(OBJECT_START_PATTERN) & is_well_formed)
        .withColumn("_parsed", F.when(F.col("readable"), F.get(parsed["pair"], 0)))
        .select(*lines.columns, "readable", "_parsed.*")
    )


def deduplicate_orders_by_day(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, adding the number of ``copies`` and the UTC ``day`` (null if unparseable)."""
    deduplicated_df = orders.groupBy(*ORDER.names).agg(F.count("*").alias("copies"))
    return deduplicated_df.withColumn("day", utc_date(parse_time(F.col("timestamp"))))


def compute_state_transitions(order_records: DataFrame) -> DataFrame:
    """Compute the count and duration of state transitions between consecutive records of an order.

    Order IDs get reused, so orders are keyed by order ID and customer. The first record transitions
    from ``(new)``, and a null state is reported as ``(none)``.
    """
    states_df = order_records.select(
        "order_id",
        "customer_id",
        *RECORD_ORDER,
        F.coalesce("state", F.lit("(none)")).alias("to_state"),
    )
    aggregates = {"previous": preceding_value(F.struct("to_state", "record_ts"))}
    transitions_df = with_preceding_aggregates(
        states_df, ["order_id", "customer_id"], RECORD_ORDER, aggregates
    )
    elapsed_seconds = seconds_between(F.col("previous.record_ts"), F.col("record_ts"))
    return transitions_df.groupBy(
        F.coalesce("previous.to_state", F.lit("(new)")).alias("from_state"), "to_state"
    ).agg(
        F.count("*").alias("moves"),
        F.avg(elapsed_seconds).alias("mean_seconds"),
        F.max(elapsed_seconds).alias("max_seconds"),
    )
