"""Builders for small synthetic test inputs, and helpers for inspecting results."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.operators.series import parse_samples
from marketflow.schemas import ITEM, ORDER
from marketflow.sources.tables import stream_table
from marketflow.sources.topics import LOG_SCHEMA

START_TIME = datetime(2025, 7, 1, tzinfo=UTC)

SAMPLE_SCHEMA = "instance string, job string, metric string, labels string, ts timestamp, value double"
SCRAPE_SCHEMA = "instance string, ts timestamp, http_status int, duration_s double"
TARGET_SCHEMA = "instance string, job string, site string, kind string, rule_set string"
READING_SCHEMA = "instance string, ts timestamp, reading string, value string"
REQUEST_SCHEMA = "request_id bigint, command string, user_id string, query string, requested_at timestamp"
LABEL_PAIRS_TYPE = "array<struct<name:string,value:string>>"
RULE_SCHEMA = (
    "rule_no bigint, rule_set string, pattern string, name_template string, metric_type string, "
    f"label_templates {LABEL_PAIRS_TYPE}, fixed_value double, factor double"
)
ALERT_SCHEMA = f"alertname string, labels {LABEL_PAIRS_TYPE}, starts_at timestamp, ends_at timestamp, summary_template string"


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp ``seconds`` after ``START_TIME``."""
    return None if seconds is None else START_TIME + timedelta(seconds=seconds)


def _to_arrow_table(records: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def write_parquet(
    path: Path, schema: StructType | str, records: Iterable[tuple | dict]
) -> None:
    """Write a single Parquet file atomically."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(records, schema), temp_path)
    temp_path.rename(path)


def _normalize_value(value):
    if isinstance(value, datetime):
        return (value.astimezone(UTC) - START_TIME).total_seconds()
    return bytes(value) if isinstance(value, bytearray) else value


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as seconds since ``START_TIME``."""
    return sort_rows(
        tuple(map(_normalize_value, row))
        for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )


def framed(body: dict | str | bytes, schema_id: int = 1) -> bytes:
    """Encode a record value in wire format: magic byte, 4-byte schema id, then the body."""
    payload = json.dumps(body, ensure_ascii=False) if isinstance(body, dict) else body
    return (
        b"\x00"
        + schema_id.to_bytes(4, "big")
        + (payload.encode() if isinstance(payload, str) else payload)
    )


def record(
    topic: str,
    offset: int,
    value: dict | bytes | None,
    seconds: float = 0,
    partition: int = 0,
) -> tuple:
    """Build a topic log row, encoding a dict value in wire format."""
    return (
        topic,
        partition,
        offset,
        at(seconds),
        b"key",
        framed(value) if isinstance(value, dict) else value,
    )


def make_log_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, LOG_SCHEMA, records)


def order(
    order_id,
    customer_id: str,
    products: list | None,
    state="Completed",
    time="2025-01-01 00:00:00",
) -> dict:
    """Build an order from line item dicts or plain product ids."""
    body = {"order_id": str(order_id), "customer_id": customer_id}
    if products is not None:
        body["items"] = [
            (
                item
                if item is None or isinstance(item, dict)
                else {"product_id": str(item)}
            )
            for item in products
        ]
    return body | {"state": state, "timestamp": time}


def make_orders_df(spark: SparkSession, orders: Iterable[dict]) -> DataFrame:
    return table(spark, ORDER, orders)


def make_search_event(user_id: str, query: str, event_type: str = "search") -> dict:
    return {
        "type": event_type,
        "user_id": user_id,
        "query": query,
        "timestamp": "unused",
    }


def make_catalog_df(spark: SparkSession, entries: Iterable[dict]) -> DataFrame:
    """Create a catalogue DataFrame. ``entry_no`` defaults to each entry's 1-based position."""
    schema = StructType(list(ITEM.fields)).add("entry_no", "long")
    return table(
        spark,
        schema,
        [{"entry_no": entry_no} | entry for entry_no, entry in enumerate(entries, 1)],
    )


def make_searches_df(spark: SparkSession, queries: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of search requests with ids starting at 0."""
    return table(
        spark,
        REQUEST_SCHEMA,
        [
            (request_id, "search", "u", query, at(0))
            for request_id, query in enumerate(queries)
        ],
    )


def make_stop_list_df(
    spark: SparkSession, blocked_at: Mapping[str, float]
) -> DataFrame:
    entries = [
        (product_id, at(seconds), 1) for product_id, seconds in blocked_at.items()
    ]
    return table(
        spark, "product_id string, blocked_at timestamp, first_file_no bigint", entries
    )


def make_sample_rows(
    metric: str,
    values: Mapping[float, float | None],
    instance="b1",
    job="main",
    **labels,
) -> list[tuple]:
    """Build raw sample rows for one series from a mapping of seconds to values."""
    return [
        (instance, job, metric, json.dumps(labels), at(seconds), value)
        for seconds, value in values.items()
    ]


def make_samples_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return parse_samples(table(spark, SAMPLE_SCHEMA, records))


class ParquetStreamSource:
    """A directory-backed streaming source. Each ``deliver`` call adds one Parquet file."""

    def __init__(
        self, spark: SparkSession, folder: Path, schema: str = LOG_SCHEMA
    ) -> None:
        folder.mkdir(parents=True)
        self.path = str(folder)
        self._spark = spark
        self._schema = StructType.fromDDL(schema)

    def deliver(self, records: Iterable[tuple]) -> DataFrame:
        """Write the records to a new file and return a streaming DataFrame over all files."""
        write_parquet(
            Path(self.path, f"{uuid.uuid4().hex}.parquet"), self._schema, records
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return stream_table(
            self._spark, self.path, files_per_batch=1, schema=self._schema
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_max_output_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the largest output row count of any physical plan node."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    for node in nodes:
        children = node.children()
        nodes += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
        if node.metrics().contains("numOutputRows"):
            max_rows = max(max_rows, node.metrics().apply("numOutputRows").value())
    return max_rows
