"""Record schemas for the marketplace topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ITEM = _struct(
    product_id=TEXT,
    name=TEXT,
    description=TEXT,
    price=_struct(amount=DoubleType(), currency=TEXT),
    category=TEXT,
    brand=TEXT,
    stock=_struct(available=LongType(), reserved=LongType()),
    sku=TEXT,
    tags=ArrayType(TEXT),
    specifications=_struct(
        weight=TEXT, dimensions=TEXT, battery_life=TEXT, water_resistance=TEXT
    ),
    created_at=TEXT,
    updated_at=TEXT,
    index=TEXT,
    store_id=TEXT,
)

ORDER_LINE = _struct(
    product_id=TEXT,
    name=TEXT,
    sku=TEXT,
    brand=TEXT,
    category=TEXT,
    index=TEXT,
    store_id=TEXT,
    description=TEXT,
)

ORDER = _struct(
    order_id=TEXT,
    customer_id=TEXT,
    items=ArrayType(ORDER_LINE),
    email=TEXT,
    order_date=TEXT,
    state=TEXT,
    timestamp=TEXT,
)

SEARCH = _struct(type=TEXT, user_id=TEXT, query=TEXT, timestamp=TEXT)


@dataclass(frozen=True)
class TopicSchema:
    """The payload schema of a framed topic and the schema ID that producers write in the frame header."""

    topic: str
    schema_id: int
    body: StructType
    required: tuple[str, ...] = ()


ITEMS = TopicSchema("items", 258, ITEM)
FILTERED_ITEMS = TopicSchema("filtered-items", 2, ITEM)
ORDERS = TopicSchema(
    "orders", 3, ORDER, required=("order_id", "customer_id", "timestamp")
)
SEARCHES = TopicSchema(
    "client-search", 4, SEARCH, required=("type", "user_id", "query", "timestamp")
)

# Consumers accept any of these IDs on any framed topic. ID 1 is the first version of the item schema.
REGISTERED_SCHEMA_IDS = (1, 2, 3, 4, 258)

# Order analytics results are published as plain JSON, without framing or a declared schema.
TOTALS_TOPIC = "analytic-topic"
OFFERS_TOPIC = "recommendations"

MARKETPLACE_TOPICS = (
    ITEMS.topic,
    FILTERED_ITEMS.topic,
    ORDERS.topic,
    SEARCHES.topic,
    TOTALS_TOPIC,
    OFFERS_TOPIC,
)

COMPLETED = "Completed"
PENDING = "Pending"
CANCELLED = "Cancelled"
