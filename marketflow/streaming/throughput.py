"""Message and byte counts per topic, computed from the log to cross-check the broker counters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.functions.times import HOUR, floor_time
from marketflow.operators.records import POSITION_COLUMNS
from marketflow.sources.layouts import by_day, by_record_day
from marketflow.sources.ledgers import Ledger
from marketflow.sources.reductions import sum_by_key
from marketflow.sources.stored import LoadId, StoredTable
from marketflow.streaming.base import StreamJob


class TopicThroughput(StreamJob):
    """Aggregates traffic by topic and time window. Each record counts once, regardless of its producer timestamp."""

    def __init__(
        self, spark: SparkSession, output: str, window: timedelta = HOUR
    ) -> None:
        super().__init__(spark, output)
        self._window = window
        self.ledger = Ledger(spark, f"{output}/ledger", by_record_day())
        reduction = sum_by_key(["topic", "window_start"], "records", "value_bytes")
        self.windows = StoredTable(
            spark, f"{output}/windows", by_day("window_start"), reduction
        )

    def apply(self, batch: DataFrame, load: LoadId) -> None:
        value_bytes = F.coalesce(F.length("record_value"), F.lit(0)).alias(
            "value_bytes"
        )
        self.ledger.append(
            self.ledger.unseen(
                batch.select(*POSITION_COLUMNS, "record_ts", value_bytes)
            ),
            load,
        )
        window_start = floor_time(F.col("record_ts"), self._window).alias(
            "window_start"
        )
        increments = self.ledger.read_latest().select(
            "topic", window_start, F.lit(1).alias("records"), "value_bytes"
        )
        self.windows.merge(increments, load)
