"""A small edge-case dataset with a high rate of nulls, ties, duplicates and boundary timestamps.

All data, including the malformed records, is synthetic.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

from pyspark.sql.types import StructType

from marketflow.operators import panels
from marketflow.schemas import ITEM, ORDER
from marketflow.sources.files import STOP_FILE_SCHEMA
from marketflow.sources.topics import LOG_SCHEMA
from tests import builders
from tests.builders import at, framed, write_parquet

PRODUCT_IDS = [
    *map(str, range(1, 13)),
    "01",
    " 2 ",
    "+3",
    "-4",
    "",
    "X-5",
    "1.5",
    "4294967296",
    None,
]
USERS = [
    "guest",
    "guest",
    "guest",
    "Ann",
    "ann",
    " ann",
    "007",
    "7",
    "Яна",
    "a/b=c",
    "",
]
WORDS = ["lamp", "Lamp", "red", "desk", "СТОЛ", "стол", "2.5", "x-ray", "d'art", "!"]
STATES = ["Completed", "Completed", "Cancelled", "Pending", "completed", None]
TIMESTAMP_STRINGS = [
    "2025-04-28 00:00:00",
    "2025-04-27T23:59:59.999999",
    "2025-05-01T02:59:59+03:00",
    "2025-05-01T00:00:00Z",
    "2025-06-01T00:00:00",
    "2025-07-01T00:30:00",
    "2025-07-01 01:00:00",
    "2025-02-30 00:00:00",
    "2025-05-01",
    "",
]
INSTANCES = ["m1", "m2", "m3", "r1", "w1", "stranger"]


class EdgeCaseTableGenerator:
    """Generates reproducible edge-case tables from a random seed."""

    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)
        self.pick = self.chance.choice

    def write(self, folder: Path) -> str:
        tables = {
            "catalog_entries": (
                StructType(list(ITEM.fields)).add("entry_no", "long"),
                self.catalog(),
            ),
            "customer_orders": (
                ORDER,
                self.with_copies([self.order() for _ in range(120)]),
            ),
            "archive_lines": (
                "line_id bigint, file_name string, line_text string",
                self.archive(),
            ),
            "topic_records": (LOG_SCHEMA, self.with_copies(self.log())),
            "stop_list_files": (STOP_FILE_SCHEMA, self.stop_files()),
            "api_requests": (builders.REQUEST_SCHEMA, self.requests()),
            "scrape_targets": (builders.TARGET_SCHEMA, self.targets()),
            "scrape_log": (builders.SCRAPE_SCHEMA, self.with_copies(self.scrapes())),
            "metric_samples": (
                builders.SAMPLE_SCHEMA,
                self.with_copies(self.samples()),
            ),
            "raw_readings": (
                builders.READING_SCHEMA,
                self.with_copies(self.readings()),
            ),
            "metric_rules": (builders.RULE_SCHEMA, self.rules()),
            "raised_alerts": (
                f"alert_id bigint, {builders.ALERT_SCHEMA}",
                self.alerts(),
            ),
            **self.flat_orders(),
        }
        for name, (schema, records) in tables.items():
            write_parquet(folder / f"{name}.parquet", schema, records)
        return str(folder)

    def with_copies(self, records: list) -> list:
        with_duplicates = (
            records
            + self.chance.choices(records, k=len(records) // 5)
            + records[:1] * 20
        )
        return self.chance.sample(with_duplicates, len(with_duplicates))

    def text(self) -> str | None:
        return self.pick(
            [
                None,
                "",
                *(
                    " ".join(self.chance.choices(WORDS, k=size))
                    for size in (1, 1, 2, 3, 6)
                ),
            ]
        )

    def time(self):
        return at(
            self.chance.randrange(-12, 12) * 900 + self.pick([0, 0, 0, 0.001, -86_400])
        )

    def line(self) -> dict:
        return {
            "product_id": self.pick(PRODUCT_IDS),
            "name": self.pick([None, "red lamp"]),
            "sku": self.pick([None, " A", "a", " "]),
            "category": self.pick([None, "", "Light", "light"]),
            "store_id": self.pick([None, "s1"]),
        }

    def item(self) -> dict:
        price = {
            "amount": self.pick([None, 0.0, 5, 5.0, 1.25e7]),
            "currency": self.pick([None, "RUB"]),
        }
        return self.line() | {
            "name": self.text(),
            "description": self.text(),
            "tags": self.pick([None, [], [self.text(), self.text()]]),
            "price": self.pick([None, price, price]),
            "stock": {"available": self.pick([None, -1, 2**40])},
            "updated_at": self.pick([*TIMESTAMP_STRINGS, None]),
        }

    def order(self) -> dict:
        line_items = [
            self.pick([None, *[self.line()] * 12])
            for _ in range(self.pick([0, 1, 1, 2, 3, 4, 9]))
        ]
        return {
            "order_id": str(self.chance.randrange(60)),
            "customer_id": self.pick(USERS),
            "items": self.pick([None, *[line_items] * 9]),
            "state": self.pick(STATES),
            "timestamp": self.pick(TIMESTAMP_STRINGS),
        }

    def sparse(self, value):
        """Recursively drop null fields, as producers do, keeping about 2% as explicit nulls."""
        if isinstance(value, dict):
            retained_keys = [
                key
                for key, child in value.items()
                if child is not None or self.chance.random() < 0.02
            ]
            return {key: self.sparse(value[key]) for key in retained_keys}
        return (
            [self.sparse(child) for child in value]
            if isinstance(value, list)
            else value
        )

    def catalog(self) -> list[dict]:
        entries = self.with_copies(
            [self.item() for _ in range(50)] + [self.line() for _ in range(30)]
        )
        entries.append({"product_id": "1", "name": "contraband"})
        return [entry | {"entry_no": 70 - i} for i, entry in enumerate(entries)]

    def archive(self) -> list[tuple]:
        payloads = self.with_copies(
            [self.sparse(self.order()) for _ in range(40)] + [{}, {"items": [{}]}]
        )
        lines = [self.pick([str, json.dumps])(payload) for payload in payloads] + [
            "",
            " ",
            "{'order_id': ",
            "[]",
        ]
        return [(line_id, "file.json", line) for line_id, line in enumerate(lines)]

    def log(self) -> list[tuple]:
        def make_search() -> dict:
            return builders.make_search_event(
                self.pick(USERS), self.text(), self.pick(["search"] * 5 + ["Search"])
            )

        def make_offer() -> dict:
            return {
                "user_id": self.pick([*USERS, 7, None]),
                "product_id": self.pick([1, 2.0, 2.5, "3", 2**63, None]),
            }

        records = []
        payload_factories = {
            "items": self.item,
            "orders": self.order,
            "client-search": make_search,
            "recommendations": make_offer,
        }
        for topic, make_payload in (payload_factories | {"Items": self.item}).items():
            for offset in self.chance.sample(range(2**32 - 60, 2**32 + 60), 90):
                payload = json.dumps(
                    self.sparse(make_payload()), ensure_ascii=self.pick([True, False])
                ).encode()
                value = (
                    payload
                    if topic == "recommendations"
                    else framed(payload, self.pick([1, 3, 4, 258]))
                )
                value = self.pick(
                    [
                        *[value] * 30,
                        None,
                        b"",
                        value[:-1],
                        value[1:],
                        value + b"\xff",
                        framed(payload, 5),
                    ]
                )
                records.append(
                    (
                        topic,
                        self.pick([0, 1]),
                        offset,
                        self.time(),
                        self.pick([None, b"k", b"\xff"]),
                        value,
                    )
                )
        return records

    def stop_files(self) -> list[tuple]:
        stop_lists = [["1", 2, None], [" 2 ", ""], ["1"], "5", [], ["unknown", "7"]]
        contents = [
            *(json.dumps({"product_id": ids}) for ids in stop_lists),
            None,
            '{"product_id": ["6"',
            "[]",
        ]
        return [(i, self.time(), content) for i, content in enumerate(contents)]

    def requests(self) -> list[tuple]:
        queries = [self.text() for _ in range(90)] + ["Contraband!", "nothing"] * 4
        commands = ["search", "search", "recommend", "Search"]
        return [
            (n, self.pick(commands), self.pick([*USERS, None]), query, self.time())
            for n, query in enumerate(queries)
        ]

    def targets(self) -> list[tuple]:
        return [
            *(
                (instance, "kafka-main", "s", "main", "broker")
                for instance in ("m1", "m2", "m3", "unscraped")
            ),
            ("r1", "kafka-mirror", "s", "mirror", "broker"),
            ("w1", "connect", "s", "connect", "connect"),
        ]

    def seconds(self, count: int) -> list[float]:
        """Return ascending times in seconds that often fall exactly on a step, range or hold-duration boundary."""
        times = [self.pick([-600.0, -307.5])]
        for _ in range(count):
            times.append(
                times[-1] + self.pick([0.5, 7.5, 15, 15, 15, 15, 30, 45, 60, 300])
            )
        return times

    def scrapes(self) -> list[tuple]:
        outcomes = [(200, 0.1), (200, None), (None, None), (503, 9.0)]
        return [
            (instance, at(second), *self.pick(outcomes))
            for instance in INSTANCES
            for second in self.seconds(50)
        ]

    def samples(self) -> list[tuple]:
        label_variants = [
            ["{}", '{"topic": ""}', '{"topic": null, "": "x"}'],
            ['{"topic": "orders", "version": "9"}', '{"version":"9","topic":"orders"}'],
            ['{"topic": "orders"}'],
            ['{"area": "heap", "gc": "old"}'],
        ]
        values = [0.0, 0.0, 2.0, 80.0, 95.5, 400.0, -3.0, None, math.nan, math.inf]
        return [
            (
                instance,
                "kafka-main" if instance[0] == "m" else "other",
                metric,
                self.pick(labels),
                at(second),
                value,
            )
            for metric in panels.PANEL_BY_METRIC
            for instance in INSTANCES
            for labels in self.chance.sample(label_variants, 2)
            for second in self.seconds(
                self.pick([0, 10, 60] if instance[0] == "m" else [5])
            )
            for value in [self.pick(values)]
        ]

    def readings(self) -> list[tuple]:
        names = [
            "a<type=Net, topic=x$1\\y><>Count",
            "a<type=Net, topic=><>Count",
            "a<type=Task><>status",
            "other",
        ]
        values = ["1", " -2.5 ", "1E3", "NaN", "", "running", None]
        return [
            (self.pick(INSTANCES), at(second), self.pick(names), self.pick(values))
            for second in range(100)
        ]

    def rules(self) -> list[tuple]:
        return [
            (2, "broker", r"type=(\w+)", "Any--$1", "GAUGE", [], None, 0.001),
            (
                1,
                "broker",
                r"type=(\w+), (\w+)=([^>]*)><>Count: ",
                "$1_total",
                "COUNTER",
                [("$2", "$3")],
                None,
                1.0,
            ),
            (
                3,
                "connect",
                r"status: ([a-z]+)",
                "status",
                "GAUGE",
                [("status", "$1"), ("a", "b")],
                1.0,
                2.0,
            ),
        ]

    def alerts(self) -> list[tuple]:
        labels = [
            [],
            [("job", "a$1\\"), ("instance", None)],
            [("instance", "{{ $labels.job }}"), ("job", "")],
        ]
        templates = [None, "", "{{ $labels.job }}/{{$labels.instance}} {{ other }}"]
        alerts = []
        for alert_id in range(80):
            start = 15 * self.chance.randrange(400)
            duration = self.pick([-15, 0, 0.5, 15, 15, 60, 375, 735])
            end = at(start + duration) if alert_id % 40 else None
            alerts.append(
                (
                    alert_id,
                    self.pick("AAAa_"),
                    self.pick(labels),
                    at(start),
                    end,
                    self.pick(templates),
                )
            )
        return alerts

    def flat_orders(self) -> dict[str, tuple[str, list[tuple]]]:
        times = [at(0.5), at(9), None]
        headers = [
            (n, self.pick([1, 2, None]), self.pick("FPOX"), self.pick(times))
            for n in range(20)
        ]
        line_items = [
            (
                self.chance.randrange(15),
                self.pick([9, 10, 11, None]),
                self.pick([1, 2, None]),
            )
            for _ in range(50)
        ]
        return {
            "orders": (
                "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_orderdate timestamp",
                headers,
            ),
            "lineitem": (
                "l_orderkey bigint, l_partkey bigint, l_linenumber int",
                line_items,
            ),
            "part": (
                "p_partkey bigint, p_name string, p_brand string, p_type string",
                [(9, "nine", "b", "t"), (10,)],
            ),
        }
