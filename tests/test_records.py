"""Tests for decoding, validating, encoding and auditing records. All malformed values are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from marketflow.jobs.upkeep import decode_log
from marketflow.operators import log_audit, records
from marketflow.schemas import ITEM, ITEMS, ORDER, ORDERS, SEARCH, SEARCHES
from marketflow.sources.tables import read_table
from tests.builders import framed, sort_rows, make_log_df, order, record, rows, table


def get_statuses(spark, values, schema=ITEMS):
    log_df = make_log_df(
        spark,
        [record(schema.topic, offset, value) for offset, value in enumerate(values)],
    )
    return [
        status
        for _, status in rows(
            records.validate_records(log_df, schema), "offset_no", "status"
        )
    ]


def test_each_validation_error_has_a_distinct_status(spark):
    cases = {
        None: "tombstone",
        b"": "too_short",
        framed(""): "too_short",
        b"\x01\x00\x00\x00\x01{}": "bad_magic",
        framed("{}", 2**32 - 1): "unknown_schema",
        framed(b'{"name": "\xd0\xff"}'): "bad_utf8",
        framed('{"product_id": 4}'): "schema_violation",
        framed("{}", 4): "valid",
        framed(' {"sku": "s", "extra": [null], "name": "n"}\n'): "valid",
    }
    assert get_statuses(spark, cases) == list(cases.values())


def test_body_must_be_a_single_strict_json_object(spark):
    bodies = [
        '{"name": "a"',
        '{"name": "a"} x',
        '{"name": "a"}{}',
        '{"name": "a"},{}',
        '{"name": "a"}]',
        '{"name": "a"},1]',
        '{"name": "a",}',
        '{"name": "a" "sku": "b"}',
        '{"name": "a", "name": "a"}',
        '{"extra": {"a": 1, "a": 2}}',
        '{"tags": ["a",]}',
        '{"name": "\\x41"}',
        '{"name": "a\tb"}',
        '{"price": {"amount": NaN}}',
        '{"stock": {"available": 01}}',
        "{'name': 'a'}",
        "[{}]",
        "null",
        " ",
    ]
    assert get_statuses(spark, map(framed, bodies)) == ["bad_json"] * len(bodies)


def test_violations_report_field_path_and_stop_at_type_mismatch(spark):
    item_body = {
        "price": [{"amount": "x"}],
        "stock": {"available": 2.0, "reserved": 2.5},
        "tags": ["a", None],
        "Name": 1,
    }
    order_body = {"order_id": None, "items": [{"name": 1}, "x"], "timestamp": "never"}
    log_df = make_log_df(
        spark, [record("items", 0, item_body), record("orders", 0, order_body)] * 2
    )
    violations_df = records.find_schema_violations(log_df, ITEMS, ORDERS)
    assert rows(violations_df, "path", "expected", "found") == [
        ("customer_id", "string", "missing"),
        ("items[0].name", "string", "number"),
        ("items[1]", "object", "string"),
        ("order_id", "string", "null"),
        ("price", "object", "array"),
        ("stock.reserved", "integer", "number"),
        ("tags[1]", "string", "null"),
    ]


ANY_JSON = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-5, 2**70)
    | st.sampled_from([2.0, 2.5, 1e30])
    | st.text(max_size=5),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.sampled_from(["name", "x"]), children, max_size=2),
    max_leaves=3,
)


def mostly_valid_values(data_type):
    if isinstance(data_type, StructType):
        fields = {
            field.name: mostly_valid_values(field.dataType) for field in data_type
        }
        overrides = st.dictionaries(
            st.sampled_from([*fields, "extra"]), ANY_JSON, max_size=1
        )
        return st.builds(
            lambda base, override: base | override,
            st.fixed_dictionaries({}, optional=fields),
            overrides,
        )
    if isinstance(data_type, ArrayType):
        return st.lists(
            mostly_valid_values(data_type.elementType) | ANY_JSON, max_size=2
        )
    return {
        "string": st.text(max_size=5),
        "double": st.floats(-9, 9),
        "long": st.integers(),
    }[data_type.typeName()]


def find_invalid_paths(value, data_type, path):
    if isinstance(data_type, StructType) and isinstance(value, dict):
        present_fields = [field for field in data_type if field.name in value]
        return [
            invalid_path
            for field in present_fields
            for invalid_path in find_invalid_paths(
                value[field.name], field.dataType, f"{path}.{field.name}"
            )
        ]
    if isinstance(data_type, ArrayType) and isinstance(value, list):
        return [
            invalid_path
            for i, element in enumerate(value)
            for invalid_path in find_invalid_paths(
                element, data_type.elementType, f"{path}[{i}]"
            )
        ]
    is_number = type(value) in (int, float)
    matches_type = {
        "string": isinstance(value, str),
        "double": is_number,
        "long": is_number and value % 1 == 0,
    }
    return [] if matches_type.get(data_type.typeName()) else [path[1:]]


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(mostly_valid_values(ITEM), min_size=4, max_size=8),
    st.lists(mostly_valid_values(ORDER), min_size=2, max_size=4),
)
def test_validation_matches_python_reference(spark, items, orders):
    messages = [(ITEMS, body) for body in items] + [(ORDERS, body) for body in orders]
    log_df = make_log_df(
        spark,
        [
            record(schema.topic, offset, body)
            for offset, (schema, body) in enumerate(messages)
        ],
    )
    expected = [
        (
            offset,
            sorted(
                find_invalid_paths(body, schema.body, "")
                + [name for name in schema.required if name not in body]
            ),
        )
        for offset, (schema, body) in enumerate(messages)
    ]
    assert (
        rows(
            records.validate_records(log_df, ITEMS, ORDERS),
            "offset_no",
            F.sort_array("violations.path"),
        )
        == expected
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.text()] * 4), min_size=1, max_size=10))
def test_encode_decode_round_trip(spark, events):
    encoded_df = records.encode_records(table(spark, SEARCH, events), SEARCHES)
    log_records = [
        record(SEARCHES.topic, offset, value)
        for offset, (value,) in enumerate(rows(encoded_df, "record_value"))
    ]
    assert rows(
        records.get_valid_records(make_log_df(spark, log_records * 2), SEARCHES),
        *SEARCH.names,
    ) == sort_rows(events)


def test_large_records_are_fully_validated(spark):
    lines = [{"product_id": "1", "description": 'a"b\n' * 50}] * 5_000
    bodies = [
        order(1, "c", lines),
        order(2, "c", [*lines, {"name": 7}]),
        order(3, "c", [{"name": "\n" * 200_000}]),
    ]
    assert get_statuses(spark, bodies, ORDERS) == ["valid", "schema_violation", "valid"]


def test_integer_fields_accept_any_numeric_notation(spark):
    literals = ["12.0", "1.2e1", "9007199254740993", "1e30", "1e60"]
    bodies = [
        framed(f'{{"stock": {{"available": {literal}, "reserved": 1}}, "sku": "s"}}')
        for literal in literals
    ]
    valid_df = records.get_valid_records(
        make_log_df(spark, [record("items", i, body) for i, body in enumerate(bodies)]),
        ITEMS,
    )
    assert rows(valid_df, "offset_no", "stock.available", "stock.reserved", "sku") == [
        (offset, available, 1, "s")
        for offset, available in enumerate([12, 12, 9007199254740993, None, None])
    ]


def test_offers_are_parsed_without_type_coercion(spark):
    values = [
        b'{"user_id": "a", "product_id": 7, "new": {}}',
        b'{"user_id": 5, "product_id": "7"}',
        b'{"product_id": 7.0}',
        b'{"product_id": 7.5}',
        b'{"product_id": 9223372036854775808}',
        b"[{}]",
        framed("{}"),
        None,
    ]
    offers_df = records.parse_offer_documents(
        make_log_df(
            spark,
            [
                record("recommendations", *offset_and_value)
                for offset_and_value in enumerate(values)
            ],
        )
    )
    assert rows(offers_df, "offset_no", "user_id", "product_id") == [
        (0, "a", 7),
        (1, None, None),
        (2, None, 7),
        (3, None, None),
        (4, None, None),
    ]
    assert rows(offers_df, "doc_id", "field_names")[0] == (
        "recommendations+0+0",
        ["new", "product_id", "user_id"],
    )


def test_decode_log_quarantines_raw_bytes_of_invalid_records(spark, output):
    log_records = [
        record("items", 0, {"name": "n"}),
        record("items", 1, b"junk"),
        record("items", 2, None),
    ]
    log_records.append(record("items", 3, {"name": ["стол"]}))
    decode_log(
        make_log_df(spark, [*log_records, *log_records, record("Items", 0, b"other")]),
        output,
    )
    assert rows(read_table(spark, f"{output}/items"), "offset_no", "name") == [(0, "n")]
    assert rows(
        read_table(spark, f"{output}/quarantine"), "record_value", "reason"
    ) == [
        (framed({"name": ["стол"]}), "schema_violation"),
        (b"junk", "too_short"),
    ]
    assert read_table(spark, f"{output}/orders").isEmpty()


def test_fields_are_profiled_at_any_depth_once_per_record(spark):
    nested_json = json.dumps(
        {"a": [[{"b": {"c": {"d": {"e": [1, 2, None]}}}}]], "x": {"y": 1}, "x.y": 2}
    ).encode()
    log_records = [
        record("offers", 0, nested_json, 5),
        record("offers", 0, nested_json, 5),
        record("offers", 1, b'{"x": {}}', 9),
    ]
    fields_df = log_audit.profile_json_fields(
        log_audit.extract_json_documents(
            make_log_df(spark, log_records), framed=[], bare=["offers"]
        )
    )
    assert rows(fields_df, "path", "json_type", "records", "last_seen") == [
        ("a", "array", 1, 5),
        ("a[]", "array", 1, 5),
        ("a[][]", "object", 1, 5),
        ("a[][].b", "object", 1, 5),
        ("a[][].b.c", "object", 1, 5),
        ("a[][].b.c.d", "object", 1, 5),
        ("a[][].b.c.d.e", "array", 1, 5),
        ("a[][].b.c.d.e[]", "null", 1, 5),
        ("a[][].b.c.d.e[]", "number", 1, 5),
        ("x", "object", 2, 9),
        ("x.y", "number", 1, 5),
    ]


def test_offset_audit(spark, any_group_size):
    messages = [
        (3, b"ab", 10),
        (3, b"ab", 10),
        (4, None, 10),
        (7, b"", 30),
        (8, b"c", 20),
        (2**33, b"d", 25),
    ]
    audit_df = log_audit.audit_offsets(
        make_log_df(spark, [record("t", *message) for message in messages])
    )
    assert rows(audit_df) == [("t", 0, 5, 1, 3, 2**33, 2**33 - 7, 2, 2, 1, 4)]
