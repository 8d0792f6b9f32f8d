"""Tests for the timestamp, text, label and message framing column expressions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketflow.functions import framing, labels, text, times
from marketflow.session import temporary_settings
from tests.builders import at, rows, table


def evaluate(spark, column_fn, cases: dict, input_type: str = "string") -> dict:
    """Apply a column function to the keys of ``cases`` and return an input-to-result mapping."""
    input_df = table(spark, f"number int, value {input_type}", enumerate(cases))
    return dict(
        zip(
            cases,
            (
                result
                for _, result in rows(input_df, "number", column_fn(F.col("value")))
            ),
        )
    )


@pytest.fixture(params=["UTC", "America/Los_Angeles"])
def any_session_zone(request, spark):
    with temporary_settings(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def test_parse_time_is_strict_and_defaults_to_utc(spark, any_session_zone):
    cases = {
        "2025-07-01T00:00:01": 1,
        "2025-07-01 00:00:01.25": 1.25,
        "2025-07-01T00:00:01.1234567Z": 1.123456,
        "2025-07-01T03:00:00+03:00": 0,
        "2025-06-30T23:30:00-00:30": 0,
        "2025-02-30 00:00:00": None,
        "2025-07-01": None,
        "2025": None,
        " 2025-07-01 00:00:00": None,
        "2025-07-01 00:00:00\n": None,
        "вчера": None,
        None: None,
    }
    assert evaluate(spark, times.parse_time, cases) == cases


def test_timestamps_are_formatted_and_truncated_in_utc(spark, any_session_zone):
    timestamps_df = table(spark, "ts timestamp", [(at(-0.5),), (None,)])
    ts = F.col("ts")
    formatted_cols = times.format_time(ts), times.format_time(
        ts, times.DATETIME_SECONDS_FORMAT
    )
    assert rows(
        timestamps_df,
        *formatted_cols,
        times.utc_date(ts),
        times.utc_week(ts),
        times.utc_month(ts),
    ) == [
        (None,) * 5,
        (
            "2025-06-30T23:59:59.500000",
            "2025-06-30 23:59:59",
            date(2025, 6, 30),
            date(2025, 6, 30),
            date(2025, 6, 1),
        ),
    ]


def test_time_steps_include_start_and_exclude_stop(spark):
    def count_steps_until_45s(start):
        return F.array_size(
            times.time_steps_micros(start, F.lit(at(45)), timedelta(seconds=15))
        )

    cases = {at(0): 3, at(0.001): 2, at(30): 1, at(31): None, at(60): None}
    assert evaluate(spark, count_steps_until_45s, cases, "timestamp") == cases


def test_tokens(spark):
    cases = {
        "Синий СТОЛ 2.5-kg": ["синий", "стол", "2.5", "kg"],
        "d'art v1.2.3. a.b": ["d", "art", "v1.2.3", "a", "b"],
        "ée": ["e", "e"],
        "?!": [],
        None: [],
        "1" + ".1" * 20_000: ["1" + ".1" * 20_000],
    }
    assert evaluate(spark, text.tokens, cases) == cases


def test_parse_int(spark):
    cases = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1.5": None,
        "1e2": None,
        "": None,
        "X-1": None,
    }
    assert evaluate(spark, text.parse_int, cases) == cases


def test_parse_decimal(spark):
    cases = {
        " 1.5E3 ": 1500.0,
        "-.5": -0.5,
        "3.": 3.0,
        "NaN": None,
        "Infinity": None,
        "1e999": None,
        "1d": None,
    }
    assert evaluate(spark, text.parse_decimal, cases) == cases


def test_label_sets_ignore_order_and_empty_labels(spark):
    cases = {
        '{"b": "2", "a": "1"}': "a=1,b=2",
        '{"a1": "x", "a": "y"}': "a=y,a1=x",
        '{"a": "", "b": null, "": "x"}': "",
        '{"a":"б: в"}': "a=б: в",
        r'{"a": "\"б"}': 'a="б',
        '{"a": ""}': "",
        "{}": "",
    }
    assert (
        evaluate(
            spark,
            lambda value: labels.format_labels(labels.labels_from_json(value)),
            cases,
        )
        == cases
    )


def test_label_template_substitution_is_literal_and_non_recursive(spark):
    label_set = labels.labels_from_columns(a=F.lit(r"$1\x"), b=F.lit("{{ $labels.a }}"))
    cases = {
        "{{ $labels.a }}|{{$labels.b}}|{{ $labels.A }}.": r"$1\x|{{ $labels.a }}|.",
        "{{ $value }} {{ $labels.a-b }}": "{{ $value }} {{ $labels.a-b }}",
        None: "",
    }
    assert (
        evaluate(
            spark,
            lambda template: labels.render_label_template(template, label_set),
            cases,
        )
        == cases
    )


def test_frame_header_encodes_big_endian_schema_id(spark):
    frame = framing.encode_frame(F.lit('{"name":"стол"}'), 258)
    decoded_cols = (
        framing.frame_header_hex(frame),
        framing.frame_schema_id(frame),
        framing.frame_body(frame),
    )
    assert rows(spark.range(1), *decoded_cols) == [
        ("0000000102", 258, '{"name":"стол"}')
    ]
