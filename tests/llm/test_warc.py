"""Tests for WARC archives: lossless round trips, bounded chunk sizes and corrupt files."""

import gzip
import hashlib
import io
import random
import tracemalloc
from pathlib import Path

import pytest

from marketflow.llm import warc
from marketflow.llm.warc_format import GzipMemberReader, RecordWriter, read_stream
from tests.builders import sort_rows, rows
from tests.llm.corpus import make_pages_df, with_conflicting_columns


def sha1(data):
    return hashlib.sha1(data).hexdigest()


def make_resource_record(record_id, payload):
    """Build a synthetic resource record with a folded header, as a third-party tool might write it."""
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: {record_id}\r\nX-Note: a\r\n b\r\n"
    return (
        f"{header}content-length: {len(payload)}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_chunks_include_cumulative_payload_digest():
    payload = b"WARC/1.0\r\n\r\nlooks like a record"
    chunks = list(
        read_stream(
            io.BytesIO(
                make_resource_record("<a>", payload) + make_resource_record("<b>", b"")
            ),
            16,
        )
    )
    assert [
        (
            chunk.record_id,
            chunk.chunk_no,
            chunk.is_last,
            chunk.data,
            chunk.payload_digest,
        )
        for chunk in chunks
    ] == [
        ("<a>", 0, False, payload[:16], sha1(payload[:16])),
        ("<a>", 1, True, payload[16:], sha1(payload)),
        ("<b>", 0, True, b"", sha1(b"")),
    ]
    assert chunks[0].headers["x-note"] == "a b"


def test_streams_large_record_with_bounded_memory():
    sink = io.BytesIO()
    chunk_data = bytes(64 * 1024)
    num_chunks = 1024
    tracemalloc.start()
    try:
        writer = RecordWriter(
            sink, {"content-length": str(len(chunk_data) * num_chunks)}, b"", 1
        )
        for _ in range(num_chunks):
            writer.write(chunk_data)
        writer.finish()
        stream = io.BufferedReader(GzipMemberReader(io.BytesIO(sink.getvalue())))
        assert (
            sum(
                chunk.data == chunk_data
                for chunk in read_stream(stream, len(chunk_data))
            )
            == num_chunks
        )
        assert tracemalloc.get_traced_memory()[1] < len(chunk_data) * num_chunks / 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "damage",
    [
        make_resource_record("<b>", b"x" * 50)[:-30],
        b"junk\r\n",
        b"WARC/1.0\r\nA: b\r\n\r\n",
    ],
)
def test_reports_corruption_after_valid_records(damage):
    first, *_, last = read_stream(
        io.BytesIO(make_resource_record("<a>", b"x") + damage), 16
    )
    assert (first.is_last, first.error, last.is_last, bool(last.error)) == (
        True,
        None,
        False,
        True,
    )


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = "<p>text</p>\r\n\r\n" * 20_000
    pages = [
        (1, "u1", large_html),
        (5, "u\r\n5", large_html),
        (5, "u\r\n5", large_html),
        (None, None, large_html),
        (2, "u2", small_html),
    ]
    pages += [
        (3, "u3", small_html),
        (3, "u3", small_html),
        (4, "u4", None),
        (6, "u6", ""),
        (7, "u7", long_html),
    ]
    chunks_df = warc.pages_to_chunks(
        with_conflicting_columns(make_pages_df(spark, pages), "payload", "digest"),
        chunk_bytes=700,
    )
    reloaded_df = warc.read_chunks(
        warc.write_archives(chunks_df, str(tmp_path / "with space"), archive_bytes=600)
    )
    records_df = warc.index_records(reloaded_df)
    types_and_refs = [
        ("revisit", 5),
        ("response", None),
        ("revisit", 5),
        ("revisit", 5),
    ] + [("response", None)] * 6
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    expected = [
        (page_id, len(data), sha1(data), *type_and_ref)
        for (page_id, data), type_and_ref in zip(payloads, types_and_refs)
    ]
    assert rows(
        records_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == sort_rows(expected)
    assert len(set(rows(records_df, "record_id"))) == len(pages)
    page_chunks = rows(
        reloaded_df.filter("headers['page-id'] = '7'"), "chunk_no", "data"
    )
    assert (
        len(page_chunks) == 5
        and b"".join(data for _, data in page_chunks) == long_html.encode()
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\nWARC-Type: "),
        decompressed.count(large_html.encode()),
    ) == (len(pages), 1)


def test_third_party_archives_can_be_filtered_and_rewritten(spark, tmp_path, output):
    payload = random.Random(1).randbytes(5000)
    (tmp_path / "a b.warc").write_bytes(
        make_resource_record("<a>", payload) + make_resource_record("<drop>", b"x")
    )
    truncated_member = gzip.compress(make_resource_record("<c>", payload))[:-99]
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_resource_record("<b>", b"y")) + truncated_member
    )
    chunks_df = warc.read_chunks(
        warc.list_archives(spark, str(tmp_path)), chunk_bytes=300
    )
    assert rows(chunks_df.filter("error IS NOT NULL"), "record_id") == [("<c>",)]
    repartitioned_df = chunks_df.filter("record_id IN ('<a>', '<b>')").repartition(3)
    warc.write_archives(warc.group_chunks(repartitioned_df), output)
    Path(output, "left-by-a-lost-task.warc").write_bytes(
        make_resource_record("<a>", payload)
    )
    records_df = warc.index_records(warc.read_chunks(warc.list_archives(spark, output)))
    assert rows(records_df, "record_id", "payload_digest") == [
        ("<a>", sha1(payload)),
        ("<b>", sha1(b"y")),
    ]


def test_empty_input_writes_no_archives(spark, output):
    archives_df = warc.write_archives(
        warc.pages_to_chunks(make_pages_df(spark, [])), output
    )
    assert (
        rows(archives_df)
        == rows(warc.index_records(warc.read_chunks(archives_df)))
        == []
    )
