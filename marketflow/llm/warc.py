"""Read and write WARC archives as a DataFrame of chunks, keyed by record id and chunk number.

A crawled payload can be too large for a single row. Tasks therefore stream the archives and emit
each payload in bounded chunks with a running digest, and the writer streams those rows back into
archives. Neither buffers a whole record in memory. Archives are opened through Arrow file systems,
so their location must be accessible from every executor.
"""

from __future__ import annotations

import io
import json
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketflow.functions.expressions import let_bind
from marketflow.llm.documents import to_utf8_bytes, expand_copies
from marketflow.llm.warc_format import GzipMemberReader, RecordWriter, read_stream
from marketflow.operators.joins import join_lookup
from marketflow.sources.folders import Folder
from marketflow.workspace import store

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 * 1024 * 1024
MIN_REVISIT_BYTES = 1000

CHUNK_SCHEMA = (
    "path string, record_id string, chunk_no int, is_last boolean, headers map<string,string>, http_head binary, "
    "data binary, payload_bytes long, payload_digest string, error string"
)

_WRITE_COLUMNS = ["record_id", "chunk_no", "is_last", "headers", "http_head", "data"]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BATCH_ROWS = 2048
_MANIFEST = "manifest"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row to a chunked WARC record for ``write_archives``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id becomes
    a response record and the others become revisit records that refer to it. Smaller pages are always responses.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts lowest.
    Duplicate rows each get a record with a unique id, and only one of them can be the target of
    revisits. Other columns are ignored, and empty input produces no records.
    """
    payload = to_utf8_bytes("html")
    is_large = F.col("size") >= revisit_bytes
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    captures = hashed_pages.withColumns(
        {"capture": _capture_key(), "size": F.length("payload").cast("long")}
    )

    # Drop large payloads before counting rows and choosing responses, since each is needed by only one record.
    pruned = captures.withColumn("payload", F.when(~is_large, F.col("payload")))
    capture_counts = store(
        pruned.groupBy(*pruned.columns).agg(F.count("*").alias("copies")), "captures"
    )
    candidate = F.struct("page_id", "capture", "url", "copies")
    latest = (
        capture_counts.where(is_large)
        .groupBy("digest")
        .agg(F.max(candidate).alias("response"))
    )
    is_response = F.col("capture").eqNullSafe(F.col("response.capture")) & (
        F.col("copy_no") == 1
    )
    other_captures = expand_copies(
        join_lookup(capture_counts, latest, "digest", "left")
    ).where(~is_response)

    responses = _deduplicate_captures(
        captures.where(is_large), latest.select("response.capture", "response.copies")
    )
    records = other_captures.unionByName(
        responses.withColumn("copy_no", F.lit(1)), allowMissingColumns=True
    )
    return _split_into_chunks(
        _to_warc_records(records, captured_at or datetime.now(UTC)), chunk_bytes
    )


def _capture_key() -> Column:
    """Build a key shared only by duplicate rows. Non-nullable, or a join's null filter would hash payloads twice."""
    return F.md5(F.coalesce(F.to_json(F.struct("page_id", "url", "digest")), F.lit("")))


def _deduplicate_captures(captures: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row per selected ``capture``. Only those with multiple ``copies`` are shuffled a second time.

    Nothing downstream depends on the join's partitioning, so adaptive execution can split a skewed key.
    Both branches read the same columns, so they reuse a single shuffle of the payloads.
    """
    matched = join_lookup(captures, selected_keys.hint("shuffle_hash"), "capture")
    deduped = matched.where(F.col("copies") > 1).drop("capture", "copies").distinct()
    return (
        matched.where(F.col("copies") == 1)
        .drop("copies")
        .unionByName(deduped.withColumn("capture", _capture_key()))
    )


def _record_id(capture: Column, copy_no: Column) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across write attempts."""
    hex_digest = F.md5(F.concat(capture, copy_no.cast("string")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _to_warc_records(captures: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.col("response").isNotNull()
    records = captures.withColumns(
        {
            "record_id": _record_id(F.col("capture"), F.col("copy_no")),
            "http_head": F.format_string(_HTTP_HEAD, "size").cast("binary"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )
    fields = {
        "warc-type": F.when(is_revisit, "revisit").otherwise("response"),
        "warc-record-id": F.col("record_id"),
        "warc-date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "warc-target-uri": F.coalesce("url", F.lit("about:blank")),
        "warc-payload-digest": F.concat(F.lit("sha1:"), "digest"),
        "warc-profile": F.when(is_revisit, _REVISIT_PROFILE),
        "warc-refers-to": _record_id(F.col("response.capture"), F.lit(1)),
        "warc-refers-to-target-uri": F.col("response.url"),
        "page-id": F.col("page_id"),
        "content-type": F.lit("application/http; msgtype=response"),
        "content-length": F.length("http_head").cast("long") + F.length("payload"),
    }
    field_map = F.create_map(
        *(
            part
            for name, value in fields.items()
            for part in (F.lit(name), value.cast("string"))
        )
    )
    headers = F.map_filter(field_map, lambda _, value: value.isNotNull())
    return records.select("record_id", headers.alias("headers"), "http_head", "payload")


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")

    def split_payload(payload: Column) -> Column:
        chunk_numbers = F.sequence(F.lit(0), last_chunk_no)
        return F.transform(
            chunk_numbers,
            lambda i: F.substring(payload, i * chunk_bytes + 1, chunk_bytes),
        )

    chunks = records.withColumn("last_no", last_chunk_no).select(
        "*",
        F.posexplode(let_bind(F.col("payload"), split_payload)).alias(
            "chunk_no", "data"
        ),
    )
    http_head = F.when(F.col("chunk_no") == 0, F.col("http_head")).otherwise(F.lit(b""))
    return chunks.withColumns(
        {"is_last": F.col("chunk_no") == F.col("last_no"), "http_head": http_head}
    ).select(_WRITE_COLUMNS)


def group_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort so that each record's chunks are contiguous and in order again after a shuffle."""
    return chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame,
    folder: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write chunks as ``.warc.gz`` files of about ``archive_bytes``; return their ``path`` and ``length``.

    A record's chunks must be contiguous and in order, as they are after ``pages_to_chunks``, ``read_chunks``
    and ``group_chunks``. Each task attempt uses unique file names, and Spark commits the list of files from
    successful attempts to ``manifest`` in the folder. A lost executor can therefore leave orphaned files,
    but the files in the manifest never contain a record twice as a result.
    """
    spark = chunks.sparkSession
    target = Folder(spark, folder)
    target.create()
    write_fn = partial(
        _write_files,
        folder=target.uri(),
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    serialized = chunks.select(*_WRITE_COLUMNS).withColumn(
        "headers", F.to_json("headers")
    )
    serialized.mapInArrow(write_fn, "path string, length long").write.parquet(
        f"{target.path}/{_MANIFEST}"
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archive's ``path`` and ``length`` from the folder's manifest, falling back to a recursive listing."""
    if Folder(spark, folder).exists(_MANIFEST):
        return spark.read.parquet(f"{folder}/{_MANIFEST}")
    files = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    return files.select(F.col("_metadata.file_path").alias("path"), "length")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the listed archives, compressed or not, into rows of ``CHUNK_SCHEMA``.

    Each row holds at most ``chunk_bytes`` of payload, regardless of record size. An empty payload produces one
    empty chunk. A corrupt archive yields its records up to the corruption, then one row with an ``error``.
    Duplicate paths are read once, and empty input produces no rows.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk holds at least one byte.")
    num_files, total_bytes = archives.agg(F.count("path"), F.sum("length")).first()
    target_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / ARCHIVE_BYTES),
    )
    paths = (
        archives.select("path")
        .dropna()
        .distinct()
        .repartition(max(min(num_files, target_partitions), 1))
    )
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    return paths.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes, schema=to_arrow_schema(schema)),
        schema,
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per complete record, with the size and digest computed from its payload.

    A revisit takes its size and digest from the referenced response, whose page id goes in ``refers_to``.
    If that response is missing from the input, all three are null.
    """
    headers = F.col("headers")
    records = store(
        chunks.where("is_last").select(
            "record_id",
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["warc-refers-to"].alias("response_id"),
            (F.col("chunk_no") + 1).alias("n_chunks"),
            "payload_bytes",
            "payload_digest",
        ),
        "warc-records",
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit)
    responses = originals.select(
        F.col("record_id").alias("response_id"),
        F.col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    revisits = records.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = join_lookup(
        revisits, responses.dropDuplicates(["response_id"]), "response_id", "left"
    )
    return originals.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's ``s3a`` and ``s3n`` schemes to ``s3``."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(zero_copy_only=False) for column in batch))
    )
    for first_chunk in rows:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{root}/{file_name}.open", compression=None, buffer_size=_BUFFER_BYTES
        ) as sink:
            while first_chunk:
                _write_record(sink, first_chunk, rows, level)
                first_chunk = next(rows, None) if sink.tell() < archive_bytes else None
            length = sink.tell()
        fs.move(f"{root}/{file_name}.open", f"{root}/{file_name}")
        yield pa.record_batch({"path": [f"{folder}/{file_name}"], "length": [length]})


def _write_record(
    sink: pa.NativeFile,
    first_chunk: tuple,
    remaining_chunks: Iterator[tuple],
    level: int,
) -> None:
    expected_id, _, _, headers, http_head, _ = first_chunk
    writer = RecordWriter(sink, json.loads(headers), http_head, level)
    for expected_no, (record_id, chunk_no, is_last, _, _, data) in enumerate(
        chain([first_chunk], remaining_chunks)
    ):
        if (record_id, chunk_no) != (expected_id, expected_no):
            raise ValueError(
                f"Chunk {expected_no} of record {expected_id} is missing or out of order."
            )
        writer.write(data)
        if is_last:
            break
    writer.finish()


def _read_files(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        fs, fs_path = _resolve_file_system(path)
        with fs.open_input_stream(fs_path, compression=None) as source:
            stream = io.BufferedReader(source, _BUFFER_BYTES)
            if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
                stream = io.BufferedReader(GzipMemberReader(stream), CHUNK_BYTES)
            for chunk in read_stream(stream, chunk_bytes):
                rows.append((path, *chunk))
                buffered_bytes += len(chunk.data) + len(chunk.http_head)
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema)
