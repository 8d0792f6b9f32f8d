"""Wire format for framed records: a zero magic byte, a 4-byte big-endian schema id and a UTF-8 body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def encode_frame(body: Column, schema_id: int) -> Column:
    """Encode a JSON string as UTF-8 and prepend the header for ``schema_id``."""
    return F.concat(F.lit(MAGIC_BYTE + schema_id.to_bytes(4, "big")), utf8_bytes(body))


def has_magic_byte(value: Column) -> Column:
    """Check whether the value starts with the magic byte."""
    return F.substring(value, 1, 1) == F.lit(MAGIC_BYTE)


def frame_schema_id(value: Column) -> Column:
    """Extract the schema id from the header as an unsigned integer."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")


def frame_header(value: Column) -> Column:
    """Extract the header bytes."""
    return F.substring(value, 1, HEADER_BYTES)


def frame_header_hex(value: Column) -> Column:
    """Format the header as a hex string for display."""
    return F.hex(frame_header(value))


def frame_body(value: Column) -> Column:
    """Decode the body after the header, returning null if it is not valid UTF-8."""
    return utf8_text(F.substr(value, F.lit(HEADER_BYTES + 1)))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes for a record key or value."""
    return text.cast("string").cast("binary")


def utf8_text(data: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))
