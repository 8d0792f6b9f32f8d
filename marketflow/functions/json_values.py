"""Strict JSON parsing and type inspection using Spark's variant type.

``from_json`` coerces the number 5 to the string "5" and cannot distinguish null from a missing field.
A variant preserves the original JSON types, which validation and schema drift reports need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from marketflow.functions.expressions import let_bind, string_map

OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"


def parse_strict_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one strictly valid JSON object."""
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an
    # array with its own hash as a sentinel, which is the second element only if nothing trails.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        return F.when(
            F.try_variant_get(parsed, "$[1]", "long") == sentinel,
            F.try_variant_get(parsed, "$[0]", "variant"),
        )

    return F.when(text.rlike(OBJECT_START_PATTERN), let_bind(wrapped, unwrap))


def normalize_json_shape(text: Column) -> Column:
    """Replace string values with "" and numbers with 0 in valid JSON, so that identical structures compare equal."""
    string_body = r'(?:[^"\\]++|\\.)*+'
    token_pattern = rf'("{string_body}"(?=\s*+:))|("){string_body}(")|-?\d[-+.\deE]*+'
    # Valid JSON contains no NUL, so it can mark the end of each match. A NUL not preceded by a quote marks a number.
    marked = F.regexp_replace(text, token_pattern, "$1$2$3\0")
    return F.replace(
        F.replace(marked, F.lit('"\0'), F.lit('"')), F.lit("\0"), F.lit("0")
    )


def get_field(value: Column, name: str) -> Column:
    """Return a field as a variant, or null if it is missing or the value is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def members(value: Column) -> Column:
    """Return an object's fields as ``array<struct<key, value>>``, or an empty array for non-objects."""
    return F.coalesce(F.map_entries(value.try_cast("map<string,variant>")), F.array())


def elements(value: Column) -> Column:
    """Return an array's elements as variants, or an empty array for non-arrays."""
    return F.coalesce(value.try_cast("array<variant>"), F.array())


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    types_by_prefix = {
        "STRI": "string",
        "BOOL": "boolean",
        "VOID": "null",
        "OBJE": "object",
        "ARRA": "array",
    }
    types_by_prefix |= {"BIGI": "number", "DECI": "number", "DOUB": "number"}
    return string_map(types_by_prefix)[F.substring(F.schema_of_variant(value), 1, 4)]


def is_integer(value: Column) -> Column:
    """Check whether the value is a JSON number with no fractional part, such as 2 or 2.0."""
    spark_type = F.schema_of_variant(value)
    is_integral_double = (spark_type == "DOUBLE") & (value.try_cast("double") % 1 == 0)
    return spark_type.rlike(r"\A(BIGINT|DECIMAL\(\d+,0\))") | is_integral_double


def get_string_field(value: Column, name: str) -> Column:
    """Return a field if it is a JSON string, otherwise null. Other types are not coerced."""
    field = get_field(value, name)
    return F.when(json_type(field) == "string", field.try_cast("string"))


def get_integer_field(value: Column, name: str) -> Column:
    """Return a field if it is a JSON integer that fits in 64 bits, otherwise null. Other types are not coerced."""
    field = get_field(value, name)
    return F.when(is_integer(field), field.try_cast("long"))


def parse_typed_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object known to match ``schema``. Integer fields accept values such as 12.0."""
    lenient_schema = _with_decimal_integers(schema)
    parsed = F.from_json(text, lenient_schema)
    return parsed if lenient_schema == schema else parsed.try_cast(schema)


def _with_decimal_integers(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_decimal_integers(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_decimal_integers(data_type.elementType))
    return DecimalType(38, 0) if isinstance(data_type, IntegralType) else data_type
