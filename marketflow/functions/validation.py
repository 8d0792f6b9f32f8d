"""Validate JSON strings against a record schema using a single column expression per schema."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from marketflow.functions.expressions import let_bind, string_map
from marketflow.functions.json_values import (
    elements,
    is_integer,
    json_type,
    get_field,
    members,
    parse_strict_object,
)

# Expected JSON type for each Spark type in a record schema.
_DECLARED_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "double": "number",
    "integer": "integer",
    "long": "integer",
    "struct": "object",
    "array": "array",
}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_SCALAR_PATTERNS = {
    "string": r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"',
    "boolean": r"(?:true|false)",
    "number": r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,18})?",
    "integer": r"-?(?:0|[1-9]\d{0,17})",
}


def violations(
    text: Column, schema: StructType, required: Sequence[str] = ()
) -> Column:
    """Return the schema violations in a JSON string as ``array<struct<path, expected, found>>``.

    The result is null unless the text is exactly one strictly valid JSON object. Undeclared fields
    are allowed, JSON null matches no type, and children of a mistyped value are not checked. An
    absent required field is reported with ``found`` set to ``missing``.

    Nearly all records contain only the declared fields in schema order. A regex fast path validates
    these at a twentieth of the cost, and only the remaining records are fully parsed.
    """
    matches_fast_path = text.rlike(rf"\A{_build_fast_path_pattern(schema, required)}\z")
    slow_path = let_bind(
        parse_strict_object(text),
        lambda value: F.when(
            value.isNotNull(), _find_schema_violations(value, schema, required)
        ),
    )
    return F.when(matches_fast_path, F.array()).otherwise(slow_path)


def _declared_type(data_type: DataType) -> str:
    return _DECLARED_TYPES[data_type.typeName()]


def _declared_types(schema: StructType) -> Column:
    return string_map({field.name: _declared_type(field.dataType) for field in schema})


def _build_fast_path_pattern(data_type: DataType, required: Sequence[str] = ()) -> str:
    """Build a conservative regex that matches only valid values but may miss some of them."""
    if isinstance(data_type, ArrayType):
        separator = rf"{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\])|(?=\]))"
        return rf"\[{_WHITESPACE_PATTERN}(?:{_build_fast_path_pattern(data_type.elementType)}{separator})*+\]"
    if isinstance(data_type, StructType):
        separator = rf"{_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?!\}})|(?=\}}))"
        fields_pattern = "".join(
            f'(?:"{re.escape(field.name)}":{_WHITESPACE_PATTERN}{_build_fast_path_pattern(field.dataType)}{separator})'
            + ("" if field.name in required else "?+")
            for field in data_type
        )
        return rf"\{{{_WHITESPACE_PATTERN}{fields_pattern}\}}"
    return _SCALAR_PATTERNS[_declared_type(data_type)]


def _find_schema_violations(
    document: Column, schema: StructType, required: Sequence[str]
) -> Column:
    def has_type_mismatch(entry: Column) -> Column:
        type_matches = F.when(entry.expected == "integer", is_integer(entry.value))
        return entry.expected.isNotNull() & ~type_matches.otherwise(
            json_type(entry.value) == entry.expected
        )

    def build_violation(path: Column, expected: Column, found: Column) -> Column:
        return F.struct(
            path.alias("path"), expected.alias("expected"), found.alias("found")
        )

    type_violations = F.transform(
        F.filter(
            _flatten_object_fields(document, schema, F.lit("")), has_type_mismatch
        ),
        lambda entry: build_violation(
            entry.path, entry.expected, json_type(entry.value)
        ),
    )
    if not required:
        return type_violations
    missing_fields = F.array_compact(
        F.array(
            *(F.when(get_field(document, name).isNull(), name) for name in required)
        )
    )
    missing_violations = F.transform(
        missing_fields,
        lambda name: build_violation(
            name, _declared_types(schema)[name], F.lit("missing")
        ),
    )
    return F.concat(missing_violations, type_violations)


def _field_entry(path: Column, expected: Column, value: Column) -> Column:
    return F.struct(
        path.alias("path"), expected.alias("expected"), value.alias("value")
    )


def _flatten_object_fields(value: Column, schema: StructType, prefix: Column) -> Column:
    expected_types = _declared_types(schema)
    entries = F.transform(
        members(value),
        lambda member: _field_entry(
            F.concat(prefix, member.key), expected_types[member.key], member.value
        ),
    )
    nested_entries = [
        _flatten_nested_fields(
            get_field(value, field.name),
            field.dataType,
            F.concat(prefix, F.lit(field.name)),
        )
        for field in schema
        if isinstance(field.dataType, StructType | ArrayType)
    ]
    return F.concat(entries, *nested_entries)


def _flatten_nested_fields(value: Column, data_type: DataType, path: Column) -> Column:
    """Recursively flatten a declared object or array into (path, expected type, value) entries."""
    if isinstance(data_type, StructType):
        return _flatten_object_fields(value, data_type, F.concat(path, F.lit(".")))
    element_type = data_type.elementType

    def flatten_element(element: Column, index: Column) -> Column:
        element_path = F.concat(path, F.lit("["), index.cast("string"), F.lit("]"))
        entries = F.array(
            _field_entry(element_path, F.lit(_declared_type(element_type)), element)
        )
        if isinstance(element_type, StructType | ArrayType):
            return F.concat(
                entries, _flatten_nested_fields(element, element_type, element_path)
            )
        return entries

    return F.flatten(F.transform(elements(value), flatten_element))
