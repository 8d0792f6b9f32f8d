"""Tokenization, numeric string parsing and template rendering."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketflow.functions.expressions import let_bind

# Match runs of Unicode letters and digits, including any decimal suffix, so "2.5" is one token.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:\.\p{N}+)*+"


def tokens(text: Column) -> Column:
    """Split text into lowercase tokens, preserving order. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def term_counts(terms: Column) -> Column:
    """Compute per-row term frequencies as ``array<struct<term, tf>>`` by sorting and run-length encoding."""

    def run_length_encode(sorted_terms: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_terms,
                lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i + 1)), i),
            )
        )

        def encode_run(end: Column, previous_end: Column) -> Column:
            return F.struct(
                sorted_terms[end].alias("term"),
                (end - F.coalesce(previous_end, F.lit(-1))).alias("tf"),
            )

        return let_bind(
            run_ends,
            lambda ends: F.transform(
                ends, lambda end, i: encode_run(end, F.get(ends, i - 1))
            ),
        )

    return let_bind(F.sort_array(terms), run_length_encode)


def normalize_query(text: Column) -> Column:
    """Normalize a query's case and punctuation by joining its tokens with single spaces."""
    return F.array_join(tokens(text), " ")


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign, leading zeros and surrounding spaces. Return null if invalid."""
    return F.when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast("int"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding spaces. Return null if invalid."""
    is_decimal = text.rlike(r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z")
    return F.when(is_decimal, finite_or_null(text.try_cast("double")))


def render_template(
    template: Column, pattern: str, lookup: Callable[[Column], Column]
) -> Column:
    """Replace each match of ``pattern`` with the result of calling ``lookup`` on its first capture group.

    The template is split on its placeholders before substitution, so values are inserted literally
    and never expanded recursively. Null values render as empty strings.
    """
    segments = F.split(template, pattern)
    names = F.regexp_extract_all(template, F.lit(pattern), 1)
    return F.array_join(
        F.zip_with(
            segments,
            names,
            lambda segment, name: F.concat_ws("", segment, lookup(name)),
        ),
        "",
    )
