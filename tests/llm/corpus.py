"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.llm.pigeonhole import to_signed_int64
from tests.builders import rows, table

# Names that the operators use for temporary columns, and one that needs quoting.
CONFLICTING_COLUMNS = "doc version _doc _version origin data start words row host paths point lane size _lane label a.b".split()


def prose(seed: int, num_words: int) -> str:
    """Generate text from random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "né", "ru", "st", "ün", "ve", "zo", "ча"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def distance(a: int, b: int) -> int:
    """Return the Hamming distance between two signed 64-bit codes."""
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_codes(seed: int, count: int = 400) -> list[int]:
    """Generate chains and clusters of 64-bit codes by flipping a few bits of earlier codes."""
    rng = random.Random(seed)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(codes) < count:
        codes.append(
            rng.choice(codes)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return sorted({to_signed_int64(code) for code in codes})


def make_documents_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", records)


def make_pages_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return table(spark, "page_id bigint, url string, html string", records)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns that could collide with an operator's own, each with its name as its value."""
    return df.withColumns(
        {
            name: F.lit(name)
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
            if name not in df.columns
        }
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert set(rows(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) == {
        tuple(CONFLICTING_COLUMNS)
    }
