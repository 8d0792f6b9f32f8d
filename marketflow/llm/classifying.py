"""Shared text classifier helpers: bounded training samples and minibatch scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.documents import sanitize_text
from marketflow.llm.terms import TermScanner

TEXTS_PER_MINIBATCH = 128


def sample_texts(docs: DataFrame, candidates: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``candidates`` and join each to its document's ``text``.

    ``candidates`` must have one row per ``doc_id``. The ids with the smallest hashes are sampled, so row
    order does not matter. Null and unmatched ids are skipped; if an id has several texts, the minimum is used.
    """
    matched = candidates.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = F.broadcast(matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    texts = docs.select("doc_id", "text").join(sampled, "doc_id")
    return texts.groupBy(*candidates.columns).agg(F.min(sanitize_text()).alias("text"))


def iter_minibatches(texts: pa.Array) -> Iterator[list[str]]:
    """Yield an Arrow column as minibatches of strings, to keep feature matrices small."""
    for offset in range(0, len(texts), TEXTS_PER_MINIBATCH):
        yield texts.slice(offset, TEXTS_PER_MINIBATCH).to_pylist()


def score_column(score_fn: Callable[[TermScanner, list[str]], np.ndarray]) -> Column:
    """Score each row's ``text``, rounding so that identical texts get the same score in any batch."""

    @F.arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = TermScanner()
        for texts in batches:
            scores = np.concatenate(
                [
                    np.empty(0),
                    *(
                        score_fn(scanner, minibatch)
                        for minibatch in iter_minibatches(texts)
                    ),
                ]
            )
            yield pa.array(scores.round(9))

    return score_batches(sanitize_text())
