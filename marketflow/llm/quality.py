"""A k-nearest-neighbours (kNN) text quality classifier.

The features are the relative frequencies of hashed terms and term shapes (case, length, symbols,
consecutive repeats), plus the text size. Latent semantic analysis (Deerwester et al., 1990) reduces them
to a low-dimensional vector. The labelled vectors are broadcast for an exact, brute-force search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.classifying import sample_texts, score_column, iter_minibatches
from marketflow.llm.terms import WORD, Terms, TermScanner, add_counts

MAX_EXAMPLES = 8_000
DIMENSIONS = 48
NEIGHBOURS = 15

_TERM_BUCKETS = 1024
# Upper bounds of the term length bins.
_LENGTH_BIN_EDGES = np.array([1, 2, 4, 8, 16])
# Term type (symbol, lowercase, capitalised, uppercase) x length bin x whether it repeats the previous word.
_NUM_SHAPES = 4 * (len(_LENGTH_BIN_EDGES) + 1) * 2
_SIZE_MARKS = np.arange(0, 16, 2)
_SIZE_WEIGHT = 0.25
_NUM_FEATURES = _TERM_BUCKETS + _NUM_SHAPES + len(_SIZE_MARKS)

# Neighbours are weighted by similarity to this power, so that a few close ones outweigh many distant ones.
_SHARPNESS = 16
_TIE_TOLERANCE = 1e-9
_EXAMPLES_PER_MINIBATCH = 1024


class QualityModel(NamedTuple):
    """The latent ``basis``, and the L2-normalized ``vectors`` and ``labels`` of the training examples."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the latent basis and example vectors on at most ``max_examples`` labelled, untruncated texts.

    ``labels`` has ``doc_id`` and a ``label_col`` column with values from 0 to 1. The cap also limits the
    broadcast to ``max_examples * dimensions`` values. Null labels and ids are skipped. Labels are averaged
    per id and then across identical texts, which count as one example. With no labels, the model is empty.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col(label_col).cast("double")).alias("label"))
        .dropna()
    )
    featurized = sample_texts(docs, doc_labels, max_examples).mapInArrow(
        _featurize_batches, "features binary, label double"
    )
    examples = (
        featurized.groupBy("features")
        .agg(F.avg("label").alias("label"))
        .toArrow()
        .sort_by("features")
    )
    features = np.frombuffer(
        b"".join(examples["features"].to_pylist()), np.float16
    ).reshape(-1, _NUM_FEATURES)

    blocks = np.split(
        features, range(_EXAMPLES_PER_MINIBATCH, len(features), _EXAMPLES_PER_MINIBATCH)
    )
    gram = sum(
        (block_f64 := block.astype(np.float64)).T @ block_f64 for block in blocks
    )
    basis = (
        np.linalg.eigh(gram)
        .eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
        .copy()
    )
    vectors = np.concatenate([_l2_normalize(block @ basis) for block in blocks])
    return QualityModel(basis, vectors, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Add ``score``: the similarity-weighted mean label of the examples nearest to the full ``text``.

    All examples tied with the k-th neighbour are included. A null text is treated as empty, which is
    closest to the shortest examples. A text with no similarity to any example gets the mean label, and
    an empty model scores every text 1. Every row is scored, including duplicates and rows with null
    ids. Other columns pass through, no shuffle is needed, and empty input returns no rows.
    """
    return docs.withColumn("score", _score(docs, model, neighbours))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float, neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, unchanged."""
    return docs.filter(_score(docs, model, neighbours) >= threshold)


def _score(docs: DataFrame, model: QualityModel, neighbours: int) -> Column:
    if neighbours < 1:
        raise ValueError("At least one neighbour must vote.")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(scanner: TermScanner, texts: list[str]) -> np.ndarray:
        basis, vectors, labels = broadcast_model.value
        return predict_knn(
            _l2_normalize(extract_features(scanner, texts) @ basis),
            vectors,
            labels,
            neighbours,
        )

    return score_column(score_batch)


def predict_knn(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the weighted mean label of each unit query's nearest unit ``vectors`` by exact cosine similarity."""
    if not len(labels):
        return np.ones(len(queries))
    similarities = queries @ vectors.T
    kth = max(len(labels) - neighbours, 0)
    kth_similarity = np.partition(similarities, kth, axis=1)[:, kth : kth + 1]
    query_idx, neighbour_idx = np.divmod(
        np.flatnonzero(similarities >= kth_similarity - _TIE_TOLERANCE), len(labels)
    )
    weights = np.maximum(similarities[query_idx, neighbour_idx], 0) ** _SHARPNESS
    total_weight = np.bincount(query_idx, weights, len(queries))
    weighted_sum = np.bincount(query_idx, weights * labels[neighbour_idx], len(queries))
    return np.divide(
        weighted_sum,
        total_weight,
        out=np.full(len(queries), labels.mean()),
        where=total_weight > 0,
    )


def extract_features(scanner: TermScanner, texts: list[str]) -> np.ndarray:
    """Return a feature vector per text. Square-root scaling keeps the most frequent terms from dominating."""
    term_counts = np.zeros((len(texts), _TERM_BUCKETS))
    shape_counts = np.zeros((len(texts), _NUM_SHAPES))
    for block in scanner.scan(texts):
        add_counts(term_counts, block.text_no, block.hash % _TERM_BUCKETS)
        add_counts(shape_counts, block.text_no, _term_shape_ids(block))
    log_size = np.minimum(
        np.log2(1 + term_counts.sum(axis=1, keepdims=True)), _SIZE_MARKS[-1]
    )
    size_features = _SIZE_WEIGHT * _l2_normalize(
        np.exp(-((log_size - _SIZE_MARKS) ** 2) / 8)
    )
    return np.hstack(
        [
            _l2_normalize(np.sqrt(term_counts)),
            _l2_normalize(np.sqrt(shape_counts)),
            size_features,
        ]
    )


def _term_shape_ids(terms: Terms) -> np.ndarray:
    is_word = terms.kind == WORD
    casing = is_word * (
        1
        + terms.starts_upper
        + (terms.starts_upper & terms.ends_upper & (terms.length > 1))
    )
    word_idx = np.flatnonzero(is_word)
    is_repeat = np.zeros(len(is_word), bool)
    is_repeat[word_idx[1:]] = (np.diff(terms.hash[word_idx]) == 0) & (
        np.diff(terms.text_no[word_idx]) == 0
    )
    return (
        casing * (len(_LENGTH_BIN_EDGES) + 1)
        + np.searchsorted(_LENGTH_BIN_EDGES, terms.length)
    ) * 2 + is_repeat


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    scanner = TermScanner()
    for batch in batches:
        for texts, labels in zip(
            iter_minibatches(batch["text"]), iter_minibatches(batch["label"])
        ):
            features = [
                row.tobytes()
                for row in extract_features(scanner, texts).astype(np.float16)
            ]
            yield pa.record_batch({"features": features, "label": labels})


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
