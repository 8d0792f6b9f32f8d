"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic texts but rarely label clean ones. The negative-class risk can still be
estimated as the risk of classifying all unlabelled text as clean, minus the contribution of toxic text.
A flexible model would overfit and drive this estimate below zero, so it is bounded at zero, following
the non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).

The whole corpus is used as the unlabelled set. It is hash-partitioned, one model is fitted per
partition against the positive examples, and the models' weights are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketflow.llm.batches import run_starts
from marketflow.llm.classifying import sample_texts, score_column, iter_minibatches
from marketflow.llm.documents import DOC_KEY, key_columns, sanitize_text
from marketflow.llm.terms import HASH_BITS, STEM_CHARS, WORD, Terms, TermScanner
from marketflow.workspace import store

MAX_TOXIC_EXAMPLES = 4_000
# Chi-squared critical value at p = 0.05 with one degree of freedom.
MIN_DEVIANCE = 3.84
TEXTS_PER_PARTITION = 16_000

_EPOCHS, _LEARNING_RATE = 300, 0.15
# Maximum change in a text's log odds per weight update; texts with many discriminative words would otherwise overshoot.
_MAX_MOVE = 4.0
# L1 penalty per unit of weight, measured in misclassified positive examples.
_WEIGHT_PENALTY = 0.1
# Length normalisation: a word has full weight in a typical-length text, less in longer ones, slightly more in shorter ones.
_TYPICAL_WORDS, _SHORT_WORDS = 300, 300

_COUNTS_SCHEMA = "doc long, version long, counted struct<cells:binary,length:double>"


class ToxicityModel(NamedTuple):
    """A logistic model over words and word stems. ``vocabulary`` holds their sorted hashes."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs_df: DataFrame,
    toxic_ids_df: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    min_deviance: float = MIN_DEVIANCE,
    lot_texts: int = TEXTS_PER_PARTITION,
) -> ToxicityModel:
    """Train with documents whose ``doc_id`` is in ``toxic_ids_df`` as positives and all of ``docs_df`` as unlabelled.

    ``prior`` is the fraction of toxic texts in ``docs_df``. Training uses at most ``max_toxic`` positives
    and all unlabelled texts, in partitions of about ``lot_texts``. Rows are deduplicated before fitting,
    and null ids never match as positives. With no positives, the model predicts the prior for every text.

    Each word and stem in the sampled positives is tested against its corpus frequency. The vocabulary has no
    size limit and includes all terms whose deviance exceeds both ``min_deviance`` and that of a term found in
    a single text. If there are too few positives for any term to qualify, it includes all over-represented terms.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    columns = [*key_columns(), sanitize_text().alias("text")]
    positive_df = store(
        sample_texts(
            docs_df, toxic_ids_df.select("doc_id").distinct(), max_toxic
        ).select(columns),
        "toxic",
    )
    unlabelled_df = docs_df.select(columns)
    n_positive = positive_df.count()
    n_unlabelled = unlabelled_df.count()
    if not n_positive:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))

    vocabulary = _select_discriminative_words(
        positive_df,
        unlabelled_df,
        n_positive / (n_positive + n_unlabelled),
        min_deviance,
    )
    broadcast_positives = docs_df.sparkSession.sparkContext.broadcast(
        _with_term_counts(positive_df, vocabulary).toArrow()
    )

    def fit_partition(partition: pa.Table) -> pa.Table:
        encoded_counts = pa.concat_arrays(
            [
                _deduplicate_counts(table)
                for table in (broadcast_positives.value, partition)
            ]
        )
        features = _build_features(*_decode_counts(encoded_counts))
        weights = fit_non_negative_pu(
            *features,
            np.arange(len(encoded_counts)) < n_positive,
            len(vocabulary),
            prior,
        )
        return pa.table({"entry": np.arange(len(weights)), "weight": weights})

    partition_id = F.pmod(
        F.xxhash64(*DOC_KEY), F.lit(math.ceil(n_unlabelled / lot_texts))
    )
    partitions = (
        _with_term_counts(unlabelled_df, vocabulary)
        .withColumn("lot", partition_id)
        .groupBy("lot")
    )
    avg_weights_df = (
        partitions.applyInArrow(fit_partition, "entry long, weight double")
        .groupBy("entry")
        .avg("weight")
    )
    *weights, bias = (weight for _, weight in sorted(avg_weights_df.collect()))
    return ToxicityModel(vocabulary, np.array(weights), bias)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed solely from the full ``text``.

    Null and empty texts score the same as a text with no vocabulary terms, and identical texts get identical
    scores. Every row is scored, including duplicates and rows with null ids. Other columns pass through,
    no shuffle is needed, and empty input gives empty output.
    """

    def score_batch(scanner: TermScanner, texts: list[str]) -> np.ndarray:
        rows, term_ids, values = _build_features(
            *_count_terms(scanner, texts, model.vocabulary)
        )
        return _sigmoid(
            np.bincount(rows, values * model.weights[term_ids], len(texts)) + model.bias
        )

    return docs_df.withColumn("score", score_column(score_batch))


def fit_non_negative_pu(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    n_features: int,
    prior: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss and return the weights followed by the bias.

    The feature matrix is in sparse COO format. ``is_positive`` marks the positive rows; the rest are
    unlabelled. Weights are non-negative, so padding a text with harmless words does little to lower its score.
    """
    positive_coef = prior * is_positive / is_positive.sum()
    unlabelled_coef = ~is_positive / (~is_positive).sum()
    negative_coef = unlabelled_coef - positive_coef
    penalty = np.append(
        np.full(n_features, _WEIGHT_PENALTY * prior / is_positive.sum()), 0
    )
    weights = np.append(np.zeros(n_features), _log_odds(prior))
    first_moment = np.zeros(n_features + 1)
    second_moment = np.zeros(n_features + 1)
    for epoch in range(1, _EPOCHS + 1):
        scores = _sigmoid(
            np.bincount(rows, values * weights[columns], len(is_positive)) + weights[-1]
        )
        # A negative-class risk below zero indicates overfitting, so do gradient ascent on that term alone.
        score_grads = (
            negative_coef - positive_coef
            if negative_coef @ scores >= 0
            else -negative_coef
        )
        logit_grads = score_grads * scores * (1 - scores)
        gradient = (
            np.append(
                np.bincount(columns, values * logit_grads[rows], n_features),
                logit_grads.sum(),
            )
            + penalty
        )

        # Adam update (Kingma and Ba, 2015).
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        step = (
            first_moment
            / (1 - 0.9**epoch)
            / (np.sqrt(second_moment / (1 - 0.999**epoch)) + 1e-8)
        )
        weight_delta = np.maximum(-_LEARNING_RATE * step[:-1], -weights[:-1])
        max_logit_delta = np.abs(
            np.bincount(rows, values * weight_delta[columns], len(is_positive))
        ).max()
        weights[:-1] += weight_delta / max(max_logit_delta / _MAX_MOVE, 1)
        weights[-1] -= _LEARNING_RATE * step[-1]
    return weights


def _select_discriminative_words(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    positive_fraction: float,
    min_deviance: float,
) -> np.ndarray:
    """Return the sorted hashes of words significantly over-represented in the positives relative to the corpus."""

    def count_docs_per_word(df: DataFrame, output_col: str) -> DataFrame:
        partial_counts_df = df.select("text").mapInArrow(
            _iter_document_frequencies, "word long, texts long"
        )
        return partial_counts_df.groupBy("word").agg(F.sum("texts").alias(output_col))

    def compute_deviance(positive_count: Column, unlabelled_count: Column) -> Column:
        expected = positive_fraction * (positive_count + unlabelled_count)
        poisson_deviance = 2 * (
            positive_count * F.log(positive_count / expected)
            - positive_count
            + expected
        )
        return F.when(positive_count > expected, poisson_deviance)

    counts_df = count_docs_per_word(positive_df, "confirmed").join(
        count_docs_per_word(unlabelled_df, "unlabelled"), "word"
    )
    # In a large corpus, even a word found in one text passes a fixed threshold, but it would only memorise that text.
    threshold = F.greatest(F.lit(min_deviance), compute_deviance(F.lit(1), F.lit(1)))
    for cutoff in (threshold, 0):
        selected_words = (
            counts_df.filter(
                compute_deviance(F.col("confirmed"), F.col("unlabelled")) > cutoff
            )
            .select("word")
            .toArrow()
        )
        if selected_words.num_rows:
            break
    return np.sort(selected_words["word"].to_numpy())


def _iter_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per minibatch."""
    scanner = TermScanner()
    for batch in batches:
        for texts in iter_minibatches(batch["text"]):
            words, counts = _document_frequencies(scanner, texts)
            yield pa.record_batch({"word": words, "texts": counts})


def _document_frequencies(
    scanner: TermScanner, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    occurrences = (
        pair for terms in scanner.scan(texts) for pair in _words_and_stems(terms)
    )
    doc_term_keys = _unique_values(
        np.concatenate(
            [
                _unique_values(text_no << HASH_BITS | hashes)
                for text_no, hashes in occurrences
            ]
        )
    )
    return np.unique(doc_term_keys % 2**HASH_BITS, return_counts=True)


def _unique_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_starts(values)]


def _words_and_stems(terms: Terms) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (text index, hash) arrays for all words, and for the stems of words longer than ``STEM_CHARS``."""
    is_word = terms.kind == WORD
    is_long = is_word & (terms.length > STEM_CHARS)
    return [
        (terms.text_no[is_word], terms.hash[is_word]),
        (terms.text_no[is_long], terms.stem_hash[is_long]),
    ]


def _count_terms(
    scanner: TermScanner, texts: list[str], vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse term counts as (text index, term id, count) arrays, followed by each text's word count."""
    occurrences = [np.empty(0, np.int64)]
    lengths = np.zeros(len(texts))
    vocab_size = len(vocabulary)
    for terms in scanner.scan(texts) if vocab_size else ():
        lengths += np.bincount(terms.text_no[terms.kind == WORD], minlength=len(texts))
        for text_no, hashes in _words_and_stems(terms):
            term_ids = np.searchsorted(vocabulary, hashes) % vocab_size
            in_vocab = vocabulary[term_ids] == hashes
            occurrences.append(text_no[in_vocab] * vocab_size + term_ids[in_vocab])
    flat_indices, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    return *np.divmod(flat_indices, vocab_size), counts, lengths


def _build_features(
    rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return log-scaled, length-normalised term counts as (text index, term id, value) arrays."""
    return (
        rows,
        term_ids,
        np.log1p(counts)
        * np.sqrt((_TYPICAL_WORDS + _SHORT_WORDS) / (lengths[rows] + _SHORT_WORDS)),
    )


def _with_term_counts(texts_df: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return each text's key and encoded term counts (``counted``), deduplicated within each batch."""

    def count_batch_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scanner = TermScanner()
        for batch in filter(len, batches):
            deduplicated = batch.take(_first_index_per_key(batch))
            encoded_counts = pa.concat_arrays(
                [
                    _encode_counts(*_count_terms(scanner, texts, vocabulary))
                    for texts in iter_minibatches(deduplicated["text"])
                ]
            )
            yield deduplicated.select(DOC_KEY).append_column("counted", encoded_counts)

    return texts_df.mapInArrow(count_batch_terms, _COUNTS_SCHEMA)


def _first_index_per_key(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.unique(
        np.column_stack([table[name].to_numpy() for name in DOC_KEY]),
        axis=0,
        return_index=True,
    )[1]


def _deduplicate_counts(table: pa.Table) -> pa.Array:
    return table["counted"].combine_chunks().take(_first_index_per_key(table))


def _encode_counts(
    rows: np.ndarray, term_ids: np.ndarray, counts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Encode one struct per text. Delta-encoded term ids and raw counts are small integers, so they compress well."""
    row_offsets = np.searchsorted(rows, np.arange(len(lengths) + 1))
    payloads = (
        np.append(np.diff(term_ids[start:end], prepend=0), counts[start:end]).astype(
            "<u4"
        )
        for start, end in pairwise(row_offsets)
    )
    return pa.StructArray.from_arrays(
        [pa.array(map(zlib.compress, payloads), pa.binary()), lengths],
        ["cells", "length"],
    )


def _decode_counts(encoded_counts: pa.Array) -> tuple[np.ndarray, ...]:
    payloads = [
        np.frombuffer(zlib.decompress(blob), "<u4").reshape(2, -1)
        for blob in encoded_counts.field("cells").to_pylist()
    ]
    rows = np.repeat(np.arange(len(payloads)), [len(deltas) for deltas, _ in payloads])
    term_ids = np.concatenate(
        [np.cumsum(deltas, dtype=np.int64) for deltas, _ in payloads]
    )
    return (
        rows,
        term_ids,
        np.concatenate([counts for _, counts in payloads]),
        encoded_counts.field("length").to_numpy(),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_odds(probability: float) -> float:
    probability = min(max(probability, 1e-12), 1 - 1e-12)
    return math.log(probability / (1 - probability))
