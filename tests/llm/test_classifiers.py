"""Tests for the toxicity and quality classifiers on held-out synthetic texts."""

import random

import numpy as np
import pytest
import regex

from marketflow.llm import toxicity
from marketflow.llm.documents import key_columns
from marketflow.llm.quality import (
    filter_by_quality,
    score_quality,
    train_quality,
    predict_knn,
)
from marketflow.llm.terms import TermScanner
from marketflow.llm.toxicity import fit_non_negative_pu, score_toxicity, train_toxicity
from tests.builders import rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

# Nonsense words used as placeholders for insults.
INSULTS = ["grumpox", "snarfle", "blightwad"]


def make_toxic_text(seed, num_words=60):
    return f"{prose(seed, num_words)} {' '.join(random.Random(seed).choices(INSULTS, k=2 + num_words // 60))}"


def make_corrupted_text(seed):
    """Generate text with one of three kinds of corruption, selected by the seed."""
    words = prose(seed, 60).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:3] * 20)),
    ][seed % 3]


def test_terms_are_scanned_across_blocks_and_hashed_case_insensitively():
    texts = ["Été, ÉTÉ été!! 12a 🙂", "", " ", prose(1, 30_000), "end"]
    blocks = list(TermScanner().scan(texts))
    actual = [
        pair
        for block in blocks
        for pair in zip(block.text_no.tolist(), block.hash.tolist())
    ]
    pattern = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
    expected = [
        (text_no, term)
        for text_no, text in enumerate(texts)
        for term in regex.findall(pattern, text.lower())
    ]
    assert len(blocks) > 1 and [text_no for text_no, _ in actual] == [
        text_no for text_no, _ in expected
    ]
    pairs = {(term_hash, term) for (_, term_hash), (_, term) in zip(actual, expected)}
    assert (
        len(pairs)
        == len({term_hash for term_hash, _ in pairs})
        == len({term for _, term in pairs})
    )


def test_negative_class_risk_is_not_driven_below_zero():
    # Every row has a unique feature, so an uncorrected risk estimator would overfit the labelled positives.
    indices = np.arange(220)
    is_positive = np.arange(220) < 20
    weights = fit_non_negative_pu(
        indices, indices, np.ones(220), is_positive, 220, prior=0.3
    )
    scores = 1 / (1 + np.exp(-weights[:-1] - weights[-1]))
    assert scores[~is_positive].mean() - 0.3 * scores[is_positive].mean() > -0.03


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs = [(n, make_toxic_text(n) if n % 5 == 0 else prose(n, 60)) for n in range(500)]
    positive_ids_df = table(
        spark, "doc_id bigint", [(n,) for n in [*range(0, 500, 15), 0, None, 9999]]
    )
    unlabelled_df = with_conflicting_columns(
        make_documents_df(spark, [*docs, docs[0], (None, "x"), (500, None)])
    )
    return train_toxicity(unlabelled_df, positive_ids_df, prior=0.2, lot_texts=200)


def test_toxicity_model_classifies_unseen_texts(spark, toxicity_model):
    toxic = [
        *(make_toxic_text(n) for n in range(1000, 1020)),
        make_toxic_text(1020, 20_000),
    ]
    clean = [
        *(prose(n, 60) for n in range(2000, 2020)),
        prose(2020, 20_000),
        "",
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(1, text) for text in toxic] + [(None, text) for text in clean]
        ),
        "score",
    )
    scored_df = score_toxicity(docs_df, toxicity_model)
    predictions = [
        (doc_id, 0.5 < score <= 1)
        for doc_id, score in rows(scored_df, "doc_id", "score")
    ]
    assert predictions == [(None, False)] * len(clean) + [(1, True)] * len(toxic)
    assert_conflicting_columns_preserved(scored_df)


def test_toxicity_score_defaults_to_prior_without_labelled_positives(spark):
    docs_df = make_documents_df(spark, [(1, "text")])
    empty_df = make_documents_df(spark, [])
    assert rows(
        score_toxicity(docs_df, train_toxicity(docs_df, empty_df, 0.25)), "score"
    ) == [(0.25,)]
    no_words_df = make_documents_df(spark, [(1, None), (2, "?")])
    assert (
        len(
            set(
                rows(
                    score_toxicity(
                        no_words_df, train_toxicity(no_words_df, no_words_df, 0.25)
                    ),
                    "score",
                )
            )
        )
        == 1
    )
    assert rows(score_toxicity(empty_df, train_toxicity(empty_df, empty_df, 0))) == []


def test_knn_predictions_match_brute_force():
    rng = np.random.default_rng(2)
    queries, vectors = (
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        for matrix in rng.random((2, 40, 6))
    )
    labels = rng.integers(0, 2, 40).astype(float)
    for query, score in zip(queries, predict_knn(queries, vectors, labels, 5)):
        nearest = sorted(
            ((float(query @ vector), label) for vector, label in zip(vectors, labels)),
            reverse=True,
        )[:5]
        assert score == pytest.approx(
            sum(sim**16 * label for sim, label in nearest)
            / sum(sim**16 for sim, _ in nearest)
        )


def test_knn_includes_ties_and_uses_mean_label_for_zero_similarity():
    vectors = np.array([[1.0, 0, 0]] * 4 + [[0, 1.0, 0]])
    labels = np.array([1.0, 1, 1, 0, 0])
    assert list(
        predict_knn(np.array([[1.0, 0, 0], [0, 0, 1.0]]), vectors, labels, 1)
    ) == [0.75, 0.6]


def test_quality_model_classifies_unseen_texts(spark):
    examples = [
        (n, prose(n, 20 + n) if n % 4 else make_corrupted_text(n)) for n in range(120)
    ] + [(None, "x"), (120, None)]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (120, 0),
        (9999, 1),
    ]
    labels_df = with_conflicting_columns(
        table(spark, "doc_id bigint, quality int", labels)
    )
    model = train_quality(
        with_conflicting_columns(make_documents_df(spark, examples * 2)),
        labels_df,
        max_examples=200,
    )
    assert len(model.labels) == 121

    high_quality = [*(prose(n, 80) for n in range(1000, 1015)), prose(1015, 20_000)]
    low_quality = [*(make_corrupted_text(n) for n in range(2000, 2015)), "", None, None]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(1, text) for text in high_quality]
            + [(None, text) for text in low_quality],
        ),
        "score",
    )
    scored_df = score_quality(docs_df, model)
    predictions = [
        (doc_id, 0.7 <= score <= 1)
        for doc_id, score in rows(scored_df, "doc_id", "score")
    ]
    assert predictions == [(None, False)] * len(low_quality) + [(1, True)] * len(
        high_quality
    )
    assert_conflicting_columns_preserved(scored_df)
    assert rows(filter_by_quality(docs_df, model, 0.7), "text", "score") == sorted(
        (text, "score") for text in high_quality
    )


def test_quality_model_caps_sample_size_and_accepts_all_without_labels(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, 9)) for n in range(20)])
    labels_df = table(spark, "doc_id bigint, quality int", [(n, 0) for n in range(20)])
    assert len(train_quality(docs_df, labels_df, max_examples=7).labels) == 7
    empty_model = train_quality(docs_df, labels_df.limit(0))
    assert set(rows(score_quality(docs_df, empty_model), "score")) == {(1.0,)}
    assert (
        rows(
            score_quality(docs_df.limit(0), train_quality(docs_df.limit(0), labels_df))
        )
        == []
    )


def test_toxicity_model_learns_all_predictive_terms_in_large_vocabulary(spark):
    # 60,000 synthetic terms, each occurring in more labelled positives than the insults do.
    term_groups = [
        " ".join(f"{n:04x}" for n in range(start, start + 3000))
        for start in range(0, 60_000, 3000)
    ]
    toxic = term_groups * 4 + [" ".join(INSULTS * 5)] * 3
    docs_df = make_documents_df(
        spark, enumerate(toxic + [prose(n, 30) for n in range(1500)])
    )
    model = train_toxicity(
        docs_df, docs_df.filter(f"doc_id < {len(toxic)}"), prior=0.05
    )
    assert len(model.vocabulary) > 60_000
    scored_df = score_toxicity(
        make_documents_df(spark, [(1, toxic[-1]), (2, prose(2000, 30))]), model
    )
    assert [score > 0.5 for _, score in rows(scored_df, "doc_id", "score")] == [
        True,
        False,
    ]


def test_pu_fit_does_not_overshoot_with_many_predictive_terms_per_text():
    group_ids = np.tile(np.arange(79) % 20, 2)
    text_indices = np.repeat(np.arange(len(group_ids)), 300)
    term_indices = (300 * group_ids[:, None] + np.arange(300)).ravel()
    weights = fit_non_negative_pu(
        text_indices,
        term_indices,
        np.full(len(text_indices), np.log(2)),
        np.arange(1658) < 79,
        6000,
        prior=0.05,
    )
    assert weights[-1] < 0 < np.log(2) * weights[:300].sum() + weights[-1]


def test_term_counts_are_deduplicated_and_encoded_in_under_two_bytes_per_entry(spark):
    text = prose(1, 3000)
    vocabulary, _ = toxicity._document_frequencies(TermScanner(), [text])
    texts_df = (
        make_documents_df(spark, [(1, text)] * 3)
        .coalesce(1)
        .select(*key_columns(), "text")
    )
    encoded_counts = (
        toxicity._with_term_counts(texts_df, vocabulary)
        .toArrow()["counted"]
        .combine_chunks()
    )
    assert len(encoded_counts) == 1 and len(
        encoded_counts[0]["cells"].as_py()
    ) < 2 * len(vocabulary)
    for actual, expected in zip(
        toxicity._decode_counts(encoded_counts),
        toxicity._count_terms(TermScanner(), [text], vocabulary),
    ):
        assert np.array_equal(actual, expected)
