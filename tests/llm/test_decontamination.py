"""Tests for spaced-seed decontamination against a brute-force search of all alignments."""

from itertools import combinations

import pytest
import regex

from marketflow.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.builders import sort_rows, rows, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    prose,
    with_conflicting_columns,
)

QUESTION = " ".join(f"q{n}" for n in range(20))


def make_benchmark_df(spark, items):
    return table(spark, "item_id bigint, text string", items)


def replace_words(text, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(text.split())
    )


def overlaps_by_brute_force(doc_text, item_text):
    doc_words, item_words = (
        regex.findall(r"[\p{L}\p{N}]+", text.lower()) for text in (doc_text, item_text)
    )
    width = min(len(item_words), 13)
    min_matches = width - (2 if width == 13 else 1 if width >= 8 else 0)
    return width > 0 and any(
        sum(
            a == b
            for a, b in zip(doc_words[start : start + width], item_words[item_start:])
        )
        >= min_matches
        for start in range(len(doc_words) - width + 1)
        for item_start in range(len(item_words) - width + 1)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_finds_all_overlaps_with_up_to_two_substitutions(spark, broadcast_rows):
    window = " ".join(QUESTION.split()[4:17])
    short_item = prose(1, 9)
    items = [QUESTION, short_item, "too few words", "la " * 30]
    texts = [
        f"{prose(2, 3)} {replace_words(window, positions)}"
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    texts += [
        window[3:],
        short_item,
        replace_words(short_item, [8]),
        "too few words",
        "la " * 12,
        "la " * 99,
        prose(3, 50),
    ]
    texts += [QUESTION.upper().replace(" ", ",\n"), f"{prose(4, 3000)} {QUESTION}"]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, enumerate(items))
    overlaps_df = find_overlaps(docs_df, benchmark_df, broadcast_rows=broadcast_rows)
    expected = [
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if overlaps_by_brute_force(text, item)
    ]
    assert len(expected) > 78
    assert sorted(set(rows(overlaps_df, "doc_id", "item_id"))) == expected


def test_overlap_reports_word_span_and_match_count(spark):
    docs_df = make_documents_df(spark, [(1, f"a b c {replace_words(QUESTION, [9])} d")])
    overlaps_df = find_overlaps(docs_df, make_benchmark_df(spark, [(7, QUESTION)]))
    assert rows(
        overlaps_df, "doc_id", "item_id", "start_word", "end_word", "matched_words"
    ) == [(1, 7, 3, 23, 19)]


def test_rows_with_nulls_or_duplicate_ids_are_flagged_independently(spark):
    clean = [(1, None), (2, ""), (3, "clean"), (None, "clean")]
    contaminated = [(3, QUESTION)] * 2 + [(None, QUESTION)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, clean + contaminated), "contaminated", "item_id"
    )
    benchmark_df = with_conflicting_columns(
        make_benchmark_df(
            spark, [(5, QUESTION), (4, QUESTION), (None, QUESTION), (6, None), (7, "")]
        )
    )
    flagged_df = flag_contamination(docs_df, benchmark_df)
    expected = [(*row, False, 0, None) for row in clean] + [
        (*row, True, 1, 4) for row in contaminated
    ]
    assert rows(
        flagged_df, "doc_id", "text", "contaminated", "n_items", "first_item_id"
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(flagged_df)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert (clean_df.columns, rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        sort_rows(clean),
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_has_no_overlaps(spark, docs, items):
    assert (
        rows(
            drop_contaminated(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        )
        == docs
    )


def test_rejects_masks_that_could_miss_an_overlap():
    OverlapRule(masks=("1111",))
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("11111",))


def test_short_items_allow_one_substitution_and_shortest_require_exact_match(spark):
    items = {
        length: " ".join(f"w{length}n{n}" for n in range(length))
        for length in range(1, 13)
    }
    edits = [
        (length, positions)
        for length in items
        for count in (0, 1, 2)
        for positions in combinations(range(length), count)
    ]
    cases = [
        (length, positions, template)
        for length, positions in edits
        for template in ("{}", "before {} after")
    ]
    texts = [
        template.format(replace_words(items[length], positions))
        for length, positions, template in cases
    ]
    overlaps_df = find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, items.items()),
    )
    expected = [
        (n, length, length - len(positions))
        for n, (length, positions, _) in enumerate(cases)
        if len(positions) <= (length >= 8)
    ]
    assert rows(overlaps_df, "doc_id", "item_id", "matched_words") == expected
