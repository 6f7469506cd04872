"""Test substring deduplication against a brute-force sliding-window implementation."""

import random

import pytest

from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from vaultmart.llm.repeats import Winnowing, remove_repeats

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_remove_repeats(rows, window_size):
    first_id_by_window, result = {}, []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        doc_words, removed_positions = words(text), set()
        for start in range(len(doc_words) - window_size + 1):
            if (
                first_id_by_window.setdefault(
                    tuple(doc_words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window_size))
        deduped_text = " ".join(
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        )
        result.append((doc_id, len(doc_words), len(removed_positions), deduped_text))
    return sorted(result)


@pytest.mark.parametrize(
    ("letters", "winnowing"),
    [("ab", Winnowing()), ("abcd", Winnowing(6, 1)), ("abcde", Winnowing(5, 5))],
)
def test_matches_brute_force_on_small_vocabularies(
    spark, as_if_large, letters, winnowing
):
    rng = random.Random(len(letters))
    rows = [
        (rng.randrange(100), " ".join(rng.choices(letters, k=rng.randrange(90))))
        for _ in range(120)
    ]
    rows += rows[:10]
    result_df = remove_repeats(documents(spark, rows), winnowing)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == reference_remove_repeats(
        rows, winnowing.min_words
    )


def test_duplicate_spans_are_maximal_and_at_least_thirteen_words(spark):
    source_words = words(generate_text(1, 100))
    rows = [
        (1, " ".join(source_words)),
        (
            2,
            "\n".join(
                [
                    "x",
                    *source_words[:12],
                    "y",
                    *source_words[20:33],
                    "z",
                    *source_words[40:],
                ]
            ),
        ),
    ]
    result_row = remove_repeats(documents(spark, rows)).filter("doc_id = 2").first()
    assert [tuple(span) for span in result_row.repeats] == [(14, 27), (28, 88)]
    assert result_row.kept_text == " ".join(["x", *source_words[:12], "y", "z"])


def test_detects_duplicate_passage_when_earlier_document_shares_only_anchors(spark):
    passage = words(generate_text(2, 13))
    fragments = " gap ".join(" ".join(passage[i : i + 6]) for i in range(8))
    rows = [(1, fragments), (2, " ".join(passage)), (3, " ".join(passage))]
    result_df = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (3, 13),
    ]


def test_handles_edge_case_long_and_repetitive_texts_and_common_passage(spark):
    long_text = generate_text(3, 150_000)
    common_passage = generate_text(4, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(EDGE_CASE_TEXTS[1:])] * 2,
        "la " * 500,
        "la " * 20,
    ]
    texts += [long_text, long_text.replace(" w77", " changed w77")]
    texts += [
        f"{generate_text(n, 9)} {common_passage} {generate_text(-n - 999, 9)}"
        for n in range(10, 300)
    ]
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows)), *RESULT_COLUMNS
    ) == reference_remove_repeats(rows, 13)


def test_handles_null_ids_extra_columns_and_empty_input(spark):
    text = generate_text(5, 20)
    docs = with_conflicting_columns(
        documents(spark, [(None, text), (1, text), (2, text)])
    )
    result_df = remove_repeats(docs)
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (None, 0),
        (1, 0),
        (2, 20),
    ]
    assert tuple(result_df.first()[3 : 3 + len(CONFLICTING_COLUMNS)]) == tuple(
        CONFLICTING_COLUMNS
    )
    assert remove_repeats(result_df).columns == result_df.columns
    assert remove_repeats(docs.limit(0)).count() == 0
