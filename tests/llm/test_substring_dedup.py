"""Test word-level substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_by_id,
    find_repeated_positions,
    split_words,
    with_conflicting_columns,
)
from tillhouse.llm import queries, substring_dedup
from tillhouse.llm.arrays import window_hashes
from tillhouse.llm.substring_dedup import remove_repeated_windows
from tillhouse.sql_definitions import build_sql_statement


def assert_matches_brute_force(spark, rows, window: int) -> None:
    distinct_rows = sort_by_id(list(dict.fromkeys(rows)))
    removed_positions = dict(
        zip(
            distinct_rows,
            find_repeated_positions(
                (tuple(split_words(text)) for _, text in distinct_rows), window
            ),
        )
    )
    expected = [
        (
            row[0],
            [
                word
                for pos, word in enumerate(split_words(row[1]))
                if pos not in removed_positions[row]
            ],
            removed_positions[row],
        )
        for row in rows
    ]
    actual = remove_repeated_windows(
        with_conflicting_columns(create_documents_df(spark, rows)), window
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        expected.remove(
            (
                row.doc_id,
                split_words(row.text),
                {pos for span in row.removed_spans for pos in range(*span)},
            )
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed_spans, row.removed_spans[1:])
        )
        assert row.spans == "spans" and (
            row.removed_spans or (row.doc_id, row.text) in rows
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1), max_size=40),
    st.integers(1, 25),
    st.sampled_from([None, 2**31 - 1]),
)
def test_window_hashes_match_polynomial_hash(values, width, prime):
    windows = [
        values[start : start + width] for start in range(len(values) - width + 1)
    ]
    expected = [
        sum(x * 48271**power for power, x in enumerate(window[::-1])) % (prime or 2**64)
        for window in windows
    ]
    assert (
        window_hashes(np.array(values, np.uint64), width, 48271, prime).tolist()
        == expected
    )


def test_matches_brute_force_on_edge_cases(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 20)


def test_handles_more_buckets_than_windows_per_document(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "buckets_for", lambda *_: 500)
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 20)


@pytest.mark.parametrize("window", [1, 9])
def test_handles_dense_overlaps_and_skewed_duplicates(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(300)]
    rows = [
        (doc_id, texts[doc_id] if doc_id % 3 else "b a " * 20) for doc_id in range(300)
    ]
    assert_matches_brute_force(spark, rows, window)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_documents_df(spark, [(1, "a b c"), (2, " x\ta  b\nc\n\ny  z ")])
    assert (
        remove_repeated_windows(docs_df, 3).filter("doc_id = 2").first().text
        == " x\ty  z "
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 20)


def test_query_matches_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, sample_dir),
        build_sql_statement("substring_dedup"),
        sample_dir,
    )
