"""Test suffix arrays, longest common prefix (LCP) arrays and byte-level deduplication against brute force."""

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
)
from tillhouse.llm import queries
from tillhouse.llm.suffix_arrays import build_lcp_array, build_suffix_array
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

BYTE_FRAGMENTS = st.sampled_from(
    [b"\x00", b"a", b"ab", b"\xff", b"abcab" * 9, b"\x00" * 20]
)


def brute_force_dedup(rows, length: int) -> list[tuple]:
    """Return (doc_id, remaining bytes, removed byte count, removed span count) for each row."""
    encoded_texts = {row: (row[1] or "").encode() for row in corpora.sort_by_id(rows)}
    results = {}
    for (row, text), removed_positions in zip(
        encoded_texts.items(),
        corpora.find_repeated_positions(encoded_texts.values(), length),
    ):
        kept_bytes = (
            bytes(byte for pos, byte in enumerate(text) if pos not in removed_positions)
            if removed_positions
            else text
        )
        results[row] = (
            row[0],
            kept_bytes,
            len(removed_positions),
            sum(pos - 1 not in removed_positions for pos in removed_positions),
        )
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, length: int, **size_options: int) -> None:
    actual = remove_repeated_bytes(
        corpora.with_conflicting_columns(create_documents_df(spark, rows)),
        length,
        **size_options,
    ).collect()
    assert to_multiset(
        (
            row.doc_id,
            row.kept_bytes,
            sum(end - start for start, end in row.removed_spans),
            len(row.removed_spans),
        )
        for row in actual
    ) == to_multiset(brute_force_dedup(rows, length))
    assert all(row.removed_spans or (row.doc_id, row.text) in rows for row in actual)


@settings(deadline=None)
@given(st.lists(BYTE_FRAGMENTS, max_size=40).map(b"".join), st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    suffix_array = build_suffix_array(text, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(text, suffix_array, depth).tolist() == expected


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1}], ids=["large shards", "a shard per passage"]
)
def test_matches_brute_force_on_edge_cases(spark, sizes):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, 100, **sizes)


@pytest.mark.parametrize("length", [1, 14])
def test_handles_dense_overlaps_across_many_shards(spark, length):
    rng = random.Random(length)
    rows = [
        (doc_id, "".join(rng.choices("a\0", k=rng.randint(0, 90))))
        for doc_id in range(120)
    ]
    assert_matches_brute_force(spark, rows, length, shard_bytes=300)


def test_deduplicates_line_shared_by_all_documents_across_buckets(spark):
    shared_line = generate_text("common", 11)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 70, 12)} {shared_line} {generate_text(-(doc_id % 9), 12)}",
        )
        for doc_id in range(200)
    ]
    assert_matches_brute_force(
        spark, rows, 100, shard_bytes=2_000, bucket_bytes=100_000
    )


def test_match_requires_min_length_within_one_document(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=100))
    rows = [
        (1, text[:50]),
        (2, text[50:]),
        (3, f"<{text}>"),
        (4, f"({text[:99]})"),
        (5, f"[{text}]"),
    ]
    actual_df = remove_repeated_bytes(create_documents_df(spark, rows, 1)).select(
        "doc_id", "text"
    )
    assert to_multiset(actual_df) == to_multiset([*rows[:4], (5, "[]")])


def test_splitting_multibyte_character_leaves_valid_utf8_text(spark):
    row = (
        remove_repeated_bytes(
            create_documents_df(spark, [(1, "abcdé"), (2, "xabcdèy")]), 5
        )
        .filter("doc_id = 2")
        .first()
    )
    assert (row.kept_bytes, row.text) == (b"x\xa8y", "xy")


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 100)


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    assert to_multiset(queries.suffix_array_dedup(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            len(kept_bytes) + n_removed_bytes,
            n_removed_bytes,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, kept_bytes, n_removed_bytes, n_spans in brute_force_dedup(
            read_sample_rows(sample_dir), 100
        )
    )
