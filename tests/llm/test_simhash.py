"""Test SimHash fingerprints against a reference implementation, and the trie join against all-pairs comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.hamming import spanning_links
from tillhouse.llm.runtime import distribute_library
from tillhouse.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if left not in components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_components(fingerprints, budget: int) -> dict[int, frozenset]:
    return find_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and (a ^ b).bit_count() <= budget
        ),
    )


def expected_components(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force_components(
        {fingerprint for _, fingerprint in fingerprints}, 4
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in sorted(
            (row for row in fingerprints if row[0] is not None), reverse=True
        )
    }
    return [
        (doc_id, fingerprint, min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize(
    ("budget", "tuning"),
    [(4, {}), (4, {"trie_leaves": 8}), (2, {"exact_blocks": 1}), (0, {})],
)
def test_spanning_links_match_brute_force_components(spark, budget, tuning):
    rng, fingerprints = random.Random(budget), {0, 2**63, 2**63 - 1, 2**64 - 1}
    for cluster_size in [300] + [6] * 100:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(range(64), rng.randint(1, 4)) for _ in range(cluster_size)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    signed_df = create_df(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    distribute_library(spark)
    edges = [
        (left % 2**64, right % 2**64)
        for left, right in spanning_links(signed_df, budget, **tuning).collect()
    ]
    assert find_components(fingerprints, edges) == brute_force_components(
        fingerprints, budget
    )


def test_groups_and_drops_near_duplicates_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, generate_text(30, 900)),
        (31, generate_text(30, 900) + " appendix"),
        (32, "TWO\twords"),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in find_near_duplicate_groups(
            docs_df
        ).collect()
    ]
    assert to_multiset(actual) == to_multiset(expected_components(rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    duplicate_rows = [
        row
        for row in rows
        if row[0] in (2, 3, 10, 31, 32)
        or row in ((None, None), (None, generate_text(9, 90)))
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        set(rows) - set(duplicate_rows)
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_on_sample(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_components(
            read_sample_rows(sample_dir)
        )
    ]
    assert to_multiset(queries.simhash_near_dedup(spark, sample_dir)) == to_multiset(
        expected
    )
