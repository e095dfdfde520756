"""Test benchmark leak detection against a brute-force comparison of every window with every benchmark item."""

import math
import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.builders import create_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SHARED_PASSAGE,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)

BENCHMARK_ITEMS = [
    (1, SHARED_PASSAGE),
    (1, SHARED_PASSAGE),
    (2, None),
    (3, "?!"),
    (None, "two, WORDS"),
    (5, generate_text("unused", 30)),
]


def create_benchmark_df(spark, items):
    return (
        with_conflicting_columns(create_df(spark, "id bigint, text string", items))
        .drop("item_id")
        .withColumnRenamed("id", "item_id")
    )


def normalise_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def shingle_hashes(text: str) -> list[int]:
    words, hashes = normalise_words(text), []
    for start in range(max(len(words) - 4, bool(words))):
        hashes.append(42)
        for word in words[start : start + 5]:
            hashes[-1] = xxh64_intdigest(word, hashes[-1])
    return hashes


def brute_force_leaks(rows, items, config: MatchConfig) -> list[tuple]:
    items = {item_id: shingle_hashes(text) for item_id, text in items}
    item_freqs = Counter(
        shingle for shingles in items.values() for shingle in set(shingles)
    )
    weights = {
        shingle: math.ceil(1000 / (1 + math.log(count)))
        for shingle, count in item_freqs.items()
    }

    def simhash(features: list[int]) -> int:
        return sum(
            1 << bit
            for bit in range(64)
            if sum(weights[x] * (2 * (x >> bit & 1) - 1) for x in features) > 0
        )

    leaks = []
    for item_id, item_shingles in items.items():
        known_shingles = {
            shingle
            for shingles in items.values()
            if len(shingles) == len(item_shingles)
            for shingle in shingles
        }
        for doc_id, text in rows:
            candidates, doc_shingles = [], shingle_hashes(text)
            for start in (
                start
                for start, shingle in enumerate(doc_shingles)
                if shingle in known_shingles
            ):
                window = [
                    shingle
                    for shingle in doc_shingles[start : start + len(item_shingles)]
                    if shingle in known_shingles
                ]
                similarity = sum(
                    map(
                        weights.get,
                        (Counter(window) & Counter(item_shingles)).elements(),
                    )
                ) / sum(map(weights.get, item_shingles))
                if similarity >= config.similarity:
                    candidates.append(
                        (
                            -similarity,
                            start,
                            (simhash(window) ^ simhash(item_shingles)).bit_count(),
                        )
                    )
            if best_match := min(
                (
                    candidate
                    for candidate in candidates
                    if candidate[2] <= config.radius
                ),
                default=None,
            ):
                leaks.append((doc_id, item_id, -best_match[0], *best_match[1:]))
    return leaks


def build_edited_corpus() -> tuple[list, list]:
    """Return documents and the benchmark items they quote with up to three word edits. Half the items share a prefix."""
    rng = random.Random(0)
    prefix = "which of the following is true of "
    items = [
        (
            item_id,
            prefix * (item_id % 2) + generate_text(item_id, rng.choice([23, 30, 60])),
        )
        for item_id in range(12)
    ]
    items.append((12, "round and round it goes " * 6))
    rows = []
    for doc_id in range(150):
        words = rng.choice(items)[1].split()
        for _ in range(doc_id % 4):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice([[], ["other"], [words[pos], "more"]])
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(-doc_id - 1, doc_id % 50),
                        *words,
                        generate_text(f"end{doc_id}", doc_id % 7),
                    ]
                ),
            )
        )
    return rows, items


@pytest.mark.parametrize("radius", [5, 15])
def test_find_leaks_matches_brute_force(spark, radius):
    rows, items = build_edited_corpus()
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        MatchConfig(radius=radius),
    )
    assert to_multiset(leaks_df) == to_multiset(
        brute_force_leaks(rows, items, MatchConfig(radius=radius))
    )


def test_default_radius_has_high_recall():
    default_leaks, all_leaks = (
        brute_force_leaks(*build_edited_corpus(), config)
        for config in (MatchConfig(), MatchConfig(radius=64))
    )
    assert len(all_leaks) > 60 and len(default_leaks) >= 0.98 * len(all_leaks)


def test_flags_and_drops_contaminated_edge_case_rows_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    reformatted_passage = " ".join(
        f"**{word.capitalize()}**!!" if word.isascii() else word
        for word in SHARED_PASSAGE.split()
    )
    extra_rows = [
        (20, reformatted_passage),
        (20, reformatted_passage),
        (20, generate_text(20, 30)),
        (None, SHARED_PASSAGE),
        (21, "two words and some more"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_rows])
    )
    contaminated_texts = (reformatted_passage, "Two Words", "two words and some more")
    contaminated_rows = [
        row
        for row in [*EDGE_CASE_ROWS, *extra_rows]
        if SHARED_PASSAGE in (row[1] or "") or row[1] in contaminated_texts
    ]
    flagged_rows = flag_contaminated(
        documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).collect()
    assert to_multiset(
        row[:2] for row in flagged_rows if row.contaminated
    ) == to_multiset(contaminated_rows)
    assert {(row.item_id, row.n_items, row.similarity) for row in flagged_rows} == {
        (1, 1, 1),
        (None, 1, 1),
        (None, 0, 0),
    }
    clean_df = drop_contaminated(
        documents_df, create_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert clean_df.columns == documents_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        [*EDGE_CASE_ROWS, *extra_rows]
    ) - to_multiset(contaminated_rows)


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(spark):
    words = "one two three four five".split()
    items = [(length, " ".join(words[:length])) for length in range(1, 6)]
    rows = [
        (1, "a b c One, two three four five d"),
        (2, "a b c d e f one two"),
        (3, "two three four a b"),
        (4, "one"),
    ]
    leaks_df = find_leaks(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        MatchConfig(radius=0),
    )
    expected_matches = [
        *((1, item_id, 3) for item_id, _ in items),
        (2, 1, 6),
        (2, 2, 6),
        (4, 1, 0),
    ]
    assert to_multiset(leaks_df) == to_multiset(
        (doc_id, item_id, 1.0, start, 0) for doc_id, item_id, start in expected_matches
    )


def test_handles_empty_inputs(spark):
    assert drop_contaminated(
        create_documents_df(spark, EDGE_CASE_ROWS), create_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()


def test_query_flags_only_sample_documents_containing_a_benchmark_item(
    spark, sample_dir
):
    items = [
        " ".join(normalise_words(text))
        for _, text in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        doc_id: " ".join(normalise_words(text))
        for doc_id, text in read_sample_rows(sample_dir)
    }
    result_df = queries.benchmark_decontamination(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
