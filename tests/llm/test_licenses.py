"""Test the suffix automaton against brute force, and license scanning on exact, edited and missing notices."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.license_templates import PHRASES, TEMPLATES
from tillhouse.llm.licenses import LicenseScanner, scan_licenses
from tillhouse.llm.suffix_automaton import SuffixAutomaton

MIT = next(text for label, text in TEMPLATES if label == "mit")
LETTERS = st.text("abc", max_size=14)
PHRASE_PARTS = [
    "cc",
    "by",
    "general",
    "public license",
    "license",
    "all rights",
    "reserved",
]
SCANNER = LicenseScanner()


def find_phrase_positions(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    matches = [
        (label, pos)
        for label, phrase in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    ]
    return len(words), sorted(matches)


def scan_notices(text: str) -> list[tuple]:
    return SCANNER.scan(text.encode())[2]


@settings(deadline=None)
@given(st.lists(LETTERS, min_size=1, max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_and_end_positions(templates, text):
    automaton = SuffixAutomaton(templates)
    matches_by_end = {
        end: (length, sorted(automaton.ends[state]))
        for end, state, length in automaton.matching_statistics(text)
    }
    for end in range(1, len(text) + 1):
        longest_match = next(
            text[start:end]
            for start in range(end + 1)
            if any(text[start:end] in template for template in templates)
        )
        expected_ends = [
            (i, pos)
            for i, template in enumerate(templates)
            for pos in range(len(template) + 1)
            if template[:pos].endswith(longest_match)
        ]
        assert matches_by_end.get(end) == (
            (len(longest_match), expected_ends) if longest_match else None
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [*PHRASE_PARTS, "under the gnu", "under the mit", "licensed under"]
        )
    ).map(" ".join)
)
def test_each_phrase_occurrence_is_reported_once(text):
    n_words, phrases, _ = SCANNER.scan(text.encode())
    assert (n_words, sorted(phrases)) == find_phrase_positions(text)


def test_each_template_matches_only_its_own_license():
    for label, text in TEMPLATES:
        assert [
            (notice[0], notice[-1])
            for notice in scan_notices(
                f"{generate_text(1, 10)} {text} {generate_text(2, 10)}"
            )
        ] == [(label, 1.0)]


def test_short_template_is_found_inside_partial_match_of_longer_template():
    assert scan_notices("Licensed under the Apache License, Version 2.0.") == [
        ("apache-2.0", 1, 8, 0, 7, 1.0)
    ]
    scanner = LicenseScanner(
        [("long", "a b c d e f g h i j k l"), ("short", "c d e f")], []
    )
    assert scanner.scan(b"a b c d e f g")[2] == [("short", 2, 6, 0, 4, 1.0)]
    assert scanner.scan(b"d e f g h")[2] == []


def test_edited_notice_in_code_comment_is_chained_into_one_span():
    edited_notice = (
        MIT.replace("any person", "ACME staff and friends")
        .replace("merge, publish", "")
        .replace("\n", "\n * ")
    )
    ((label, start, end, template_start, template_end, coverage),) = scan_notices(
        "int x; /* " + edited_notice + " */ return x;"
    )
    template_length = find_phrase_positions(MIT)[0]
    assert (label, start, end, template_start, template_end) == (
        "mit",
        2,
        2 + find_phrase_positions(edited_notice)[0],
        0,
        template_length,
    )
    assert coverage == (template_length - 4) / template_length


def test_scattered_reordered_or_partial_notices_do_not_match():
    words = MIT.split()
    chunks = [" ".join(words[start : start + 30]) for start in range(0, len(words), 30)]
    assert (
        scan_notices(chunks[0])
        == scan_notices(" ".join(reversed(chunks)))
        == scan_notices(f" {generate_text(1, 50)} ".join(chunks))
        == []
    )
    assert [notice[0] for notice in scan_notices(MIT + " " + MIT)] == ["mit", "mit"]


def test_finds_phrases_in_edge_case_rows(spark):
    long_text = (
        generate_text(1, 9_000)
        + " all rights "
        + "-" * 70_000
        + " reserved "
        + generate_text(2, 9_000)
        + " cc by"
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, "CC-BY cc  by, éCC by; GNU General\nPublic_License. ALL RIGHTS RESERVED"),
        (21, long_text),
    ]
    results = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    actual_phrases = [
        (row.doc_id, str((row.n_words, sorted(map(tuple, row.phrases)))))
        for row in results
    ]
    assert to_multiset(actual_phrases) == to_multiset(
        (doc_id, str(find_phrase_positions(text))) for doc_id, text in rows
    )
    labelled_docs = {
        row.doc_id: (row.labels, row.score)
        for row in results
        if row.labels or row.score
    }
    assert labelled_docs == {
        20: (["cc-by", "gpl", "reserved"], 1.0),
        21: (["cc-by", "reserved"], 1.0),
    }
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir))
    results = queries.license_scan(spark, sample_dir).collect()
    assert len(results) == len(texts)
    for row in results:
        n_words, matches = find_phrase_positions(texts[row.doc_id])
        starts = [start for _, start in matches]
        labels = ",".join(sorted({label for label, _ in matches}))
        assert row[1:6] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )
        assert (
            "mit" in row.labels.split(",")
            or "under the MIT License" not in texts[row.doc_id]
        )


def test_query_labels_every_license_line_in_sample_data(spark, sample_dir):
    labels_by_line = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "All rights reserved.": "reserved",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    }
    texts = dict(read_sample_rows(sample_dir))
    results = queries.license_scan(spark, sample_dir).collect()
    for line, label in labels_by_line.items():
        matching_rows = [row for row in results if line in texts[row.doc_id]]
        assert matching_rows and all(
            label in row.labels.split(",") and row.score == 1 for row in matching_rows
        )
