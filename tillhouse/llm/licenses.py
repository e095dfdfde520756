"""Detect licence notices in documents, even when they are reflowed, commented out or lightly edited.

All phrases and templates are compiled into one suffix automaton. A single pass over a document finds the longest
match ending at each word, and suffix links give the shorter matches at other template positions. Sufficiently long
matches that appear in the same order in the document and a template are chained, and a chain that meets the coverage
threshold is reported as a notice. The cost scales with the text and its matches, not with the number of templates.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import batch_by_size, iter_rows
from tillhouse.llm.corpus import encode_utf8, iter_word_blocks
from tillhouse.llm.license_templates import PHRASES, TEMPLATES
from tillhouse.llm.runtime import distribute_library
from tillhouse.llm.suffix_automaton import SuffixAutomaton

_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20
    for byte in bytes(range(256)).lower()
)

_POSITION_FIELDS = [
    (name, pa.int64()) for name in ("start", "end", "template_start", "template_end")
]
_FINDINGS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "phrases": pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])),
        "notices": pa.list_(
            pa.struct(
                [("label", pa.string()), *_POSITION_FIELDS, ("coverage", pa.float64())]
            )
        ),
    }
)


class _MatchChain(NamedTuple):
    """One or more chained matches, with the matched word count and half-open spans in the document and template."""

    covered: int
    start: int
    end: int
    template_start: int
    template_end: int


class LicenseScanner:
    """Scans a text for labelled phrases and templates.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased. A template match has
    at least ``min_match`` words. Matches are chained across gaps of at most ``max_gap`` document words. A notice must
    cover at least ``min_coverage`` of its template, or all of it if the template is too short to contain two matches.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        phrases: Sequence[tuple[str, str]] = PHRASES,
        min_match: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.7,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._labels = [label for label, _ in (*templates, *phrases)]
        patterns = [
            text.encode().translate(_CASE_FOLD_TABLE).split()
            for _, text in (*templates, *phrases)
        ]
        self._sizes = [len(pattern) for pattern in patterns]
        if (
            not all(self._sizes)
            or min(self._sizes[: len(templates)], default=min_match) < min_match
        ):
            raise ValueError(
                f"A phrase needs a word, and a template at least {min_match}."
            )
        self._automaton = SuffixAutomaton(patterns)
        ends = self._automaton.ends
        self._template_ends = [
            [
                position
                for position in self._automaton.suffix_ends(state, min_match)
                if position[0] < len(templates)
            ]
            for state in range(len(ends))
        ]
        phrases_by_state = defaultdict(list)
        for pattern_id in range(len(templates), len(patterns)):
            *_, (_, state, _) = self._automaton.matching_statistics(
                patterns[pattern_id]
            )
            phrases_by_state[state].append(pattern_id)
        self._whole_phrases = [
            [
                pattern_id
                for suffix in self._automaton.suffixes(state)
                for pattern_id in phrases_by_state[suffix]
            ]
            for state in range(len(ends))
        ]

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, the label and start of each phrase match, and the notices found in ``text``."""
        block_sizes = []

        def iter_blocks() -> Iterator[list[bytes]]:
            for _, words in iter_word_blocks(text.translate(_CASE_FOLD_TABLE)):
                block_sizes.append(len(words))
                yield words

        phrases, longest_by_start = [], {}
        for end, state, length in self._automaton.matching_statistics(
            chain.from_iterable(iter_blocks())
        ):
            for pattern_id in self._whole_phrases[state]:
                if length >= self._sizes[pattern_id]:
                    phrases.append(
                        (self._labels[pattern_id], end - self._sizes[pattern_id])
                    )
            if length >= self._min_match:
                for pattern_id, template_end, max_length in self._template_ends[state]:
                    match_length = min(length, max_length)
                    longest_by_start[
                        pattern_id, end - match_length, template_end - match_length
                    ] = match_length
        matches = defaultdict(list)
        for (pattern_id, start, template_start), length in longest_by_start.items():
            matches[pattern_id].append(
                _MatchChain(
                    length,
                    start,
                    start + length,
                    template_start,
                    template_start + length,
                )
            )
        return (
            sum(block_sizes),
            phrases,
            self._notices(matches, sum(block_sizes)) if matches else [],
        )

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match of one template. Overlapping words count once."""
        chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda match: match.end):
            best = match
            for previous in reversed(chains):
                if match.start - previous.end > self._max_gap:
                    break
                gain = min(
                    match.covered,
                    match.end - previous.end,
                    match.template_end - previous.template_end,
                )
                if gain > 0 and previous.covered + gain > best.covered:
                    best = match._replace(
                        covered=previous.covered + gain,
                        start=previous.start,
                        template_start=previous.template_start,
                    )
            chains.append(best)
        return chains

    def _notices(
        self, matches: dict[int, list[_MatchChain]], n_words: int
    ) -> list[tuple]:
        """Return the chains that meet the coverage threshold as non-overlapping notices.

        When chains overlap, as they do for related licences, keep the one with the most matched words.
        """
        candidates = [
            (
                -candidate.covered,
                self._sizes[pattern_id],
                self._labels[pattern_id],
                candidate,
            )
            for pattern_id in matches
            for candidate in self._chains(matches[pattern_id])
        ]
        notices, occupied = [], bytearray(n_words)
        for _, template_size, label, candidate in sorted(candidates):
            threshold = (
                self._min_coverage if template_size >= 2 * self._min_match else 1
            )
            if (
                candidate.covered / template_size >= threshold
                and 1 not in occupied[candidate.start : candidate.end]
            ):
                occupied[candidate.start : candidate.end] = b"\1" * (
                    candidate.end - candidate.start
                )
                notices.append(
                    (label, *candidate[1:], candidate.covered / template_size)
                )
        return sorted(notices, key=lambda notice: notice[1])


def scan_licenses(
    documents: DataFrame, scanner: LicenseScanner | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the detected ``phrases`` and ``notices`` for each row, including duplicates.

    Positions are zero-based word offsets. ``labels`` holds the sorted distinct labels of the phrases and notices.
    ``score`` is the highest coverage: 1 if any phrase matches, and 0 if nothing matches, as with null or empty text.
    No shuffle is required.
    """
    distribute_library(documents.sparkSession)
    scanner = scanner or LicenseScanner()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        findings = (
            (doc_id, *scanner.scan(text)) for doc_id, text in iter_rows(batches)
        )
        for rows in batch_by_size(
            findings, lambda row: 1 + len(row[2]) + len(row[3]), 10_000
        ):
            yield pa.record_batch(list(zip(*rows)), _FINDINGS_SCHEMA)

    texts = documents.select(
        F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        scan_partition, from_arrow_schema(_FINDINGS_SCHEMA)
    ).withColumns(
        {
            "labels": F.sort_array(F.array_union("phrases.label", "notices.label")),
            "score": F.expr(
                "if(size(phrases) > 0, 1D, coalesce(array_max(notices.coverage), 0D))"
            ),
        }
    )
