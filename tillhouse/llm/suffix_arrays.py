"""Build suffix and longest common prefix (LCP) arrays for a text shard, and merge sorted runs of suffixes.

Only the first ``depth`` bytes of a suffix are significant. Text is treated as right-padded with zero bytes.
"""

from typing import NamedTuple, Self

import numpy as np

from tillhouse.llm.arrays import run_starts

# Two ranks and a position are packed into one 63-bit sort key, which limits the shard size.
_BITS = 21
MAX_TEXT_BYTES = (1 << _BITS) - 1

_INITIAL_PREFIX_BYTES = 5
_LANE_BYTES = 128


def _uint64_windows(text: bytes, padding: int, byte_order: str) -> np.ndarray:
    """Return overlapping 8-byte integers, one per text position and for ``padding`` positions past the end."""
    return np.ndarray(
        len(text) + padding, f"{byte_order}u8", text + bytes(padding + 8), strides=(1,)
    )


def build_suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Return text positions sorted by suffix, using prefix doubling (Larsson and Sadakane, 2007).

    Each pass extends the sorted prefix from ``h`` to ``2h`` bytes using the rank of the suffix ``h`` bytes ahead.
    Only groups that still contain ties are sorted again.
    """
    if len(text) > MAX_TEXT_BYTES:
        raise ValueError(f"A shard has at most {MAX_TEXT_BYTES} bytes.")
    suffix_array = np.empty(len(text), np.int64)
    rank = np.zeros(len(text) + depth, np.int32)
    indices = np.arange(len(text))
    keys = (_uint64_windows(text, 0, ">") >> 64 - 8 * _INITIAL_PREFIX_BYTES).astype(
        np.int64
    ) << _BITS | indices
    prefix_length = _INITIAL_PREFIX_BYTES
    while True:
        keys.sort()
        suffix_array[indices] = suffixes = keys & MAX_TEXT_BYTES
        is_group_start = run_starts(keys >> _BITS)
        unsorted = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if prefix_length >= depth or not len(unsorted):
            return suffix_array
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        )
        indices = indices[unsorted]
        suffixes = suffixes[unsorted]
        keys = (
            group_ranks[unsorted] << _BITS | rank[suffixes + prefix_length]
        ) << _BITS | suffixes
        prefix_length *= 2


def build_lcp_array(text: bytes, suffix_array: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's LCP with its predecessor in ``suffix_array``, capped at ``depth`` bytes (Kasai et al., 2001).

    In text order, the LCP drops by at most one per position, so comparison resumes from that lower bound. The text is
    split into lanes that are scanned together as a vector. Suffixes that match to the full depth may be in any order,
    so after such a match the bound holds only if both suffixes of the pair advance by one byte.
    """
    windows = _uint64_windows(text, depth + 1, "<")
    predecessor = np.empty(len(text), np.int64)
    predecessor[suffix_array] = np.append(len(text), suffix_array[:-1])[: len(text)]
    lcp = np.zeros(len(text), np.int32)
    for step in range(min(_LANE_BYTES, len(text))):
        positions = np.arange(step, len(text), _LANE_BYTES)
        pred_positions = predecessor[positions]
        match_lengths = np.zeros(len(positions), np.int64)
        if step:
            prev_lcp = lcp[positions - 1]
            match_lengths += np.maximum(prev_lcp - 1, 0) * (
                (prev_lcp < depth) | (predecessor[positions - 1] + 1 == pred_positions)
            )
        lanes = np.arange(len(positions))
        while len(lanes):
            diff_bits = (
                windows[positions[lanes] + match_lengths[lanes]]
                ^ windows[pred_positions[lanes] + match_lengths[lanes]]
            )
            match_lengths[lanes] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
            lanes = lanes[(diff_bits == 0) & (match_lengths[lanes] < depth)]
        lcp[positions] = np.minimum(match_lengths, depth)
    return np.append(0, lcp[suffix_array[1:]])[: len(text)]


class SortedRun(NamedTuple):
    """Distinct fixed-length strings in ascending order, each with the position of its first occurrence."""

    strings: np.ndarray
    places: np.ndarray

    def merge(self, other: Self) -> tuple[Self, np.ndarray]:
        """Return the union of two runs, and the later position of each string present in both.

        Strings from the shorter run are looked up in the longer one by binary search.
        """
        shorter, longer = sorted((self, other), key=lambda run: len(run.strings))
        insert_indices = np.searchsorted(longer.strings, shorter.strings)
        in_both = (
            longer.strings[np.minimum(insert_indices, len(longer.strings) - 1)]
            == shorter.strings
        )
        longer_positions = longer.places[insert_indices[in_both]]
        shorter_positions = shorter.places[in_both]
        first_diff_col = (longer_positions != shorter_positions).argmax(
            axis=1, keepdims=True
        )
        longer_is_first = np.take_along_axis(
            longer_positions < shorter_positions, first_diff_col, axis=1
        )
        positions = longer.places.copy()
        positions[insert_indices[in_both]] = np.where(
            longer_is_first, longer_positions, shorter_positions
        )

        new_indices = np.flatnonzero(~in_both)
        order = np.insert(
            np.arange(len(positions)),
            insert_indices[new_indices],
            len(positions) + new_indices,
        )
        strings = np.concatenate([longer.strings, shorter.strings])
        positions = np.concatenate([positions, shorter.places])
        return SortedRun(strings.take(order), positions.take(order, axis=0)), np.where(
            longer_is_first, shorter_positions, longer_positions
        )
