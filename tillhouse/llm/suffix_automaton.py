"""Generalized suffix automaton that accepts every substring of a set of token sequences (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same set of end positions. There are at most two states per token."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        #: For each state, the sequence index and exclusive end offset of every occurrence of its substrings.
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_index, sequence in enumerate(sequences):
            for end, state, _ in self.matching_statistics(sequence):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((sequence_index, end))

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield a state and its suffix link ancestors, excluding the root."""
        while state > 0:
            yield state
            state = self._link[state]

    def suffix_ends(self, state: int, min_length: int) -> list[tuple[int, int, int]]:
        """Return the ``ends`` of a state's suffixes of at least ``min_length`` tokens, each with its longest match length."""
        lengths: dict[tuple[int, int], int] = {}
        for suffix in self.suffixes(state):
            if self._longest[suffix] < min_length:
                break
            for position in self.ends[suffix]:
                lengths.setdefault(position, self._longest[suffix])
        return [(*position, length) for position, length in lengths.items()]

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _exact_target(self, state: int, token: bytes) -> int:
        """Return the transition target for ``token``, cloning it if it also represents longer substrings."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _extend(self, state: int, token: bytes) -> int:
        if token in self._moves[state]:
            return self._exact_target(state, token)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def matching_statistics(
        self, tokens: Iterable[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the exclusive end offset, state and length of the longest match ending at each in-vocabulary token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[0]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length = length + 1
            yield end, state, length
