"""A generalised suffix automaton that recognises every substring of a set of token sequences."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import accumulate

Window = tuple[int, frozenset]


class SuffixAutomaton:
    """A linear-space suffix automaton. Each state represents the substrings that share a set of end positions.

    Stored in flat arrays, with each state's transitions sorted by token, so that a task can hold many automata.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        builder = _AutomatonBuilder(sequences)
        self._link = array("i", builder.link)
        self._longest = array("i", builder.longest)
        self._bounds = array("i", accumulate(map(len, builder.moves), initial=0))
        self._tokens = array(
            "i",
            (token for transitions in builder.moves for token in sorted(transitions)),
        )
        self._targets = array(
            "i",
            (
                transitions[token]
                for transitions in builder.moves
                for token in sorted(transitions)
            ),
        )

    def matches(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        state = length = 0
        for token in tokens:
            while not (target := self._move(state, token)) and state:
                state = self._link[state]
                length = self._longest[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def windows(
        self, labelled_sequences: Iterable[tuple[Hashable, Sequence[int], int]]
    ) -> list[tuple[Window, ...]]:
        """Return, for each state, the `(width, labels)` of the windows that are suffixes of its substrings.

        A window applies only to matches at least `width` tokens long. Each item in `labelled_sequences` holds a label,
        one of the automaton's sequences, and its sliding window width. States with equal windows share one object.
        """
        state_labels: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for label, sequence, width in labelled_sequences:
            state = 0
            for prefix_length, token in enumerate(sequence, 1):
                state = self._move(state, token)
                while self._longest[self._link[state]] >= width:
                    state = self._link[state]
                if prefix_length >= width:
                    state_labels[state][width].add(label)
        state_windows = [()] * len(self._link)
        interned = {}
        for state in sorted(
            range(1, len(state_windows)), key=self._longest.__getitem__
        ):
            direct_windows = tuple(
                (width, frozenset(labels))
                for width, labels in state_labels.pop(state, {}).items()
            )
            windows = state_windows[self._link[state]] + direct_windows
            state_windows[state] = interned.setdefault(windows, windows)
        return state_windows

    def _move(self, state: int, token: int) -> int:
        """Return the state reached from `state` on `token`, or 0 (the initial state) if there is no transition."""
        end = self._bounds[state + 1]
        index = bisect_left(self._tokens, token, self._bounds[state], end)
        return (
            self._targets[index] if index < end and self._tokens[index] == token else 0
        )


class _AutomatonBuilder:
    """Builds each state's transitions (`moves`), suffix `link` and maximum substring length (`longest`)."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add_state({}, 0, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
