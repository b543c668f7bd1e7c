"""Fuzzy matching of lexicon terms in text.

The Levenshtein automata for all terms share one trie. An NFA position is a trie node with the edit
count needed to reach it. Sets of positions are lazily converted to DFA states, and matching steps
through the transition table vectorised across all words.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Marks a term as a stem, which matches any longer word with that prefix.
STEM_SUFFIX = "-"
# Minimum term lengths for allowing one and two edits, respectively.
_EDIT_LENGTH_THRESHOLDS = (5, 9)
# The DFA cache is reset above this many states. Rebuilding takes time but does not affect results.
_MAX_STATES = 200_000
_UNKNOWN, _DEAD, _START = -1, 0, 1
_NO_TERM = (-1, -1)

# (trie node, symbol needed to complete a pending transposition or 0 if none)
_Position = tuple[int, int]
# (edit distance, term index)
_Match = tuple[int, int]


class Matches(NamedTuple):
    """Parallel arrays of match offsets (``start``, ``end``), ``term`` index and edit distance."""

    start: np.ndarray
    end: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def allowed_edits(term: str) -> int:
    return sum(
        len(term.removesuffix(STEM_SUFFIX)) >= length
        for length in _EDIT_LENGTH_THRESHOLDS
    )


class LexiconAutomaton:
    """Match words to the term with the smallest edit distance, breaking ties by lexicon order.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. Phrases
    of ``n_words`` words are matched against every sliding window of that many words.
    """

    def __init__(self, terms: Sequence[str], n_words: int = 1):
        self.n_words = n_words
        alphabet = sorted(
            {char for term in terms for char in term.removesuffix(STEM_SUFFIX)}
        )
        # Characters that do not appear in any term map to symbol 0.
        self.symbols = np.zeros(2**16, np.uint16)
        self.symbols[[ord(char) for char in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.alphabet_size = len(alphabet) + 1

        self.children: list[dict[int, int]] = [{}]
        self.budget = [max(map(allowed_edits, terms), default=0)]
        self.words: dict[int, tuple[int, int]] = {}
        self.stems: dict[int, tuple[int, int]] = {}
        for term_index, term in enumerate(terms):
            node = 0
            for char in term.removesuffix(STEM_SUFFIX):
                symbol = int(self.symbols[ord(char)])
                node = self.children[node].setdefault(symbol, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.budget.append(0)
                self.budget[node] = max(self.budget[node], allowed_edits(term))
            terminals = self.stems if term.endswith(STEM_SUFFIX) else self.words
            terminals.setdefault(node, (allowed_edits(term), term_index))
        self._start_afresh()

    def find(self, code_points: np.ndarray) -> Matches:
        """Find lexicon matches in an array of code points, splitting words on spaces only."""
        if len(self.states) > _MAX_STATES:
            self._start_afresh()
        boundaries = np.flatnonzero(
            np.diff(code_points != ord(" "), prepend=False, append=False)
        )
        ends = boundaries[2 * self.n_words - 1 :: 2]
        starts = boundaries[: 2 * len(ends) : 2]
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            states = self._advance(states, self.symbols[code_points[offsets]])
            offsets = offsets + 1
            at_end = offsets == ends[word_indices]
            final_states[word_indices[at_end]] = states[at_end]
            active = np.flatnonzero(~at_end & (states != _DEAD))
            word_indices = word_indices[active]
            offsets = offsets[active]
            states = states[active]
        matched = np.flatnonzero(self.verdicts[final_states, 1] >= 0)
        edits, term_indices = self.verdicts[final_states[matched]].T
        return Matches(starts[matched], ends[matched], term_indices, edits)

    def _start_afresh(self) -> None:
        self.states: list[tuple[frozenset, _Match | None]] = []
        self.numbers: dict[tuple, int] = {}
        self.table = np.full((2, self.alphabet_size), _UNKNOWN, np.int32)
        self.verdicts = np.full((2, 2), _UNKNOWN, np.int32)
        self._state({}, None)
        self._state(self._with_deletions([((0, 0), 0)]), None)

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        transitions = states * self.alphabet_size + symbols
        next_states = self.table.take(transitions)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for transition in np.unique(transitions[cache_misses]).tolist():
            state, symbol = divmod(transition, self.alphabet_size)
            next_state = self._step(state, symbol)
            self.table[state, symbol] = next_state
        next_states[cache_misses] = self.table.take(transitions[cache_misses])
        return next_states

    def _step(self, state: int, symbol: int) -> int:
        positions, stem_match = self.states[state]
        next_positions = []
        for (node, pending_symbol), edits in positions:
            if pending_symbol:
                if pending_symbol == symbol:
                    next_positions.append(((node, 0), edits))
                continue
            next_positions.append(((node, 0), edits + 1))
            for expected, child in self.children[node].items():
                next_positions.append(((child, 0), edits + (expected != symbol)))
                if symbol in self.children[child]:
                    next_positions.append(
                        ((self.children[child][symbol], expected), edits + 1)
                    )
        return self._state(
            self._with_deletions(next_positions),
            _select_best_match(positions, self.stems, stem_match),
        )

    def _with_deletions(
        self, stack: list[tuple[_Position, int]]
    ) -> dict[_Position, int]:
        positions: dict[_Position, int] = {}
        while stack:
            (node, pending_symbol), edits = stack.pop()
            if edits < positions.get((node, pending_symbol), self.budget[node] + 1):
                positions[node, pending_symbol] = edits
                if not pending_symbol:
                    stack += [
                        ((child, 0), edits + 1)
                        for child in self.children[node].values()
                    ]
        return positions

    def _state(self, positions: dict[_Position, int], stem_match: _Match | None) -> int:
        """Get or create the DFA state id for ``positions`` and the best stem match so far."""
        key = (frozenset(positions.items()), stem_match)
        if key not in self.numbers:
            if len(self.states) == len(self.table):
                self.table, self.verdicts = (
                    np.vstack([array, np.full_like(array, _UNKNOWN)])
                    for array in (self.table, self.verdicts)
                )
            self.numbers[key] = len(self.states)
            self.verdicts[len(self.states)] = (
                _select_best_match(positions.items(), self.words, stem_match)
                or _NO_TERM
            )
            self.states.append(key)
        return self.numbers[key]


def _select_best_match(
    positions: Iterable[tuple[_Position, int]],
    terminals: dict[int, tuple[int, int]],
    current_best: _Match | None,
) -> _Match | None:
    """Return the best match. ``terminals`` maps terminal nodes to (allowed edits, term index)."""
    candidates = [
        (edits, terminals[node][1])
        for (node, pending_symbol), edits in positions
        if node in terminals and not pending_symbol and edits <= terminals[node][0]
    ]
    return min(filter(None, [current_best, *candidates]), default=None)
