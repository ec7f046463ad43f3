"""A generalized suffix automaton (Blumer et al., 1985) over the words of multiple test items.

The automaton is built incrementally and then stored in flat arrays, so it scales to millions of words and
tasks can deserialize it with a memory copy. Words are zero-based IDs; -1 marks an out-of-vocabulary word.
"""

from array import array
from collections.abc import Sequence
from itertools import accumulate, chain

import numpy as np

from tillwright.llm.batches import concat_ranges, iter_weighted_slices

# No transition leads to the root, so it doubles as the "no such state" sentinel.
_ROOT = 0
# Number of input words initially assigned to each cursor, and number of (text, item) pairs expanded at a time.
_WORDS_PER_LANE = 32
_MAX_EXPANDED_PAIRS = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SuffixAutomaton:
    """Recognizes every word n-gram that occurs in any item, using at most two states per word.

    A *window* is `window` consecutive words of an item, or the entire item if it is shorter. N-grams that
    reach the same state are suffixes of one another, and at most one of them is a window.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        builder = _AutomatonBuilder()
        prefix_states = np.fromiter(
            chain.from_iterable(map(builder.add_item, items)), np.int32
        )
        self.link = np.array(builder.link)
        self.longest = np.array(builder.longest)
        self.window = window
        self.edges = builder.edges()

        item_lengths = np.array(list(map(len, items)), np.int64)
        states = np.arange(len(self.link), dtype=np.int32)
        item_ids = np.repeat(np.arange(len(items)), item_lengths)
        is_window_end = self.longest[prefix_states] >= np.minimum(
            item_lengths[item_ids], window
        )
        suffix_window_states = _find_roots(
            np.where(self.longest[self.link] >= window, self.link, states)
        )
        # Packed (window state, item) pairs, one for every item that contains the window.
        self.holders = np.unique(
            _pack_pairs(suffix_window_states[prefix_states], item_ids)[is_window_end]
        )
        # For each state, the nearest window state on its suffix-link path, including the state itself.
        self.closest = _find_roots(
            np.where(np.isin(states, _unpack_pairs(self.holders)[0]), states, self.link)
        )

    def matches(
        self, words: np.ndarray, words_per_lane: int = _WORDS_PER_LANE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each position, the state and the length of the longest item n-gram ending there.

        The input is split into lanes whose cursors advance in lockstep. Each cursor starts one word before
        its lane, so it cannot determine the length of a match that extends back to that word. The previous
        lane's cursor resolves those matches by continuing until the match no longer crosses the lane boundary.
        """
        states, lengths = np.zeros((2, len(words)), np.int32)
        pos = lane_start = np.arange(0, len(words), words_per_lane)
        state = self.edges.follow(np.zeros_like(pos), np.append(-1, words)[pos])
        match_len = np.minimum(self.longest[state], 1)
        while len(pos):
            next_state = self.edges.follow(state, words[pos])
            is_consumed = (next_state != _ROOT) | (state == _ROOT)
            state = np.where(next_state, next_state, self.link[state])
            match_len = np.where(next_state, match_len + 1, self.longest[state])

            lane_offset = pos % words_per_lane
            in_own_lane = pos - lane_offset == lane_start
            crosses_boundary = match_len > lane_offset + 1
            is_exact = is_consumed & (in_own_lane != crosses_boundary)
            states[pos[is_exact]], lengths[pos[is_exact]] = (
                state[is_exact],
                match_len[is_exact],
            )

            pos = pos + is_consumed
            active = (is_exact | ~is_consumed | (pos < lane_start + words_per_lane)) & (
                pos < len(words)
            )
            pos = pos[active]
            lane_start = lane_start[active]
            state = state[active]
            match_len = match_len[active]
        return states, lengths

    def windows_in(
        self, states: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the output of `matches`, return the end position and state of every window that is a match suffix."""
        pos = np.flatnonzero(self.closest[states])
        state = self.closest[states[pos]]
        hits = [(pos[:0], state[:0])]
        while len(pos):
            is_full_match = self.window_words(state) <= lengths[pos]
            hits.append((pos[is_full_match], state[is_full_match]))
            state = self.closest[self.link[state]]
            pos = pos[state != _ROOT]
            state = state[state != _ROOT]
        positions, window_states = map(np.concatenate, zip(*hits, strict=True))
        return positions, window_states

    def window_words(self, window_states: np.ndarray) -> np.ndarray:
        """Return the length in words of each state's window."""
        return np.minimum(self.longest[window_states], self.window)

    def items_behind(
        self, text_ids: np.ndarray, window_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Given the windows matched in each text, return the sorted, distinct (text, item) pairs that share one."""
        text_ids, window_states = _unpack_pairs(
            np.unique(_pack_pairs(text_ids, window_states))
        )
        start, stop = (
            np.searchsorted(self.holders, _pack_pairs(state, 0))
            for state in (window_states, window_states + 1)
        )
        counts, pair_chunks = stop - start, [text_ids[:0]]
        # Expand in chunks to bound memory: thousands of items may share a preamble, and therefore many windows.
        for chunk in iter_weighted_slices(counts, _MAX_EXPANDED_PAIRS):
            _, item_ids = _unpack_pairs(
                self.holders[concat_ranges(start[chunk], counts[chunk])]
            )
            pair_chunks.append(
                np.unique(
                    _pack_pairs(np.repeat(text_ids[chunk], counts[chunk]), item_ids)
                )
            )
        return _unpack_pairs(np.unique(np.concatenate(pair_chunks)))


class _TransitionTable:
    """A hash table mapping (state, word) to the next state. The hash is bijective, so lookups are exact."""

    def __init__(
        self, states: np.ndarray, words: np.ndarray, next_states: np.ndarray
    ) -> None:
        # Append the maximum key as a sentinel so that every probe terminates.
        keys = np.append(self._key(states, words), ~np.uint64(0))
        targets = np.append(next_states, np.int32(_ROOT))
        order = np.argsort(keys)
        bits = len(keys).bit_length()
        self.keys = keys[order]
        self.targets = targets[order]
        self.shift = 64 - bits
        self.buckets = np.searchsorted(
            self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift
        ).astype(np.int32)

    def follow(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        lookup_keys = self._key(states, words)
        slots = self.buckets[(lookup_keys >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[slots] < lookup_keys)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.keys[slots[pending]] < lookup_keys[pending]]
        return np.where(self.keys[slots] == lookup_keys, self.targets[slots], _ROOT)

    @staticmethod
    def _key(states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return _pack_pairs(states, words).view(np.uint64) * _HASH_MULTIPLIER


class _AutomatonBuilder:
    """Builds the automaton incrementally. Most states have one transition, so only the rest get an overflow dict."""

    def __init__(self) -> None:
        self.link, self.longest, self.first_word, self.first_target = (
            array("i") for _ in range(4)
        )
        self.further: dict[int, dict[int, int]] = {}
        self._add_state(_ROOT, 0)

    def add_item(self, words: Sequence[int]) -> list[int]:
        """Add an item and return the state for each of its prefixes."""
        return list(accumulate(map(int, words), self._extend, initial=_ROOT))[1:]

    def edges(self) -> _TransitionTable:
        source_states = np.flatnonzero(self.first_target)
        overflow_edges = self.further.values()
        states = np.append(
            source_states,
            np.repeat(
                np.fromiter(self.further, np.int64), list(map(len, overflow_edges))
            ),
        )
        words, targets = (
            np.append(
                np.array(first)[source_states],
                np.fromiter(chain.from_iterable(rest), np.int32),
            )
            for first, rest in (
                (self.first_word, overflow_edges),
                (self.first_target, map(dict.values, overflow_edges)),
            )
        )
        return _TransitionTable(states, words, targets)

    def _extend(self, last_state: int, word: int) -> int:
        """Extend a prefix by one word and return its state, which may already exist from an earlier item."""
        if self._successor(last_state, word):
            return self._exact_successor(last_state, word)
        new_state = self._add_state(_ROOT, self.longest[last_state] + 1)
        state = last_state
        while not self._successor(state, word):
            self._connect(state, word, new_state)
            if state == _ROOT:
                return new_state
            state = self.link[state]
        self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `word`, cloning the target if needed."""
        target = self._successor(state, word)
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(self.link[target], self.longest[state] + 1)
        self.first_word[clone], self.first_target[clone] = (
            self.first_word[target],
            self.first_target[target],
        )
        if target in self.further:
            self.further[clone] = dict(self.further[target])
        self.link[target] = clone
        while self._successor(state, word) == target:
            self._connect(state, word, clone)
            state = self.link[state]
        return clone

    def _successor(self, state: int, word: int) -> int:
        if self.first_word[state] == word:
            return self.first_target[state]
        return self.further[state].get(word, _ROOT) if state in self.further else _ROOT

    def _connect(self, state: int, word: int, target: int) -> None:
        if self.first_word[state] in (-1, word):
            self.first_word[state], self.first_target[state] = word, target
        else:
            self.further.setdefault(state, {})[word] = target

    def _add_state(self, suffix_link: int, max_length: int) -> int:
        self.link.append(suffix_link)
        self.longest.append(max_length)
        self.first_word.append(-1)
        self.first_target.append(_ROOT)
        return len(self.link) - 1


def _find_roots(parent: np.ndarray) -> np.ndarray:
    """Find each node's root (the ancestor that is its own parent) by pointer jumping."""
    while (parent != parent[parent]).any():
        parent = parent[parent]
    return parent


def _pack_pairs(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    """Pack pairs of integers into int64 keys that sort by `high`, then by `low`."""
    return (high.astype(np.int64) << 32) + low


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF
