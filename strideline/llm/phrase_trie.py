"""A double-array trie of phrases that NumPy walks from all positions of a text at once.

Words are numbers from 1 on, and 0 ends every phrase.  A word takes one step in the trie
for each of its digits, so that the children of a state lie close together.  The child
of a state by digit ``d`` is ``base[state] + d``; it exists where ``check`` names the state.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

DIGIT_BITS = 7
DIGITS = 1 << DIGIT_BITS
FREE = -1


@dataclass
class PhraseTrie:
    """The root is state 0; ``shifts`` cut a word into its digits."""

    base: np.ndarray
    check: np.ndarray
    shifts: list[int]

    def walk(self, words: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Advance from every position, word by word: the positions still on a path, and their states."""
        padded = np.concatenate([words, np.zeros(length, words.dtype)])
        places = np.flatnonzero(words)
        states = np.zeros(len(places), np.int32)
        for k in range(length):
            following = padded[places + k]
            for shift in self.shifts:
                after = self.base[states] + (following >> shift & DIGITS - 1)
                alive = self.check[after] == states
                places, states, following = places[alive], after[alive], following[alive]
            yield places, states


def build_trie(phrases: np.ndarray) -> tuple[PhraseTrie, np.ndarray]:
    """The trie of some phrases, a row each and filled up with 0, and the state that each row ends in."""
    digits = max(1, -(-int(phrases.max(initial=0)).bit_length() // DIGIT_BITS))
    trie = PhraseTrie(np.zeros(2 * DIGITS, np.int32), np.full(2 * DIGITS, FREE, np.int32), [DIGIT_BITS * k for k in reversed(range(digits))])
    trie.check[0] = 0
    ends = np.zeros(len(phrases), np.int64)
    random = np.random.default_rng(0)
    for column in phrases.T:
        rows = np.flatnonzero(column)
        for shift in trie.shifts:
            edges, row_edge = np.unique(ends[rows] * DIGITS + (column[rows] >> shift & DIGITS - 1), return_inverse=True)
            ends[rows] = _place_children(trie, edges // DIGITS, edges % DIGITS, random)[row_edge]
    return trie, ends


def _place_children(trie: PhraseTrie, parents: np.ndarray, symbols: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Find every parent a base whose children fall on free places, and return the children's states.

    All parents of about the same number of children try a random base at once; those
    that meet a taken place or each other try again.  The largest go first, while there is room.
    """
    states = np.zeros(len(parents), np.int64)
    _, owner, sizes = np.unique(parents, return_inverse=True, return_counts=True)
    magnitude = np.frexp(sizes)[1][owner]
    used = int((trie.check != FREE).sum())
    if (missing := 2 * (used + len(parents)) + 2 * DIGITS - len(trie.check)) > 0:
        _grow(trie, missing)
    blocked = np.zeros(len(sizes), bool)
    claims = np.zeros(len(trie.check), np.int32)
    for size in sorted(set(magnitude.tolist()), reverse=True):
        kids = np.flatnonzero(magnitude == size)
        while len(kids):
            who = owner[kids]
            tried = random.integers(1, len(trie.check) - DIGITS, len(sizes))[who]
            slots = tried + symbols[kids]
            claims[slots] = who
            blocked[who] = False
            blocked[who[(trie.check[slots] != FREE) | (claims[slots] != who)]] = True
            done = ~blocked[who]
            states[kids[done]] = slots[done]
            trie.check[slots[done]] = parents[kids[done]]
            trie.base[parents[kids[done]]] = tried[done]
            if done.mean() < 0.05:
                _grow(trie, len(kids) + DIGITS)
                claims = np.zeros(len(trie.check), np.int32)
            kids = kids[~done]
    return states


def _grow(trie: PhraseTrie, more: int) -> None:
    trie.base = np.concatenate([trie.base, np.zeros(more, np.int32)])
    trie.check = np.concatenate([trie.check, np.full(more, FREE, np.int32)])
