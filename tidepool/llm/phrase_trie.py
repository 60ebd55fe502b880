"""Counting many phrases at all places of a text at once.

A double array holds a trie in two arrays: the child of state ``s`` for digit
``d`` lies in slot ``base[s] + d``, and ``check`` of that slot names ``s``.
One step is thus two array look-ups, which numpy does for every place of a
text together. Words are numbered, and a number is read as digits of 8 bits,
so that a state has at most 256 children however many words may follow it.
"""

from __future__ import annotations

import numpy as np

DIGIT_BITS = 8
DIGITS = 1 << DIGIT_BITS
#: States with more children get a stretch of the array to themselves.
FEW_CHILDREN = 12
ROUNDS = 60


def place(parent: np.ndarray, digit: np.ndarray, parents: int) -> tuple[np.ndarray, int]:
    """A base for each parent such that no two edges share a slot, and the number of slots.

    All parents without a place draw one at random, those with most children
    first, and keep it if its slots are free; the few left over go to the end.
    """
    rng = np.random.default_rng(20250602)
    children = np.bincount(parent, minlength=parents)
    wide = np.flatnonzero(children > FEW_CHILDREN)
    base = np.zeros(parents, np.int64)
    base[wide] = DIGITS * np.arange(1, len(wide) + 1)
    size = DIGITS * (len(wide) + 2) + 2 * len(parent)
    used = np.zeros(size + DIGITS, bool)
    used[:DIGITS] = True
    in_wide = children[parent] > FEW_CHILDREN
    used[base[parent[in_wide]] + digit[in_wide]] = True
    for fewest in (6, 3, 2, 1):
        edges = np.flatnonzero((children[parent] >= fewest) & (base[parent] == 0))
        for _ in range(ROUNDS):
            if not len(edges):
                break
            draw = rng.integers(DIGITS, size, parents)
            slot = draw[parent[edges]] + digit[edges]
            _, first = np.unique(slot, return_index=True)
            good = np.zeros(len(edges), bool)
            good[first] = ~used[slot[first]]
            fits = np.bincount(parent[edges[good]], minlength=parents) == children
            kept = fits[parent[edges]]
            used[slot[kept]] = True
            base[parent[edges[kept]]] = draw[parent[edges[kept]]]
            edges = edges[~kept]
    left = np.flatnonzero((base == 0) & (children > 0))
    base[left] = size + DIGITS * np.arange(1, len(left) + 1)
    return base, size + DIGITS * (len(left) + 2)


class PhraseTrie:
    """Phrases of up to ``phrases.shape[1]`` word codes, shorter ones filled up with 0."""

    def __init__(self, phrases: np.ndarray):
        self.phrases, self.size = phrases, len(phrases)
        self.codes = np.unique(phrases[phrases != 0])
        self.shifts = range(DIGIT_BITS * ((max(1, len(self.codes)).bit_length() - 1) // DIGIT_BITS), -1, -DIGIT_BITS)
        node, nodes = np.zeros(self.size, np.int64), 1
        edges, ends = [], np.zeros(self.size, np.int64)
        for column in phrases.T:
            there = np.flatnonzero(column)
            number = np.searchsorted(self.codes, column[there])
            for shift in self.shifts:
                key, inverse = np.unique(node[there] * DIGITS + (number >> shift & DIGITS - 1), return_inverse=True)
                edges.append((key // DIGITS, key % DIGITS, nodes + np.arange(len(key))))
                node[there] = nodes + inverse
                nodes += len(key)
            ends[there] = node[there]
        parent, digit, child = map(np.concatenate, zip(*edges, strict=True))
        base, slots = place(parent, digit, nodes)
        slot = np.zeros(nodes, np.int64)
        slot[child] = base[parent] + digit
        self.base, self.check, self.phrase = np.zeros(slots, np.int32), np.full(slots, -1, np.int32), np.full(slots, -1, np.int32)
        self.base[slot] = base
        self.check[slot[child]] = slot[parent]
        self.phrase[slot[ends]] = np.arange(self.size)

    def count(self, codes: np.ndarray, follows: np.ndarray, starts: np.ndarray, words: int, counted: np.ndarray | None = None) -> np.ndarray:
        """Occurrences of each phrase that begin at the places ``starts`` of a
        text with word ``codes``; ``follows`` tells whether a word continues
        the one before it. Places where a phrase begins are flagged in
        ``counted``, if given."""
        number = np.searchsorted(self.codes, codes)
        known = self.codes[np.minimum(number, len(self.codes) - 1)] == codes
        at, counts = starts[known[starts]], np.zeros(self.size, np.int64)
        state = np.zeros(len(at), np.int32)
        for word in range(words):
            if word:
                at = at + 1
                on = at < len(codes)
                on[on] = follows[at[on]] & known[at[on]]
                at, state = at[on], state[on]
            for shift in self.shifts:
                slot = self.base[state] + (number[at] >> shift & DIGITS - 1).astype(np.int32)
                on = self.check[slot] == state
                at, state = at[on], slot[on]
            found = self.phrase[state]
            counts += np.bincount(found[found >= 0], minlength=self.size)
            if counted is not None:
                counted[at[found >= 0] - word] = True
        return counts
