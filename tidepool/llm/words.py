"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters tab to
carriage return. Working on bytes keeps the cost per document small and gives
the same words as a character pattern would, since no byte of a longer UTF-8
character is a white-space byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000


def byte_table(chosen: bytes | range) -> np.ndarray:
    """A flag for each byte value."""
    table = np.zeros(256, bool)
    table[list(chosen)] = True
    return table


_SPACE = byte_table(b"\x20\x09\x0A\x0B\x0C\x0D")
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next slice."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(n, base, np.uint64)
        steps[:1] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= SLICE_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Odd factors that give each place in a run of words its own weight.
PLACES = np.random.default_rng(20250602).integers(0, 1 << 63, 64, np.uint64) | np.uint64(1)


@dataclass
class Words:
    """The words of a slice of documents.

    data: the texts' bytes; start, end: each word's place in them; first:
    index of each document's first word, with the number of words at the end;
    text_start: where each text begins, with the end of the last.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word with A-Z in lower case."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((_LOWER[self.data] + np.uint64(1)) * _power(_BASE, n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _power(_BASE_INVERSE, n + 1)[self.start])


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes of text; a longer text stands alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), np.int64)
    begin, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most:
            yield begin, i
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield begin, len(sizes)


def split_words(texts: pa.Array, gaps: np.ndarray = _SPACE) -> Words:
    """Words of each text, parted by the bytes flagged in ``gaps``; null texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    space = gaps[raw]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    edge = at[(at > 0) & (at < len(raw))]
    begins[edge] |= ~space[edge]
    ends[edge - 1] |= ~space[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(raw, start, end, np.searchsorted(start, at), at)
