"""Word shingles of whole texts as 64-bit hashes, computed on the bytes of many rows at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from vaultline.llm.text_bytes import row_chunks

#: Words in a shingle.
WIDTH = 5
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over the whole word."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (run of bytes other than ASCII white space), and the rows' n + 1 offsets in them."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[first] = inside[first]  # a word never spans two rows
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    # A word's hash is a polynomial in its bytes, counted from the word's own start.
    letter = np.flatnonzero(inside)
    word = np.cumsum(begins)[letter] - 1
    place = letter - starts[word]
    terms = (data[letter].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, int(place.max()) + 1)[place]
    return mix(np.add.reduceat(terms, np.searchsorted(letter, starts))), np.searchsorted(starts, offsets)


def shingle_rows(data: np.ndarray, offsets: np.ndarray, width: int = WIDTH) -> Iterator[np.ndarray]:
    """The distinct shingles of each row, sorted; a row of fewer words than ``width`` is one shingle."""
    weights = _powers(0xD6E8FEB86659FD93, width)
    for low, high in row_chunks(offsets):
        base = offsets[low]
        words, at = word_hashes(data[base:offsets[high]], offsets[low:high + 1] - base)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, np.uint64)
        for i in range(width):
            runs += words[i:i + n] * weights[i]
        runs = mix(runs)
        for start, end in zip(at[:-1], at[1:]):
            if end - start >= width:
                yield np.unique(runs[start:end - width + 1])
            elif end > start:
                yield mix((words[start:end] * weights[:end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield np.zeros(0, np.uint64)
