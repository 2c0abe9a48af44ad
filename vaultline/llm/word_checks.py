"""CRC-32 checksums of all words and word pairs of many texts at once.

Words are runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z. A checksum is linear: that of a
word combines one table entry for each byte and its distance from the word's end, and that of a pair follows from those of
its words.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np

from vaultline.llm.text_bytes import CHUNK, row_chunks

#: Longer words are summed one by one.
_LONGEST = 64


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each byte's part by its distance from the end, each length's constant, and checksums moved on by a length."""
    one = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    on = lambda state: one[state & np.uint32(255)] ^ (state >> np.uint32(8))
    parts, moved = [one], [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_LONGEST):
        parts.append(on(parts[-1]))
        moved.append(on(moved[-1]))
    return np.stack(parts), np.array([zlib.crc32(bytes(n)) for n in range(_LONGEST + 1)], np.uint32), np.stack(moved)


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Every byte in lower case, and whether it belongs to a word."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    return lower, (lower >= 128) | ((lower >= 48) & (lower <= 57)) | ((lower >= 97) & (lower <= 122))


def _moved_on(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    moved = _tables()[2]
    return functools.reduce(np.bitwise_xor, (moved[lengths, k, (sums >> np.uint32(8 * k)) & np.uint32(255)]
                                             for k in range(4)))


def _word_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    parts, constants, _ = _tables()
    lengths = ends - starts
    short = lengths <= _LONGEST
    out = np.zeros(len(starts), np.uint32)
    if short.any():
        own = lengths[short]
        first = np.cumsum(own) - own
        before_end = np.repeat(first + own, own) - np.arange(own.sum())
        letters = data[np.repeat(ends[short], own) - before_end]
        out[short] = np.bitwise_xor.reduceat(parts[before_end - 1, letters], first) ^ constants[own]
    for i in np.flatnonzero(~short):
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    return out


def _pair_sums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray, before: int | None) -> np.ndarray:
    """Checksums of each word after the one before it and a blank; ``before`` is that of the word before the first."""
    previous = np.append(np.uint32(before or 0), sums[:-1])
    spaced = _moved_on(previous, np.ones(len(previous), np.int64)) ^ np.uint32(zlib.crc32(b" "))
    lengths = ends - starts
    out = _moved_on(spaced, np.minimum(lengths, _LONGEST)) ^ sums
    for i in np.flatnonzero(lengths > _LONGEST):
        out[i] = zlib.crc32(data[starts[i]:ends[i]], int(spaced[i]))
    return out


def _pieces(inside: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Rows and bytes of each piece; rows longer than a chunk are cut between words."""
    for low, high in row_chunks(offsets):
        start, end = int(offsets[low]), int(offsets[high])
        while end - start > 2 * CHUNK:
            at = start + CHUNK
            while at < end and inside[at]:
                rest = np.flatnonzero(~inside[at:min(end, at + CHUNK)])
                at = at + int(rest[0]) if len(rest) else min(end, at + CHUNK)
            yield low, high, start, at
            start = at
        yield low, high, start, end


def word_checks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Checksums of all words and of all pairs of neighbours, piece by piece: (row of each word, sum, row of each pair, sum)."""
    lower, letter = _letters()
    inside = letter[data]
    row, last = -1, None
    for low, high, start, end in _pieces(inside, offsets):
        if low != row:
            last = None
        row = low
        text, here = lower[data[start:end]], inside[start:end]
        edges = np.zeros(len(here) + 1, bool)
        edges[0], edges[-1] = len(here) and here[0], len(here) and here[-1]
        edges[1:-1] = here[1:] != here[:-1]
        begins = offsets[low + 1:high] - start  # a word never spans two rows
        begins = begins[(begins > 0) & (begins < len(here))]
        split = np.unique(begins[here[begins] & here[begins - 1]])
        cuts = np.sort(np.concatenate([np.flatnonzero(edges), split, split]))
        starts, ends = cuts[::2], cuts[1::2]
        if not len(starts):
            continue
        rows = low + np.searchsorted(offsets[low + 1:high + 1] - start, starts, side="right")
        sums = _word_sums(text, starts, ends)
        pairs = _pair_sums(text, starts, ends, sums, last)
        follows = np.append(last is not None, rows[1:] == rows[:-1])
        yield rows, sums, rows[follows], pairs[follows]
        last = int(sums[-1])
