"""Word shingles of texts as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space that parts words: the space and U+0009 to U+000D.
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_VALUE[[0x20, *range(0x09, 0x0E)]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Text handled at a time; its arrays take about 40 times as much memory.
_SLICE_BYTES = 2_000_000


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits are random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, text bytes, offsets) of runs of rows with about ``_SLICE_BYTES``."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + _SLICE_BYTES, "right")) - 1)
        yield lo, data[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        lo = hi


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words before each text and after the last)."""
    value = _VALUE[data]
    word = value != 0
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = word[inner]                         # a text's first byte follows no word
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    value = value[starts[0]:]
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(value)) - np.repeat(starts - starts[0], lengths)
    power = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
    return (mixed(np.add.reduceat(value * power[place], starts - starts[0])),
            np.searchsorted(starts, offsets))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sets) for runs of rows: each text's distinct ``width``-word shingles as
    sorted hashes.

    Words are maximal runs of bytes other than white space, with A-Z in lower case. A
    text with fewer words is one shingle of them all; one without words has none.
    """
    for row, data, offsets in _slices(texts):
        words, bounds = _word_hashes(data, offsets)
        full = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            full = full * _STEP + words[k:k + len(full)]
        full = mixed(full)
        sets = []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                own = np.sort(full[a:b - width + 1])
                sets.append(own[np.append(True, own[1:] != own[:-1])])
            elif b > a:
                h = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    h = h * _STEP + w
                sets.append(mixed(h))
            else:
                sets.append(np.empty(0, np.uint64))
        yield row, sets
