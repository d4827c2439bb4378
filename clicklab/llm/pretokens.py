"""Texts cut into parts that tokenizers encode alone, each distinct part listed once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8_000_000               # text cut at a time


@dataclass
class PreTokens:
    """``distinct`` parts; ``index`` holds the place in it of every part of every text in a
    row, and ``offsets`` where each text's parts begin and the last one's end."""

    distinct: list[str]
    index: np.ndarray
    offsets: np.ndarray


def _cut(texts: pa.LargeStringArray) -> PreTokens:
    empty = pa.scalar("", pa.large_string())
    spaced = pc.if_else(pc.equal(texts, empty), empty,
                        pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, empty))
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
    data = np.frombuffer(data, np.uint8)[:ends[-1]] if data is not None else np.empty(0, np.uint8)
    # A cut comes before a space or line end, after an ASCII character or a letter of two
    # bytes (from U+00C0 on). Other characters may be white space to some tokenizer.
    starts = np.zeros(len(data) + 1, bool)
    starts[2:-1] = (data[1:-1] >= 0x80) & (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    starts[1:-1] |= (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    starts[:-1] &= (data == 0x20) | (data == 0x0A)
    starts[ends] = True
    cuts = np.flatnonzero(starts)
    parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
    parts = parts.dictionary_encode()
    return PreTokens(parts.dictionary.to_pylist(), parts.indices.to_numpy(), np.searchsorted(cuts, ends))


def pre_tokens(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[PreTokens]:
    """Cut every text, with a space put before it, about
    ``slice_bytes`` of text at a time. Parts then begin
    with a space or a line end. Null and empty texts have none.

    Tokenizers whose tokens have white space at their start only give the parts the same
    tokens alone as within the text.
    """
    upto = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(upto, (upto[lo - 1] if lo else 0) + slice_bytes, "right")))
        yield _cut(pc.cast(texts[lo:hi], pa.large_string()).fill_null(""))
        lo = hi
