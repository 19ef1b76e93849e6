"""Words of whole texts as 64-bit codes, computed over Arrow buffers.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. The code of a word depends on all of its
bytes, so equal words have equal codes and different words differ but for a
64-bit hash collision. Texts are handled in slices of a few megabytes, which
bounds memory whatever the size of an Arrow batch; a longer text is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _POWERS[base] = have = np.multiply.accumulate(have)
    return have[:n]


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``SLICE_BYTES`` of text, or one row."""
    size = np.cumsum([0, *(x or 0 for x in pa.compute.binary_length(texts).to_pylist())])
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(size, size[row] + SLICE_BYTES, "right")) - 1)
        yield row, end
        row = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins and ends.

    A null text counts as an empty one.
    """
    texts = pa.compute.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the first word of each text (with the total last)."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """The 64-bit code of every word; ``fold_case`` makes A-Z equal to a-z."""
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(letters + np.uint64(1))[data] * _powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


def shingle_codes(words: np.ndarray, width: int) -> np.ndarray:
    """Codes of all runs of ``width`` words; a shorter, non-empty list is one run."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mix(total + words[k:len(words) - width + k + 1])
    return total


def distinct(codes: np.ndarray) -> np.ndarray:
    """The codes in order, each once."""
    codes = np.sort(codes)
    return codes[np.append(True, codes[1:] != codes[:-1])] if len(codes) else codes
