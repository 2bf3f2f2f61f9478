"""Word shingles of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.
All words of an Arrow column are hashed in a few passes over its bytes, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 22  # texts are hashed in runs of about this size
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n + 1, base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


def _word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in ``data`` and, per text, the end of its words among them."""
    data = _LOWER[data]
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = ends[:-1][ends[:-1] < len(data)]
    first[cuts] = inside[cuts]  # a word never runs on into the next text
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data))[:-1], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return mix(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``words`` words is one shingle; a text without
    words, or null, gives an empty set.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES)))
        to = min(to, len(texts))
        chunk = data[offsets[at] : offsets[to]]
        hashes, ends = _word_hashes(chunk, offsets[at + 1 : to + 1] - offsets[at]) if len(chunk) else (np.zeros(0, np.uint64), np.zeros(to - at, np.int64))
        rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            rolled = rolled * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[k : k + len(rolled)]
        rolled = mix(rolled)
        start = 0
        for end in ends:
            if end - start >= words:
                yield np.unique(rolled[start : end - words + 1])
            elif end > start:
                short = np.array([end - start], dtype=np.uint64)
                for k in range(start, end):
                    short = short * np.uint64(0x165667B19E3779F9) + hashes[k]
                yield mix(short)
            else:
                yield rolled[:0]
            start = end
        at = to
