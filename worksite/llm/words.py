"""Words of whole texts as 64-bit hashes, straight from Arrow buffers.

A word is a run of bytes other than the ASCII space, tab, line feed, vertical
tab, form feed and carriage return.  A word's hash is a polynomial over its
bytes, taken for all words of a block at once as a difference of prefix sums,
so no Python object is made per word.  Blocks are cut between words, so
memory stays bounded however long a text is.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[ord("A"):ord("Z") + 1] = BYTE_CODES[ord("a"):ord("z") + 1]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return run(BASE), run(pow(BASE, -1, 1 << 64))


class Words(NamedTuple):
    hashes: np.ndarray    # one per word, all texts in a row
    offsets: np.ndarray   # where each text's words begin; one longer than the texts
    starts: np.ndarray    # first byte of each word in ``data``
    ends: np.ndarray      # byte after each word
    prefixes: list[np.ndarray]  # for each asked length, the hash of so many first bytes; 0 if shorter
    data: np.ndarray      # the texts' bytes
    texts: np.ndarray     # where each text begins in ``data``


def text_buffer(column) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    offsets = (np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
               if n else np.zeros(1, np.int64))
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def _cut(data: np.ndarray, texts: np.ndarray, lo: int, end: int) -> int:
    """The last place up to a block after ``lo`` that lies between words."""
    hi = lo + BLOCK_BYTES
    while hi < end:
        at = texts[np.searchsorted(texts, hi, "right") - 1]
        spaces = np.flatnonzero(IS_SPACE[data[max(lo, hi - 4096):hi]])
        at = max(at, max(lo, hi - 4096) + spaces[-1] + 1 if len(spaces) else lo)
        if at > lo:
            return int(at)
        hi += BLOCK_BYTES
    return end


def read_words(column, lower: bool = False, prefixes: tuple[int, ...] = ()) -> Words:
    """All words of an Arrow text column.  ``lower`` folds A-Z only."""
    data, texts = text_buffer(column)
    codes = LOWER_CODES if lower else BYTE_CODES
    lo, end = int(texts[0]), int(texts[-1])
    parts: list[tuple] = []
    while lo < end:
        hi = _cut(data, texts, lo, end)
        block = data[lo:hi]
        power, inverse = _powers(max(BLOCK_BYTES, 1 << (hi - lo).bit_length()))
        between = np.ones(len(block) + 1, bool)  # whether a word may begin here, by what lies before
        between[1:] = IS_SPACE[block]
        inside = ~between[1:]
        inner = texts[np.searchsorted(texts, lo):np.searchsorted(texts, hi)] - lo
        between[inner] = True
        starts = np.flatnonzero(inside & between[:-1])
        after = np.ones(len(block) + 1, bool)
        after[:-1] = ~inside
        after[inner] = True
        ends = np.flatnonzero(inside & after[1:]) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(codes[block] * power[:len(block)], out=sums[1:])
        first, back = sums[starts], inverse[starts]
        row = [mix((sums[ends] - first) * back), starts + lo, ends + lo]
        for k in prefixes:
            long = ends - starts >= k
            part = mix((sums[np.minimum(starts + k, len(block))] - first) * back + np.uint64(k))
            row.append(np.where(long, part, np.uint64(0)))
        parts.append(tuple(row))
        lo = hi
    if not parts:
        none = np.zeros(0, np.uint64)
        parts = [(none, np.zeros(0, np.int64), np.zeros(0, np.int64), *[none] * len(prefixes))]
    hashes, starts, ends, *rest = (np.concatenate(x) if len(parts) > 1 else x[0] for x in zip(*parts))
    return Words(hashes, np.searchsorted(starts, texts), starts, ends, rest, data, texts)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive words, by where they begin; texts are
    not kept apart, so callers drop what runs over an end."""
    count = max(0, len(hashes) - n + 1)
    out = np.full(count, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(BASE) + hashes[i:i + count]
    return mix(out)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text of each word, as a position in the column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def whole_windows(offsets: np.ndarray, n: int) -> np.ndarray:
    """Which positions of :func:`rolling` lie in one text."""
    total = int(offsets[-1])
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(total)
    return left[:max(0, total - n + 1)] >= n
