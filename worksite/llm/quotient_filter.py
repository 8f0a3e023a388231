"""Counting quotient filters that lose nothing.

Keys are numbers of a known width.  An invertible permutation spreads them over
that range; the leading bits of the result, the quotient, say in which slot a key
lies, and only the remaining bits are stored with its count.  As the remainder is
kept in full, the keys can be read back.  Filters are sorted by permuted key, so
they are merged like sorted runs, whatever their sizes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd, so that they have inverses


def _fold(h: np.ndarray, bits: int) -> np.ndarray:
    return h ^ (h >> np.uint64((bits + 1) // 2))  # its own inverse


def permuted(keys: np.ndarray, bits: int) -> np.ndarray:
    """Numbers below ``2 ** bits``, each taken to another one below it."""
    mask = np.uint64((1 << bits) - 1)
    h = keys.astype(np.uint64)
    for factor in FACTORS:
        h = (_fold(h, bits) * np.uint64(factor)) & mask
    return _fold(h, bits)


def restored(h: np.ndarray, bits: int) -> np.ndarray:
    """The inverse of :func:`permuted`."""
    mask = np.uint64((1 << bits) - 1)
    h = _fold(h, bits)
    for factor in reversed(FACTORS):
        h = _fold((h * np.uint64(pow(factor, -1, 1 << 64))) & mask, bits)
    return h


def _packed(values: np.ndarray) -> bytes:
    """Numbers in as few bytes as the greatest needs, all lowest bytes first:
    most are small, so that the later bytes compress to nothing."""
    width = max(1, -(-int(values.max()).bit_length() // 8)) if len(values) else 1
    return bytes([width]) + np.ascontiguousarray(
        values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def _unpacked(data: memoryview, n: int) -> tuple[np.ndarray, memoryview]:
    width = data[0]
    out = np.zeros((n, 8), np.uint8)
    out[:, :width] = np.frombuffer(data[1:1 + n * width], np.uint8).reshape(width, n).T
    return out.view("<u8").ravel(), data[1 + n * width:]


class QuotientFilter(NamedTuple):
    """Distinct permuted keys in ascending order, and the count of each."""
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, bits: int) -> QuotientFilter:
        """Count each of ``keys``."""
        return cls(*np.unique(permuted(keys, bits), return_counts=True))

    def dump(self, bits: int) -> bytes:
        """Slots (how many keys have each quotient), remainders and counts."""
        quotient_bits = min(bits, max(0, len(self.keys).bit_length() - 1))
        rest = np.uint64(bits - quotient_bits)
        # a shift by all 64 bits would not be defined
        quotients = self.keys >> rest if quotient_bits else np.zeros(len(self.keys), np.uint64)
        slots = np.bincount(quotients.astype(np.int64), minlength=1 << quotient_bits)
        remainders = self.keys ^ (quotients << rest if quotient_bits else quotients)
        head = np.array([len(self.keys), quotient_bits], "<i8").tobytes()
        return head + _packed(slots) + _packed(remainders) + _packed(self.counts)

    @classmethod
    def load(cls, data: bytes, bits: int) -> QuotientFilter:
        n, quotient_bits = np.frombuffer(data[:16], "<i8").tolist()
        slots, rest = _unpacked(memoryview(data)[16:], 1 << quotient_bits)
        remainders, rest = _unpacked(rest, n)
        counts, _ = _unpacked(rest, n)
        if quotient_bits:
            quotients = np.repeat(np.arange(1 << quotient_bits, dtype=np.uint64), slots.astype(np.int64))
            remainders = remainders | quotients << np.uint64(bits - quotient_bits)
        return cls(remainders, counts.astype(np.int64))

    def slices(self, bits: int, parts: int) -> list[tuple[int, QuotientFilter]]:
        """The filter cut into ``2 ** parts`` by the leading bits, which the
        slices' keys no longer hold; empty ones are left out."""
        rest = np.uint64(bits - parts)
        cuts = np.searchsorted(self.keys, np.arange(1 << parts, dtype=np.uint64) << rest).tolist() + [len(self.keys)]
        mask = np.uint64((1 << (bits - parts)) - 1)
        return [(i, QuotientFilter(self.keys[lo:hi] & mask, self.counts[lo:hi]))
                for i, (lo, hi) in enumerate(zip(cuts[:-1], cuts[1:])) if lo < hi]


def merged(filters: list[QuotientFilter]) -> QuotientFilter:
    """One filter with the counts of all."""
    keys, counts = (np.concatenate(x) for x in zip(*filters))
    order = np.argsort(keys, kind="stable")  # merges the sorted runs
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return QuotientFilter(keys[first], np.add.reduceat(counts[order], first) if len(first) else counts)
