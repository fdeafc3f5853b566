"""Compact sorted integers and the two-level n-gram trie built from them.

``MonotoneList`` is an Elias-Fano code: the low bits of each value are packed
side by side and the high bits are written in unary, so n values below u take
about 2 + log2(u / n) bits each and stay searchable without decoding.
"""

from __future__ import annotations

from functools import cached_property
import tempfile

import numpy as np

LEVELS = 255              # quantised log10 probabilities
LOWEST = -9.0


def quantise(probability: np.ndarray) -> np.ndarray:
    """One byte per probability: 0 for none, else equal steps of log10 down to ``LOWEST``."""
    with np.errstate(divide="ignore"):
        log = np.log10(probability)
    code = np.clip(np.rint((log - LOWEST) / -LOWEST * (LEVELS - 1)), 0, LEVELS - 1) + 1
    return np.where(probability > 0, code, 0).astype(np.uint8)


def dequantise(code: np.ndarray) -> np.ndarray:
    table = np.concatenate([[0.0], 10 ** (LOWEST - LOWEST * np.arange(LEVELS) / (LEVELS - 1))])
    return table[code]


def _mapped(values: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file that vanishes with the array."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as file:
        file.write(memoryview(np.ascontiguousarray(values)).cast("B"))
        file.flush()
        return np.memmap(file, dtype=values.dtype, mode="r", shape=values.shape)


class MonotoneList:
    """Non-decreasing unsigned 64-bit integers in Elias-Fano form."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.shift = np.uint64(max(0, (top // max(self.size, 1)).bit_length() - 1))
        high = (values >> self.shift).astype(np.int64)
        self.buckets = int(high[-1]) + 1 if self.size else 0
        bits = np.zeros(self.size + self.buckets, dtype=np.uint8)
        bits[high + np.arange(self.size)] = 1            # a 1 per value, a 0 closes each bucket
        self.high = _mapped(np.packbits(bits, bitorder="little"))
        width = int(self.shift)
        low = values & np.uint64((1 << width) - 1)
        whole = -(-width // 8)                            # packed to whole bytes
        self.low_bytes = whole
        self.low = _mapped(low.view(np.uint8).reshape(-1, 8)[:, :whole].copy()) if whole else None
        # Zeros before each byte, to jump to the end of a bucket.
        zeros = _ZEROS[self.high]
        self.zeros_before = _mapped((np.cumsum(zeros) - zeros).astype(np.int64))

    def _low(self, index: np.ndarray) -> np.ndarray:
        out = np.zeros((len(index), 8), dtype=np.uint8)
        if self.low_bytes:
            out[:, :self.low_bytes] = self.low[index]
        return out.view(np.uint64).ravel()

    def _bucket_start(self, bucket: np.ndarray) -> np.ndarray:
        """Index of the first value whose high part is ``bucket`` or more: ones before the bucket-th zero."""
        byte = np.maximum(np.searchsorted(self.zeros_before, bucket, side="left") - 1, 0)
        nth = bucket - self.zeros_before[byte]
        return np.where(bucket > 0, byte * 8 + _NTH_ZERO[self.high[byte], np.maximum(nth - 1, 0)] + 1 - bucket, 0)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at the given positions: the high part is the number of zeros before the index-th one."""
        if not self.size:
            return np.zeros(0, dtype=np.uint64)
        index = np.asarray(index, dtype=np.int64)
        byte = np.searchsorted(self.ones_before, index, side="right") - 1
        nth = index - self.ones_before[byte]
        high = byte * 8 + _NTH_ZERO[255 - self.high[byte], nth] - index
        return (high.astype(np.uint64) << self.shift) | self._low(index)

    @cached_property
    def ones_before(self) -> np.ndarray:
        return np.arange(len(self.high)) * 8 - self.zeros_before

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1: binary search for the successor within the value's bucket only."""
        result = np.full(len(values), -1, dtype=np.int64)
        if not self.size:
            return result
        values = values.astype(np.uint64)
        high = values >> self.shift
        inside = np.flatnonzero(high < self.buckets)
        bucket = high[inside].astype(np.int64)
        low = values[inside] & np.uint64((1 << int(self.shift)) - 1)
        first, last = self._bucket_start(bucket), self._bucket_start(bucket + 1)
        end, open_ = last.copy(), np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            less = self._low(middle) < low[open_]
            first[open_[less]] = middle[less] + 1
            last[open_[~less]] = middle[~less]
            open_ = open_[first[open_] < last[open_]]
        there = np.flatnonzero(first < end)
        there = there[self._low(first[there]) == low[there]]
        result[inside[there]] = first[there]
        return result


_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = (8 - _BITS.sum(1)).astype(np.int64)
_NTH_ZERO = np.argsort(_BITS, axis=1, kind="stable").astype(np.int64)     # positions of the zero bits come first


class BigramTrie:
    """Words with the words seen after them.

    Level 1 holds the words, a pointer to each one's followers and the share
    of probability left for unseen followers.  Level 2 holds the followers,
    sorted within their word, with their discounted probability.
    """

    def __init__(self, words: np.ndarray, followers: np.ndarray, follower_counts: np.ndarray, degree: np.ndarray,
                 discount: float):
        """``words`` sorted; ``followers`` (32-bit) sorted within their word; ``degree`` followers per word."""
        rank = np.repeat(np.arange(len(words), dtype=np.uint64), degree)
        total = np.bincount(rank.astype(np.int64), weights=follower_counts, minlength=len(words))
        self.words = MonotoneList(words)
        self.pointers = MonotoneList(np.concatenate([[0], np.cumsum(degree)]))
        # Followers relative to their word: the rank in front keeps the whole level monotone.
        self.followers = MonotoneList((rank << np.uint64(32)) | followers.astype(np.uint64))
        seen = np.maximum(total, 1)
        self.probability = _mapped(quantise((follower_counts - discount) / seen[rank.astype(np.int64)]))
        self.rest = _mapped(quantise(np.where(total > 0, discount * degree / seen, 1.0)))

    def query(self, words: np.ndarray, followers: np.ndarray, degree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Quantised rest per word and quantised probability per follower; unknown words leave all to the rest."""
        rank = self.words.find(words)
        rest = np.full(len(words), quantise(np.ones(1))[0], dtype=np.uint8)
        rest[rank >= 0] = self.rest[rank[rank >= 0]]
        context = np.repeat(rank, degree)
        known = np.flatnonzero(context >= 0)
        begin, end = self.pointers[rank[rank >= 0]], self.pointers[rank[rank >= 0] + 1]
        has = np.zeros(len(words), dtype=bool)
        has[rank >= 0] = end > begin                      # words without followers need no search
        known = known[np.repeat(has, degree)[known]]
        place = self.followers.find((context[known].astype(np.uint64) << np.uint64(32))
                                    | followers[known].astype(np.uint64))
        probability = np.zeros(len(followers), dtype=np.uint8)
        probability[known[place >= 0]] = self.probability[place[place >= 0]]
        return rest, probability
