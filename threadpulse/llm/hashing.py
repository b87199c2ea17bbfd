"""Vectorised 64-bit hashing of words, word n-grams and byte windows over batches of texts."""

from __future__ import annotations

import numpy as np

from threadpulse.llm.batches import RaggedArray

_HASH_BASE = 0x9E3779B97F4A7C15

# Number of words hashed per batch, sized to keep the working arrays in the CPU cache.
_WORDS_PER_BATCH = 16_384


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word."""
    return mix64(prefix_hashes * np.uint64(_HASH_BASE) + word_hashes)


def sum_row_hashes(rows: RaggedArray) -> np.ndarray:
    """Sum each row's hashes with wraparound to get an order-independent set fingerprint."""
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(rows.values)])
    return np.diff(prefix_sums[rows.offsets])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def _build_byte_hash_table() -> np.ndarray:
    return mix64(np.arange(1, 257, dtype=np.uint64))


class _PolynomialHash:
    """Hashes arbitrary substrings of a text of at most ``length`` bytes using prefix sums."""

    def __init__(self, length: int):
        self.powers = np.cumprod(np.full(length, _HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(length, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def __call__(
        self, codes: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ):
        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[: len(codes)], out=prefix_sums[1:])
        return (prefix_sums[ends] - prefix_sums[starts]) * self.inverses[starts]


class RollingHash:
    """Hashes every sliding window of ``width`` bytes in texts of at most ``length`` bytes."""

    def __init__(self, width: int, length: int):
        self._width = width
        self._codes = _build_byte_hash_table()
        self._hash = _PolynomialHash(length)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        starts = slice(len(data) - self._width + 1)
        ends = slice(self._width, None)
        return self._hash(self._codes.take(data), starts, ends)


def hash_words(texts: RaggedArray, fold_case: bool) -> RaggedArray:
    """Split each text on ASCII whitespace and hash the words. Case folding covers only A-Z."""
    data, offsets = texts
    codes = _build_byte_hash_table()
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    is_word_byte = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
    ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1

    batches = [
        slice(i, i + _WORDS_PER_BATCH) for i in range(0, len(starts), _WORDS_PER_BATCH)
    ]
    hasher = _PolynomialHash(
        max((ends[b][-1] - starts[b][0] for b in batches), default=0)
    )
    hashes = np.empty(len(starts), np.uint64)
    for batch in batches:
        batch_start = starts[batch][0]
        batch_end = ends[batch][-1]
        batch_codes = codes.take(data[batch_start:batch_end])
        hashes[batch] = mix64(
            hasher(batch_codes, starts[batch] - batch_start, ends[batch] - batch_start)
        )
    return RaggedArray(hashes, np.searchsorted(starts, offsets))
