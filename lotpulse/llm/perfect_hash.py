"""A minimal perfect hash function over 64-bit keys, using about 3.5 bits per key.

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit;
colliding keys are rehashed into a smaller array at the next level. A key's slot is the rank of its
bit (Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from __future__ import annotations

import numpy as np

from lotpulse.llm.arrays import splitmix64

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps each of the n keys it was built from to a unique slot from 0 to n - 1."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray):
        self._level_words = level_words
        self._words = words
        popcounts = np.bitwise_count(words).astype(np.int64)
        self._ranks = np.cumsum(popcounts) - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for the distinct values in `keys`."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_to_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        level_sizes = np.array([len(level) for level in levels], "<u8")
        return cls(level_sizes, np.concatenate([level_sizes[:0], *levels]))

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize a hash function written by `to_bytes`."""
        words = np.frombuffer(data, "<u8")
        return cls(*np.split(words[1:], [int(words[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian 64-bit words: level count, level sizes in words, then bits."""
        n_levels = np.array([len(self._level_words)], "<u8")
        return np.concatenate([n_levels, self._level_words, self._words]).tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot, using fewer than two probes on average.

        An unknown key maps to an arbitrary slot or to -1.
        """
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(pending):
                break
            positions = _hash_to_positions(keys[pending], level, 64 * n_words)
            word_idx = level_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype("u8")
            is_set = self._words[word_idx] & mask != 0
            ranks = self._ranks[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + n_words
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (splitmix64(keys, seed=level + 1) % np.uint64(n_bits)).astype(np.int64)
