"""A minimal perfect hash of 64-bit keys: n keys to the numbers 0 to n-1.

Each level is a bit array with two places per key.  A key that has its place to
itself stays there; the others go on to the next level.  A key's number is the
count of bits set before its own.  It takes about four bits a key.
"""

from __future__ import annotations

import numpy as np

from tagsmith.llm.blocks import mix


class PerfectHash:
    """``levels``: where each level's bits start, in words of 64, and the end of the
    last; ``words``: the bits of all levels."""

    def __init__(self, levels: np.ndarray, words: np.ndarray):
        self.levels, self.words = levels, words
        set_bits = np.bitwise_count(words).astype(np.int64)
        self.before = np.cumsum(set_bits) - set_bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Of distinct keys."""
        levels, words = [0], []
        while len(keys):
            size = len(keys) // 32 + 1
            place = cls._places(keys, len(words), size)
            alone = np.bincount(place, minlength=64 * size) == 1
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            levels.append(levels[-1] + size)
            keys = keys[~alone[place]]
        return cls(np.array(levels, np.int64), np.concatenate(words) if words else np.zeros(0, np.uint64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        return (mix(keys ^ seed) % np.uint64(64 * size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key.  A key that was not there gets some other key's
        number or -1, so callers compare the keys stored by number."""
        out, rest = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:], strict=False)):
            place = self._places(keys[rest], level, int(end - start))
            word, bit = self.words[start + (place >> 6)], np.uint64(1) << (place & 63).astype(np.uint64)
            here = (word & bit) != 0
            out[rest[here]] = (self.before[start + (place >> 6)] + np.bitwise_count(word & (bit - np.uint64(1))))[here]
            rest = rest[~here]
        return out
