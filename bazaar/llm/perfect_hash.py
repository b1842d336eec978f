"""A minimal perfect hash: n distinct 64-bit keys to the places 0 to n - 1, in a few bits a key."""

from __future__ import annotations

import numpy as np

from bazaar.llm.text_batches import mix

STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    """Levels of bit arrays: a key rests at the first level where it has its bit to itself.

    A key's place is the number of set bits before its own. Keys outside the set get some place or
    -1, so a caller compares the key stored at that place.
    """

    def __init__(self, keys: np.ndarray):
        keys = np.unique(keys.astype(np.uint64))
        self.size = keys.size
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []
        before = 0
        while keys.size:
            slots = max(64, -(-keys.size * 5 // 4 // 64) * 64)
            slot = self._slot(keys, len(self.levels), slots)
            alone = np.bincount(slot, minlength=slots) == 1
            words = np.packbits(alone, bitorder="little").view(np.uint64)
            ones = np.bitwise_count(words).astype(np.int64)
            self.levels.append((slots, words, before + np.cumsum(ones) - ones))
            before += int(ones.sum())
            keys = keys[~alone[slot]]

    @staticmethod
    def _slot(keys: np.ndarray, level: int, slots: int) -> np.ndarray:
        seed = np.uint64((level + 1) * STEP % 2**64)
        return (mix(keys + seed) % np.uint64(slots)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.astype(np.uint64)
        found = np.full(keys.size, -1, np.int64)
        open_ = np.arange(keys.size)
        for level, (slots, words, ranks) in enumerate(self.levels):
            slot = self._slot(keys[open_], level, slots)
            word, bit = words[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[hit]] = (ranks[slot >> 6] + below)[hit]
            open_ = open_[~hit]
        return found
