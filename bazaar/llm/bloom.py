"""Blocked Bloom filters over 64-bit hashes: all bits of a key lie in one 64-bit block."""

from __future__ import annotations

import numpy as np

from bazaar.llm.text_batches import mix

BITS_PER_KEY = 24
BITS_SET = 6
SIX = np.uint64(6)


def blocks_for(keys: int, most: int) -> int:
    """The number of blocks for so many keys, ``most`` at most. A fuller filter is less choosy, but never wrong."""
    return max(1, min(most, -(-keys * BITS_PER_KEY // 64)))


def bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that each key sets in its block."""
    found, draw = np.zeros(hashes.size, np.uint64), mix(hashes)
    for _ in range(BITS_SET):
        found |= np.uint64(1) << (draw & np.uint64(63))
        draw >>= SIX
    return found


def block(hashes: np.ndarray, blocks: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def may_hold(filter_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter. All keys that are in it may."""
    own = bits(hashes)
    return filter_[block(hashes, filter_.size)] & own == own
