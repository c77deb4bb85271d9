"""A minimal perfect hash over distinct 64-bit keys, built and probed with numpy.

Each level hashes the keys that are left into a bit array a little larger than their number
and settles those that land alone. A key's slot is the count of set bits before its own, so
n keys fill the slots 0 to n-1 at about three bits a key, and the keys are not stored.
A key that was not built in may get any slot: callers check what the slot holds.
"""

from __future__ import annotations

import numpy as np

from gridhouse.llm.text import mix

#: Bits in a level for each key that reaches it.
ROOM = 1.5


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The levels' packed bit arrays for distinct ``uint64`` keys."""
    levels: list[np.ndarray] = []
    while len(keys):
        if len(levels) > 60:
            raise ValueError("the keys are not distinct")
        size = -(-int(len(keys) * ROOM + 8) // 8) * 8
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[places]]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's slot, or -1 for a key that no level settles."""
    found = np.full(len(keys), -1, np.int64)
    before, left = 0, np.arange(len(keys))
    for level, packed in enumerate(levels):
        if not len(left):
            break
        bits = np.unpackbits(packed)
        ranks = np.cumsum(bits)
        places = _places(keys[left], level, len(bits))
        hit = bits[places] == 1
        found[left[hit]] = before + ranks[places[hit]] - 1
        before, left = before + int(ranks[-1]), left[~hit]
    return found
