"""Minimal perfect hashing of 64-bit keys: n keys get the slots 0 to n - 1, at a few bits a key.

Keys are hashed into a bitmap twice their number. Those that have a bit to
themselves keep it; the others go on to a further, smaller bitmap. A key's
slot is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from pagepulse.llm.wordhash import mix


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(np.r_[0, np.bitwise_count(bits).astype(np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct unsigned 64-bit keys."""
        sizes, maps = [], []
        while len(keys):
            sizes.append(-(-2 * len(keys) // 64) * 64)
            place = cls._places(keys, len(sizes) - 1, sizes[-1])
            alone = np.bincount(place, minlength=sizes[-1]) == 1
            maps.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.uint64), np.concatenate(maps) if maps else np.empty(0, np.uint64))

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + mix(np.uint64([level + 1]))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; other keys get any slot or -1, so callers compare with the key stored there."""
        found = np.full(len(keys), -1)
        open_keys = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes.tolist()):
            place = self._places(keys[open_keys], level, size)
            word, bit = start + place // 64, (place % 64).astype(np.uint64)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_keys[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_keys = open_keys[~hit]
            start += size // 64
        return found

    def packed(self) -> np.ndarray:
        return np.r_[np.uint64([len(self.sizes)]), self.sizes, self.bits]

    @classmethod
    def unpacked(cls, values: np.ndarray) -> PerfectHash:
        levels = int(values[0])
        return cls(values[1 : 1 + levels], values[1 + levels :])
