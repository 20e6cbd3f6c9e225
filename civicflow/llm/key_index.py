"""A minimal perfect hash from document keys to places, with fingerprints against other keys.

Level by level, keys that hash to a bit of their own settle there and the rest move on to a
smaller level. A key's number is the count of set bits before its bit, so ``n`` keys fill
``n`` entries without gaps and no key is stored.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2
RANK_BITS = 512  # set bits are counted ahead for each block of so many


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """A one-to-one mix of 64-bit keys, another for each level."""
    x = keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Numbers ``n`` distinct 64-bit keys from 0 to ``n - 1``."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray):
        self.sizes, self.bits, self.fingerprints = sizes, bits, fingerprints
        counts = np.bitwise_count(bits).reshape(-1, RANK_BITS // 8).sum(1, dtype=np.int64)
        self.before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        left, sizes, levels = keys, [], []
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 8) * 8
            place = (_mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[place]]
        bits = np.concatenate(levels) if levels else np.zeros(0, bool)
        bits = np.packbits(np.pad(bits, (0, -len(bits) % RANK_BITS)), bitorder="little")
        index = cls(np.array(sizes, "<u8"), bits, np.zeros(len(keys), "<u4"))
        index.fingerprints[index._numbers(keys)] = _mixed(keys, -2).astype("<u4")
        return index

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; keys that were not indexed get any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        open_keys, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = base + (_mixed(keys[open_keys], level) % np.uint64(size)).astype(np.int64)
            hit = (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
            out[open_keys[hit]] = self._rank(at[hit])
            open_keys, base = open_keys[~hit], base + size
        return out

    def _rank(self, at: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        block = at // RANK_BITS
        rows = self.bits.reshape(-1, RANK_BITS // 8)[block]
        inside = at % RANK_BITS
        whole = np.arange(RANK_BITS // 8) < (inside >> 3)[:, None]
        partial = rows[np.arange(len(at)), inside >> 3] & ((1 << (inside & 7)) - 1).astype(np.uint8)
        return self.before[block] + (np.bitwise_count(rows) * whole).sum(1, dtype=np.int64) + np.bitwise_count(partial)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 where the stored fingerprint shows that the key is not there."""
        numbers = self._numbers(keys)
        if len(self.fingerprints):
            numbers[self.fingerprints[numbers] != _mixed(keys, -2).astype("<u4")] = -1
        return numbers
