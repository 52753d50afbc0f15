"""Minimal perfect hash of a set of keys: n keys to the slots 0 to n - 1, without storing a key.

Every level is a bit array.  A key whose position on a level no other remaining key
shares is placed there; the others go on to the next, smaller level.  A key's slot is the
number of set bits before its own.  With two bits a key, a lookup takes under two levels
on average, whatever the number of keys.
"""

from __future__ import annotations

import struct

import numpy as np

from streamtables.llm.text import mix

_MAGIC = b"MPH1"
_HEAD = struct.Struct("<4sIQ")
_MOST_LEVELS = 64


def _position(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(h1 + np.uint64(level + 1) * h2) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Slots for keys that are given as two independent 64-bit hashes."""

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.rank = np.concatenate([[0], np.cumsum(bits)])

    @classmethod
    def build(cls, h1: np.ndarray, h2: np.ndarray) -> PerfectHash:
        """Raises ValueError if two keys have the same pair of hashes."""
        sizes, levels, left = [], [], np.arange(len(h1))
        while len(left):
            if len(sizes) == _MOST_LEVELS:
                raise ValueError("keys are not distinct")
            size = max(64, -(-2 * len(left) // 8) * 8)
            at = _position(h1[left], h2[left], len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for keys that are surely not in the set; others need a fingerprint check."""
        out = np.full(len(h1), -1, np.int64)
        left, before = np.arange(len(h1)), 0
        for level, size in enumerate(self.sizes):
            at = before + _position(h1[left], h2[left], level, size)
            found = self.bits[at]
            out[left[found]] = self.rank[at[found]]
            left, before = left[~found], before + size
        return out

    def to_bytes(self) -> bytes:
        return _HEAD.pack(_MAGIC, len(self.sizes), int(self.rank[-1])) + np.array(self.sizes, "<u8").tobytes() + np.packbits(self.bits).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> tuple[PerfectHash, int]:
        """The hash and the length of its bytes."""
        magic, levels, _ = _HEAD.unpack_from(data)
        if magic != _MAGIC:
            raise ValueError("not a perfect hash")
        sizes = np.frombuffer(data, "<u8", levels, _HEAD.size).astype(int).tolist()
        begin, total = _HEAD.size + 8 * levels, sum(sizes)
        packed = np.frombuffer(data, np.uint8, -(-total // 8), begin)
        return cls(sizes, np.unpackbits(packed, count=total).astype(bool)), begin + len(packed)
