"""A minimal perfect hash over 64-bit keys, built and probed with NumPy.

Level by level, keys are hashed to the bits of a table; a key that has a bit to
itself is settled there, the others go to the next level. The number of a key
is the count of set bits before its own, so ``n`` keys get the numbers
``0 .. n - 1`` at about four bits each.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2.0


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of ``keys``, different for every seed."""
    x = keys + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def build(keys: np.ndarray) -> list[bytes]:
    """The levels' bit tables for distinct ``keys`` (unsigned 64-bit)."""
    levels, rest = [], keys
    while len(rest):
        size = -(-max(64, int(BITS_PER_KEY * len(rest))) // 8) * 8
        slots = (mix(rest, len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(slots, minlength=size) == 1
        levels.append(np.packbits(alone).tobytes())
        rest = rest[~alone[slots]]
    return levels


def number(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The number of each key; -1 for some keys that were not built in (others
    get any number, so a caller compares a fingerprint)."""
    out = np.full(len(keys), -1, np.int64)
    rest, before = np.arange(len(keys)), 0
    for level, table in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(table, np.uint8))
        ranks = np.cumsum(bits, dtype=np.int64)
        slots = (mix(keys[rest], level) % np.uint64(len(bits))).astype(np.int64)
        hit = bits[slots] == 1
        out[rest[hit]] = before + ranks[slots[hit]] - 1
        before += int(ranks[-1])
        rest = rest[~hit]
    return out
