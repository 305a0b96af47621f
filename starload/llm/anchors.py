"""Content-defined anchors: where equal passages of two texts are sure to meet.

Every window of ``MATCH`` bytes holds a short gram with the smallest hash of the
window. Those grams are the anchors. They depend on the bytes alone, so two equal
windows have the same anchors at the same places.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

MATCH = 100
GRAM = 20
#: Bytes around an anchor in which all windows that hold it lie.
REACH = MATCH - GRAM
#: A window that holds an anchor has at least half of its other bytes on one side.
SIDE = REACH // 2
#: Windows of a text that are looked at together; a longer text is cut.
LONGEST = 1 << 23

_BASE = 0x100000001B3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to ``n``."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(2 * n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2 ** 64))):
            steps = np.full(size + 1, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    reach = 1
    while reach * 2 <= width:
        values, reach = choose(values[:-reach], values[reach:]), reach * 2
    return choose(values[:reach - width], values[width - reach:]) if reach < width else values


@dataclass
class Anchors:
    """The anchors of a text, each with the run of windows it is the smallest of.

    The windows lie in ``text[start:start + length]``. ``around`` is a hash of
    those bytes and of the anchor's place in them. ``before`` and ``after`` hash
    the anchor with SIDE bytes on one side, 0 if the windows hold fewer there.
    """

    start: np.ndarray
    length: np.ndarray
    gram: np.ndarray
    around: np.ndarray
    before: np.ndarray
    after: np.ndarray


def find(text: bytes) -> Anchors:
    """The anchors of a text; none if it is shorter than a window."""
    if len(text) < MATCH:
        return Anchors(*[np.zeros(0, kind) for kind in (np.int64, np.int64, *[np.uint64] * 4)])
    if len(text) > LONGEST + MATCH - 1:
        parts = []
        for begin in range(0, len(text) - MATCH + 1, LONGEST):
            parts.append(find(text[begin:begin + LONGEST + MATCH - 1]))
            parts[-1].start += begin
        return Anchors(*[np.concatenate([getattr(p, f.name) for p in parts])
                         for f in fields(Anchors)])
    n = len(text)
    up, down = _power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((np.frombuffer(text, np.uint8) + np.uint64(1)) * up[:n], out=sums[1:])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (sums[end] - sums[start]) * down[start]
        h = (h ^ (h >> np.uint64(32))) * _SPREAD
        return h ^ (h >> np.uint64(29))

    at = np.arange(n - GRAM + 1)
    grams = hashed(at, at + GRAM)
    # The leftmost smallest gram of each window: its position fills the low bits.
    smallest = _sliding((grams & ~np.uint64(LONGEST * 2 - 1)) | at.astype(np.uint64), REACH + 1,
                        np.minimum)
    first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
    anchor = (smallest[first] & np.uint64(LONGEST * 2 - 1)).astype(np.int64)
    end = np.r_[first[1:], len(smallest)] - 1 + MATCH
    before = np.where(anchor - SIDE >= first, hashed(np.maximum(anchor - SIDE, 0), anchor + GRAM), 0)
    after = np.where(anchor + GRAM + SIDE <= end,
                     hashed(anchor, np.minimum(anchor + GRAM + SIDE, n)), 0)
    return Anchors(first, end - first, grams[anchor],
                   hashed(first, end) + (anchor - first).astype(np.uint64) * _SPREAD,
                   before.astype(np.uint64), after.astype(np.uint64))
