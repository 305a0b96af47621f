"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

The first phase sorts suffixes into groups by the longest Lyndon word that each
starts with. Groups start out as the suffixes' first bytes and are processed in
descending order: each member points at the nearest suffix before it in a lower
group, and the suffixes pointed at move up behind the rest of their own group,
the further the more members point at them. The second phase walks the array in
ascending order and, by the same pointers, puts the suffixes that come right
before each sorted one at the next free place of their groups. Nothing is
renamed or sorted recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """The starts of the suffixes of ``text`` in ascending order."""
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    group, smaller = _lyndon_groups(text)
    # Group numbers are the places where the groups begin.
    free = list(range(n + 1))
    order = [0] * n
    placed = bytearray(n)
    # The empty suffix comes before all others; what precedes it is the last byte's chain.
    at, nxt = n - 1, 0
    while True:
        while at >= 0 and not placed[at]:
            placed[at] = 1
            g = group[at]
            order[free[g]] = at
            free[g] += 1
            at = smaller[at]
        if nxt == n:
            break
        at = order[nxt] - 1
        nxt += 1
    return np.array(order, np.int64)


def _lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Each suffix's group, and the nearest smaller suffix before it (-1: none)."""
    n = len(text)
    values = np.frombuffer(text, np.uint8)
    counts = np.bincount(values, minlength=256)
    starts = np.r_[0, np.cumsum(counts)[:-1]]
    group = starts[values].tolist()
    by_value = np.argsort(values, kind="stable")
    members = {int(s): by_value[s:s + c].tolist() for s, c in zip(starts, counts) if c}
    # A group takes the places from its number up to its end.
    end_of = {int(s): int(s + c) for s, c in zip(starts, counts) if c}
    start_of = {end: start for start, end in end_of.items()}
    smaller = [-1] * n
    end = n
    while end:
        end = start = start_of[end]
        pointed: dict[int, int] = {}
        for i in members.pop(start):
            if group[i] != start:
                continue
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointed[j] = pointed.get(j, 0) + 1
        if not pointed:
            continue
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in pointed.items():
            key = -times, group[j]
            if key in moves:
                moves[key].append(j)
            else:
                moves[key] = [j]
        for key in sorted(moves) if len(moves) > 1 else moves:
            moved, old = moves[key], key[1]
            stop = end_of[old]
            new = stop - len(moved)
            if new == old:
                continue
            for j in moved:
                group[j] = new
            members[new] = moved
            end_of[old], end_of[new] = new, stop
            start_of[stop], start_of[new] = new, old
    return group, smaller
