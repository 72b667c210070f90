"""Suffix order by grouping, without sorting names again and again.

Suffixes are grouped by their longest prefix that is a Lyndon word (a word
smaller than all its proper suffixes). Groups are processed from the highest
down: each suffix finds the nearest one to its left in a lower group, and those
found move up within their group, as they now share a longer prefix. At the end
every group has its place, and one pass over the order fills the groups: a
suffix settles once the suffix behind its Lyndon prefix has.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def suffix_order(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order of the suffixes."""
    group, before = _lyndon_groups(text)
    n = len(text)
    order, free, settled = [0] * n, list(range(n)), bytearray(n)

    def settle(i: int) -> None:
        while i >= 0 and not settled[i]:
            place = free[group[i]]
            free[group[i]] += 1
            order[place] = i
            settled[i] = 1
            i = before[i]

    # The empty suffix comes first; those that lead up to it settle at once.
    settle(n - 1)
    for at in range(n):
        settle(order[at] - 1)
    return order


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """The first place of each suffix's group, and the nearest smaller suffix to its left (or -1)."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place, group, stop, before = [0] * n, [0] * n, [0] * n, [-1] * n
    first = 0
    for at, i in enumerate(order):
        if text[i] != text[order[first]]:
            first = at
        place[i], group[i], stop[first] = at, first, at + 1
    end = n
    while end:
        start = group[order[end - 1]]
        reached: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            left = i - 1
            while left >= 0 and group[left] >= start:
                left = before[left]
            before[i] = left
            if left >= 0:
                reached[left] = reached.get(left, 0) + 1
        moving = defaultdict(list)
        for i, times in reached.items():
            moving[times, group[i]].append(i)
        # Those followed by more repeats of this group's prefix go further up.
        for (_, old), members in sorted(moving.items(), reverse=True):
            top = stop[old]
            fresh = top - len(members)
            if fresh == old:
                continue
            for i in members:
                top -= 1
                other, here = order[top], place[i]
                order[here], order[top] = other, i
                place[other], place[i] = here, top
                group[i] = fresh
            stop[fresh], stop[old] = stop[old], fresh
        end = start
    return group, before
