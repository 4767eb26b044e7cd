"""Suffix array by linear grouping, for short texts.

Suffixes are first grouped by their Lyndon prefix.  Groups are intervals of the
future array and are handled from the highest down: each member points to the
nearest earlier suffix of a lower group, and those suffixes move, by how many
members point to them, to the upper end of their own group.  Then one pass in
ascending order places every suffix: those whose Lyndon prefix ends where the
current suffix starts take the next free place of their groups.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of ``text`` in ascending order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    place = [0] * n
    group = [0] * n
    end = [0] * (n + 1)
    first = 0
    for i, s in enumerate(order):
        place[s] = i
        if text[s] != text[order[first]]:
            end[first] = i
            first = i
        group[s] = first
    end[first] = n
    lower = [-1] * n

    top = n
    while top:
        low = group[order[top - 1]]
        pointed: dict[int, int] = {}
        for s in sorted(order[low:top]) if top - low > 1 else (order[low],):
            p = s - 1
            while p >= 0 and group[p] >= low:
                p = lower[p]
            lower[s] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        top = low
        by_count: dict[int, list[int]] = {}
        for p, times in pointed.items():
            by_count.setdefault(times, []).append(p)
        for times in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for p in by_count[times]:
                g = group[p]
                to = moved[g] = moved.get(g, end[g]) - 1
                other, at = order[to], place[p]
                order[at], order[to] = other, p
                place[other], place[p] = at, to
            for g, begin in moved.items():
                if begin > g:
                    end[begin], end[g] = end[g], begin
                    for i in range(begin, end[begin]):
                        group[order[i]] = begin

    free = list(range(n))
    done = [False] * n
    found = [0] * n
    for i in range(-1, n):
        s = (found[i] if i >= 0 else n) - 1
        while s >= 0 and not done[s]:
            g = group[s]
            found[free[g]] = s
            free[g] += 1
            done[s] = True
            s = lower[s]
    return found
