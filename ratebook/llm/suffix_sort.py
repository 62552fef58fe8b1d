"""Suffix arrays by grouping, in linear time and without renaming the text recursively.

Suffixes with the same longest Lyndon prefix form a group.  Groups are completed from the
largest to the smallest: every suffix of a finished group points to the nearest earlier suffix
of a smaller group, whose own prefix thereby grows, which splits that suffix off from its
group.  A walk over the finished order then places each suffix behind the one that follows its
prefix, group by group."""

from __future__ import annotations

from collections import Counter

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of a sequence of non-negative integers, in ascending order."""
    n = len(text) + 1
    symbols = np.concatenate([np.asarray(text, np.int64) + 1, [0]])  # ends in a symbol smaller than all
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    first = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]])
    order = by_symbol.tolist()  # suffixes by group, groups in ascending order
    place = [0] * n
    for i, s in enumerate(order):
        place[s] = i
    starts = np.empty(n, np.int64)
    starts[by_symbol] = np.repeat(first, np.diff(np.r_[first, n]))
    group = starts.tolist()  # where the group of each suffix begins in order
    size = [0] * n
    for a, b in zip(first.tolist(), np.diff(np.r_[first, n]).tolist()):
        size[a] = b
    smaller = [-1] * n

    end = n
    while end > 0:
        begin = group[order[end - 1]]
        members = order[begin:end]
        end = begin
        if len(members) > 1:
            members.sort()
        pointed = []
        for s in members:
            j = s - 1
            while j >= 0 and group[j] >= begin:
                j = smaller[j]
            smaller[s] = j
            if j >= 0:
                pointed.append(j)
        if not pointed:
            continue
        if len(pointed) == 1:
            rounds = [pointed]
        else:
            times = Counter(pointed)
            most = max(times.values())
            if most == 1:
                rounds = [pointed]
            else:
                rounds = [[] for _ in range(most)]
                for j, k in times.items():
                    rounds[most - k].append(j)
        for some in rounds:  # those whose prefix grew by more come later in the order
            moved: dict[int, int] = {}
            for j in some:  # to the end of their group
                g = group[j]
                k = moved.get(g, 0) + 1
                moved[g] = k
                to, at = g + size[g] - k, place[j]
                other = order[to]
                order[to], order[at] = j, other
                place[j], place[other] = to, at
            for g, k in moved.items():
                rest = size[g] - k
                if rest:
                    size[g] = rest
                    new = g + rest
                    size[new] = k
                    for i in range(new, new + k):
                        group[order[i]] = new

    result = [-1] * n
    free = list(range(n))  # by group: where its next suffix goes
    placed = bytearray(n)
    result[0] = n - 1
    placed[n - 1] = 1
    for i in range(n):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            g = group[s]
            result[free[g]] = s
            free[g] += 1
            placed[s] = 1
            s = smaller[s]
    return np.array(result[1:], np.int64)
