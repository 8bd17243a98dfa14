"""Repeated substrings of a limited text, from its Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

#: Symbols below the bytes: the end of the whole text, and the end of each part.
END, BREAK, FIRST = 0, 1, 2
_PACKED = 7


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The parts as one array of symbols, each closed by a break, and where each begins."""
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"\0".join(parts) + b"\0\0", np.uint8).astype(np.uint16) + np.uint16(FIRST)
    text[begins + sizes - 1], text[-1] = BREAK, END
    return text, begins


def _packed(text: np.ndarray) -> np.ndarray:
    padded = np.concatenate((text.astype(np.int64), np.zeros(_PACKED, np.int64)))
    keys = np.zeros(len(text), np.int64)
    for j in range(_PACKED):
        keys = keys << 9 | padded[j : j + len(text)]
    return keys


def _argsort(keys: np.ndarray, bits: int) -> np.ndarray:
    """Sorts ``keys`` of so many bits; with room for the row numbers beside them, their values are sorted, which is faster."""
    own = len(keys).bit_length()
    if bits + own > 63:
        return np.argsort(keys)
    return np.sort(keys << own | np.arange(len(keys))) & ((1 << own) - 1)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Where the suffixes of ``text`` start, sorted by at least their first ``depth`` symbols.

    Doubles the length that is sorted by; suffixes that already have a place of their own are left alone."""
    keys, length = _packed(text) >> 9 * (_PACKED - 4), 4
    order = _argsort(keys, 9 * length)
    new = np.concatenate(([True], np.diff(keys[order]) != 0))
    rank = np.zeros(len(text) + 2 * depth, np.int64)
    rows, bits = np.arange(len(text)), len(text).bit_length()
    place = np.maximum.accumulate(np.where(new, rows, 0)) + 1
    rank[order] = place
    rows = np.flatnonzero(~(new & np.append(new[1:], True)))
    while length < depth and len(rows):
        at = order[rows]
        keys = rank[at] << bits | rank[at + length]
        by = _argsort(keys, 2 * bits)
        at, keys = at[by], keys[by]
        order[rows] = at
        new = np.concatenate(([True], np.diff(keys) != 0))
        # Rows of one group lie next to each other, so places follow from the first row of each new group.
        rank[at] = np.maximum.accumulate(np.where(new, rows, 0)) + 1
        rows, length = rows[~(new & np.append(new[1:], True))], 2 * length
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, shortest: int) -> np.ndarray:
    """For each row of ``order`` the symbols it shares with the row before, where fewer than ``shortest``; -1 for more.

    The rows that start with a given string form an interval. Starting from all strings of a few symbols, each
    interval is extended by every symbol that comes before it, all intervals of one length at a time. An end of
    an interval that no shorter string has found tells the common prefix there; if one has, nothing further left
    can be new and the interval is dropped (Beller et al. 2013). The search stops at ``shortest``, so longer repeats
    cost nothing. Strings with a break inside are only followed as far as they concern others."""
    n = len(text)
    keys = _packed(text)[order]
    differ = keys[1:] ^ keys[:-1]
    prefix = np.full(n + 1, -1, np.int32)
    prefix[0] = prefix[n] = 0
    apart = np.flatnonzero(differ)
    prefix[apart + 1] = sum((differ[apart] >> (9 * (_PACKED - j)) == 0).astype(np.int32) for j in range(1, _PACKED))

    before = text[order - 1]
    by_symbol = np.argsort(before, kind="stable")
    leads_to = np.empty(n, np.int64)
    leads_to[by_symbol] = np.arange(n)
    run_begins = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
    run_of = np.searchsorted(run_begins, np.arange(n), "right") - 1
    run_begins = np.append(run_begins, n)

    edges = np.concatenate(([0], apart + 1, [n]))
    found = prefix[edges[1:]] == _PACKED - 1
    low, high = edges[:-1][found], edges[1:][found]
    for length in range(_PACKED, shortest):
        if not len(low):
            break
        first = run_of[low]
        runs = run_of[high - 1] - first + 1
        skipped = np.cumsum(runs) - runs
        interval = np.repeat(np.arange(len(low)), runs)
        run = np.arange(len(interval)) + (first - skipped)[interval]
        begin, end = np.maximum(run_begins[run], low[interval]), np.minimum(run_begins[run + 1], high[interval])
        symbol = before[begin]
        a = leads_to[begin]
        b = a + end - begin
        inside = symbol >= FIRST
        a, b, interval, symbol = a[inside], b[inside], interval[inside], symbol[inside]
        # Runs of one interval with the same symbol lead to neighbouring rows: together they are the longer string's.
        by = np.argsort(a)
        a, b, own = a[by], b[by], interval[by] * (1 << 9) + symbol[by]
        new = np.concatenate(([True], own[1:] != own[:-1])) if len(a) else np.zeros(0, bool)
        a, b = a[new], b[np.append(new[1:], True)] if len(b) else b
        fresh = prefix[b] < 0
        low, high = a[fresh], b[fresh]
        prefix[high] = length
    return prefix[:n]


def repeated_starts(parts: list[bytes], counted: np.ndarray, copies: np.ndarray, shortest: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each part, which of its first ``counted`` positions start a string of ``shortest`` bytes that starts at
    another such position too, or lies in a part that has ``copies``; and of each such string one (part, position)."""
    text, begins = joined(parts)
    order = suffix_order(text, shortest)
    group = np.cumsum(common_prefixes(text, order, shortest) >= 0)
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, begins, 1 + copies.astype(np.int64))
    np.add.at(edge, begins + counted, -1 - copies.astype(np.int64))
    weight = np.cumsum(edge)[order]
    hit = (weight > 0) & (np.bincount(group, weight)[group] > 1)
    rows = np.flatnonzero(hit)
    repeated = np.zeros(len(text), bool)
    repeated[order[rows]] = True
    one = order[rows[np.unique(group[rows], return_index=True)[1]]]
    part = np.searchsorted(begins, one, "right") - 1
    return [repeated[a : a + n] for a, n in zip(begins.tolist(), counted.tolist())], np.stack([part, one - begins[part]], 1)
