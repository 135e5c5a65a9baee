"""The sorted suffixes of many short strings, built one column of symbols at a time.

The Burrows-Wheeler transform of a collection lists, for every suffix in sorted
order, the symbol before it.  Each round puts one more symbol of every string in
front of its longest suffix so far: the place of the longer suffix follows from
counting equal symbols before it, and the transform is rewritten from front to
back with the new entries in between.
"""

from __future__ import annotations

import numpy as np


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _by_symbol(transform: np.ndarray) -> np.ndarray:
    """Places in the order of their symbols, without those where a string is complete."""
    return np.argsort(transform, kind="stable")[np.count_nonzero(transform == 0) :].astype(np.int32)


def build_transform(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The transform of the strings ``text[start:end]``, none of them empty.

    The symbols of ``text`` are positive; 0 stands before a whole string.  The
    first entries belong to the empty suffixes, in the order of the strings.
    """
    count, at = len(starts), ends - 1
    transform, place, active = text[at].astype(np.uint8), np.arange(len(starts)), np.arange(len(starts))
    while len(active):
        order = _by_symbol(transform)
        rank = np.empty(len(transform), np.int32)
        rank[order] = np.arange(count, count + len(order), dtype=np.int32)
        place = rank[place]
        at = at - 1
        done = at < starts[active]
        longer = np.empty(count + len(order), np.uint8)
        old = np.ones(len(longer), bool)
        old[place] = False
        longer[old] = transform
        longer[place] = np.where(done, 0, text[at])
        transform, place, active, at = longer, place[~done], active[~done], at[~done]
    return transform


def common_prefixes(transform: np.ndarray, count: int, length: int) -> np.ndarray:
    """A number for each sorted suffix, equal for those that share their first ``length`` symbols.

    Suffixes share a + b symbols with the one before if they share the first a,
    and what follows these shares b; so known lengths are added up.
    """
    order = _by_symbol(transform)
    # Where each suffix continues after its first symbol.
    step = np.zeros(len(transform), np.int32)
    step[count:] = order
    symbols = transform[order]
    shared = np.zeros(len(transform), bool)
    shared[count + 1 :] = symbols[1:] == symbols[:-1]

    def joined(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        groups = np.cumsum(~b[0], dtype=np.int32)[a[1]]
        both = a[0].copy()
        both[1:] &= groups[1:] == groups[:-1]
        return both, b[1][a[1]]

    power, total = (shared, step), None
    while length:
        if length & 1:
            total = power if total is None else joined(total, power)
        length >>= 1
        if length:
            power = joined(power, power)
    return np.cumsum(~total[0], dtype=np.int32)


def window_groups(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` symbols of each string, in order, a number that equal runs share."""
    count, sizes = len(starts), ends - starts - window + 1
    transform = build_transform(text, starts, ends)
    groups = common_prefixes(transform, count, window)
    longer = np.zeros(len(transform), np.int32)
    order = _by_symbol(transform)
    longer[order] = np.arange(count, len(transform), dtype=np.int32)
    found = np.empty(int(sizes.sum()), np.int32)
    # Walk all strings from their empty suffixes to the whole strings.
    place, active, last = np.arange(count), np.arange(count), np.cumsum(sizes) - 1
    for length in range(1, int((ends - starts).max(initial=0)) + 1):
        on = (ends - starts)[active] >= length
        place, active = longer[place[on]], active[on]
        if length >= window:
            found[last[active] - (length - window)] = groups[place]
    return found
