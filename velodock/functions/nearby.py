"""Which rows of one group lie near each other, found without listing all near pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from velodock.functions.geo import EARTH_RADIUS_M

#: The cubes that can hold something within reach, the nearest first; each cube but the middle one has its opposite.
STEPS = np.array(sorted(product(range(-2, 3), repeat=3), key=lambda step: (sum(s * s for s in step), step)))
#: Makes one number of a cube; rows of two cubes may share it, so distances are always measured.
FOLD = np.array([1, 1_000_003, 1_000_003**2, 1_000_003**3])


def in_space(lat: str, lon: str) -> list[Column]:
    """``x``, ``y`` and ``z`` in metres from the centre of the Earth, of a position in degrees."""
    a, b = F.radians(lat), F.radians(lon)
    return [(EARTH_RADIUS_M * axis).alias(name) for name, axis in (("x", F.cos(a) * F.cos(b)), ("y", F.cos(a) * F.sin(b)), ("z", F.sin(a)))]


def near_rows(seekers: np.ndarray, others: np.ndarray, polls: tuple[np.ndarray, np.ndarray], reach: int, every_cube: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of seekers and others of the same poll at most ``reach`` metres apart, rounded to metres.

    Space is cut into cubes so small that all rows of one cube are within
    reach.  With ``every_cube``, a seeker gets one near row from its own cube
    and from each around it (of two opposite cubes only one is searched), which
    connects all that near pairs connect if seekers and others are the same
    rows.  Otherwise it gets one near row at all.
    """
    # The straight line through the Earth that belongs to the way over the ground.
    limit = 2 * EARTH_RADIUS_M * np.sin(min((reach + 0.5) / (2 * EARTH_RADIUS_M), np.pi / 2))
    edge = limit / 1.7321
    # Time is a fourth axis, on which no two polls are within reach.
    a, b = (np.column_stack([at, 4.0 * edge * poll]) for at, poll in zip((seekers, others), polls))
    keys, held = (np.floor(at / edge).astype("int64") @ FOLD for at in (a, b))
    order = np.argsort(held, kind="stable")
    held, left = held[order], np.arange(len(a))
    for step in STEPS:
        if every_cube and tuple(step) < (0, 0, 0):
            continue
        wanted = keys[left] + step @ FOLD[:3]
        at, end = np.searchsorted(held, wanted), np.searchsorted(held, wanted, "right")
        found, todo = np.full(len(left), -1), np.flatnonzero(at < end)
        while len(todo):
            other = order[at[todo]]
            near = ((a[left[todo]] - b[other]) ** 2).sum(axis=1) < limit**2
            found[todo[near]] = other[near]
            at[todo] += 1
            todo = todo[~near & (at[todo] < end[todo])]
        hit = found >= 0
        yield left[hit], found[hit]
        if not every_cube:
            left = left[~hit]


def linked_groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that links between ``a`` and ``b`` lead to."""
    root = np.arange(size)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root
