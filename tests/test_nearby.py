"""Near rows of a group: the same connections as all near pairs, without listing them."""

from __future__ import annotations

import numpy as np

from velodock.functions.nearby import linked_groups, near_rows

EARTH_M = 6_371_000


def _places(rng, size, metres):
    """Positions in a square of ``metres`` on the ground, in metres from the centre of the Earth."""
    lat, lon = np.radians(19.4) + rng.random(size) * metres / EARTH_M, np.radians(-99.1) + rng.random(size) * metres / EARTH_M
    return EARTH_M * np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def test_near_rows_connect_what_all_near_pairs_connect():
    rng = np.random.default_rng(5)
    for metres in (500, 3000, 9000):
        at, poll = _places(rng, 400, metres), rng.integers(0, 3, 400)
        near = (np.linalg.norm(at[:, None] - at[None], axis=2) < 300.5) & (poll[:, None] == poll[None])
        a, b = (np.concatenate(ends) for ends in zip(*near_rows(at, at, (poll, poll), 300, every_cube=True)))
        assert near[a, b].all()
        assert (linked_groups(400, a, b) == linked_groups(400, *np.nonzero(near))).all()
        some = rng.random(400) < 0.3
        found = np.concatenate([a for a, _ in near_rows(at[some], at[~some], (poll[some], poll[~some]), 300, every_cube=False)])
        assert sorted(found) == np.flatnonzero(near[some][:, ~some].any(axis=1)).tolist()


def test_links_grow_with_the_stations_of_an_area_not_with_their_pairs():
    rng, links = np.random.default_rng(6), []
    for size in (1000, 4000):
        at, poll = _places(rng, size, 600), np.zeros(size)
        links.append(sum(len(a) for a, _ in near_rows(at, at, (poll, poll), 300, every_cube=True)))
    assert links[1] < 5 * links[0] < 5 * 1000 * 30


def test_a_seeker_gets_one_near_row_however_many_there_are():
    rng = np.random.default_rng(7)
    at, poll = _places(rng, 3000, 200), np.zeros(3000)
    found = np.concatenate([a for a, _ in near_rows(at[:500], at[500:], (poll[:500], poll[500:]), 300, every_cube=False)])
    assert sorted(found) == list(range(500))
