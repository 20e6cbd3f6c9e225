"""Incident groups against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from civicflow.operators.incidents import EARTH_RADIUS, incident_groups

SCHEMA = "unique_key bigint, complaint_type string, created_date timestamp, latitude double, longitude double"
START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def metres_apart(a, b) -> float:
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, r[3:5])) for r in (a, b)]
    part = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1, math.sqrt(part)))


def by_all_pairs(rows, metres=150, hours=24) -> dict[int, tuple[int, int]]:
    def usable(r):
        return r[1] is not None and None not in r[3:5] and abs(r[3]) <= 90 and abs(r[4]) <= 180

    group = {r[0]: r[0] for r in rows}
    for i, a in enumerate(rows):
        for b in rows[:i]:
            if usable(a) and usable(b) and a[1] == b[1] and abs(a[2] - b[2]) <= dt.timedelta(hours=hours) and metres_apart(a, b) <= metres:
                old, new = sorted((group[a[0]], group[b[0]]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    sizes = list(group.values())
    return {k: (g, sizes.count(g)) for k, g in group.items()}


def found(spark, rows, **limits):
    return {r[0]: (r[1], r[2]) for r in incident_groups(spark.createDataFrame(rows, SCHEMA), **limits).collect()}


@pytest.mark.parametrize("lat, lon", [(40.7, -73.9), (0.0, 180.0), (89.9995, 10.0)])
def test_made_up_places(spark, lat, lon):
    """A city, the date line and the pole; a third of the requests come from one address."""
    draw = random.Random(7)
    rows = []
    for key in draw.sample(range(10_000), 240):
        north, east = draw.uniform(-0.008, 0.008), draw.uniform(-0.008, 0.008) / max(math.cos(math.radians(lat)), 0.001)
        if key % 3 == 0:
            north = east = 0.0
        there = (lon + east + 180) % 360 - 180
        when = START + dt.timedelta(seconds=draw.randrange(6 * 86_400))
        rows.append((key, draw.choice(["Noise", "Noise", "Heat"]), when, min(lat + north, 90.0), there))
    want = by_all_pairs(rows)
    assert 1 < len({g for g, _ in want.values()}) < 230
    assert found(spark, rows) == want
    assert found(spark, rows, metres=400.0, hours=5.0) == by_all_pairs(rows, 400, 5)


def test_limits_and_odd_rows(spark):
    day, us = dt.timedelta(days=1), dt.timedelta(microseconds=1)
    rows = [
        (9, "Noise", START, 40.0, -73.0), (8, "Noise", START + day, 40.0, -73.0), (7, "Noise", START + 2 * day + us, 40.0, -73.0),
        (6, "noise", START, 40.0, -73.0), (5, None, START, 40.0, -73.0), (4, None, START, 40.0, -73.0),
        (3, "Noise", START, None, -73.0), (2, "Noise", START, math.nan, -73.0), (1, "Noise", START, 40.0, 287.0),
        (0, "Noise", START, math.inf, -73.0),
    ]
    assert found(spark, rows) == {9: (8, 2), 8: (8, 2)} | {k: (k, 1) for k in range(8)}
    assert found(spark, []) == {}
    with pytest.raises(ValueError):
        found(spark, rows, metres=0)
