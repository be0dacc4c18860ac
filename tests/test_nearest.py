"""Nearest buildings, compared with the distance to points laid closely along every edge."""

from __future__ import annotations

import math
import random

import numpy as np

from geolake.operators import nearest
from geolake.operators.nearest import link_to_nearest
from geolake.operators.proximity import EARTH_RADIUS_M

from .shapes import box, multipolygon, point, polygon

ROWS = "id string, version int, geometry binary"


def _along(ring, steps=400):
    """Points on the edges; edges that cross the antimeridian go the short way."""
    for (x0, y0), (x1, y1) in zip(ring, [*ring[1:], ring[0]]):
        dx = (x1 - x0 + 180) % 360 - 180
        yield from ((x0 + dx * i / steps, y0 + (y1 - y0) * i / steps) for i in range(steps))


def _least(x, y, spots):
    lon, lat = np.radians(spots[:, 0]), np.radians(spots[:, 1])
    px, py = math.radians(x), math.radians(y)
    a = np.sin((lat - py) / 2) ** 2 + math.cos(py) * np.cos(lat) * np.sin((lon - px) / 2) ** 2
    return float(2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(a)).min())


def test_equals_brute_force(spark):
    draw = random.Random(8)
    rings = {}
    for i in range(150):
        x, y, w = draw.uniform(-180, 180), draw.uniform(-89, 89), draw.choice([0.001, 0.01, 2.0])
        if i < 60:  # a dense town
            x, y, w = draw.gauss(10, 0.02), draw.gauss(50, 0.02), 0.0005
        if i >= 140:  # across the antimeridian
            x, w = 179.9995, 0.001
        wrap = lambda v: (v + 180) % 360 - 180
        rings[f"b{i}"] = [(wrap(a), b) for a, b in box(x, y, x + w, y + w / 2)]
    spots = {name: np.array(list(_along(ring))) for name, ring in rings.items()}
    corners = {name: (ring[0][0], ring[0][1], (ring[1][0] - ring[0][0]) % 360, ring[2][1] - ring[0][1]) for name, ring in rings.items()}
    places = {f"p{i}": (draw.uniform(-180, 180), draw.uniform(-90, 90)) for i in range(120)}
    places |= {f"t{i}": (draw.gauss(10, 0.03), draw.gauss(50, 0.03)) for i in range(60)}
    places |= {f"a{i}": (draw.choice([-179.99, 179.99]), draw.uniform(-80, 80)) for i in range(20)} | {"north": (0.0, 90.0)}
    places |= {f"in{name}": (x + w / 3, y + h / 3) for name, (x, y, w, h) in list(corners.items())[60:90]}

    def distance(place, name):
        (px, py), (x, y, w, h) = place, corners[name]
        return 0.0 if (px - x) % 360 <= w and y <= py <= y + h else _least(px, py, spots[name])

    buildings = spark.createDataFrame([(name, 1, bytearray(polygon(ring))) for name, ring in rings.items()], ROWS)
    rows = link_to_nearest(spark.createDataFrame([(name, 1, bytearray(point(*at))) for name, at in places.items()], ROWS), buildings).collect()
    assert {r.id for r in rows} == set(places)
    for r in rows:
        least = min(distance(places[r.id], name) for name in rings)
        assert abs(r.distance_m - least) <= 0.005 * least + 1e-3, (r, least)
        assert abs(distance(places[r.id], r.building_id) - least) <= 0.005 * least + 1e-3


def test_holes_versions_and_missing_geometries(spark):
    ring = polygon(box(0, 0, 0.01, 0.01), box(0.002, 0.002, 0.008, 0.008))
    buildings = [("ring", 1, ring), ("parts", 1, multipolygon(polygon(box(1, 0, 1.01, 0.01)), polygon(box(2, 0, 2.01, 0.01)))), ("moved", 1, polygon(box(0.004, 0.004, 0.006, 0.006)))]
    buildings += [("moved", 2, polygon(box(50, 0, 50.01, 0.01))), ("none", 1, None), ("cut", 1, ring[:30]), ("dot", 1, point(0.005, 0.005))]
    places = [("yard", 1, point(0.005, 0.005)), ("wall", 1, point(0.001, 0.005)), ("second", 1, point(2.005, 0.005)), ("null", 1, None), ("empty", 1, point(math.nan, math.nan))]
    places += [("two", 1, point(60, 0)), ("two", 3, point(60, 0)), ("two", 3, point(0.001, 0.001)), ("line", 1, b"x")]
    table = lambda rows: spark.createDataFrame([(i, v, g and bytearray(g)) for i, v, g in rows], ROWS)
    found = {r.id: (r.building_id, r.distance_m and round(r.distance_m)) for r in link_to_nearest(table(places), table(buildings)).collect()}
    assert found.pop("yard") == ("ring", 334)
    assert found == {"wall": ("ring", 0), "second": ("parts", 0), "two": ("ring", 0), "null": (None, None), "empty": (None, None), "line": (None, None)}
    assert {r.building_id for r in link_to_nearest(table(places), table([])).collect()} == {None}
    assert link_to_nearest(table([]), table(buildings)).collect() == []


def test_points_are_not_shuffled_at_every_level(spark, monkeypatch):
    steps, store = [], nearest.materialize
    monkeypatch.setattr(nearest, "materialize", lambda df, name: steps.append(df) or store(df, name))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        points = spark.createDataFrame([(1, 0.0, 0.0), (2, 90.0, 10.0)], "point int, lon double, lat double")
        polygons = spark.createDataFrame([("a", bytearray(polygon(box(0, 0, 1, 1)))), ("b", bytearray(polygon(box(80, 0, 81, 1))))], "polygon string, geometry binary")
        found = nearest.nearest_polygons(points, polygons)
        assert {r.point: r.polygon for r in found.collect()} == {1: "a", 2: "b"}
        shuffles = [df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") for df in [*steps, found]]
        assert sum(shuffles) < 12, shuffles
    finally:
        spark.conf.set(threshold, before)
