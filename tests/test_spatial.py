"""Grid point-in-polygon join against a brute-force ray cast."""

from __future__ import annotations

import random

from pedalgrid.operators.spatial import points_in_polygons, points_outside_polygons

# Made-up squares: A has a hole that B's island fills; C is two parts.
A = [[[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]]
B = [[[[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]]
C = [[[[5, 0], [6, 0], [6, 1], [5, 1], [5, 0]]], [[[5, 2], [6, 2], [5.5, 3], [5, 2]]]]
POLYGONS = {"A": A, "B": B, "C": C}


def ring_contains(ring, x, y):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def on_ring(ring, x, y):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        cross = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def brute(parts, x, y):
    for rings in parts:
        if any(on_ring(r, x, y) for r in rings):
            continue
        if ring_contains(rings[0], x, y) and not any(ring_contains(h, x, y) for h in rings[1:]):
            return True
    return False


def polygons_frame(spark):
    rows = [(k, [[[[float(c) for c in v] for v in ring] for ring in part] for part in parts])
            for k, parts in POLYGONS.items()]
    return spark.createDataFrame(rows, "area string, parts array<array<array<array<double>>>>")


def test_matches_brute_force(spark):
    rng = random.Random(7)
    pts = [(i, rng.uniform(-1, 7), rng.uniform(-1, 5)) for i in range(3000)]
    # Vertices, edge points, hole edges and NULL coordinates.
    pts += [(10_000, 0.0, 0.0), (10_001, 2.0, 0.0), (10_002, 1.0, 2.0), (10_003, 5.5, 3.0),
            (10_004, None, 1.0), (10_005, 2.0, 2.0), (10_006, 5.5, 0.5)]
    points = spark.createDataFrame(pts, "id long, lon double, lat double")
    got = {(r.id, r.area) for r in points_in_polygons(points, polygons_frame(spark), ["area"], 0.5).collect()}
    want = {
        (i, k) for i, x, y in pts if x is not None and y is not None
        for k, parts in POLYGONS.items() if brute(parts, x, y)
    }
    assert got == want
    assert (10_005, "B") in got and (10_005, "A") not in got
    assert (10_006, "C") in got


def test_outside_points(spark):
    pts = [(1, 2.0, 2.0), (2, 10.0, 10.0), (3, None, None), (4, 0.0, 0.0)]
    points = spark.createDataFrame(pts, "id long, lon double, lat double")
    out = {r.id for r in points_outside_polygons(points, polygons_frame(spark), ["area"], 0.5).collect()}
    assert out == {2, 3, 4}
