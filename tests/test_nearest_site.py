"""Nearest weather site against all distances, with sites far, near, crowded and tied."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pedalgrid.functions.geo import haversine_km_py
from pedalgrid.operators import weather as wx


@pytest.mark.parametrize("crowd", [0, 400])
def test_equals_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(wx, "SITES_PER_CELL", 8)
    draw = random.Random(crowd)
    anywhere = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    sites = [(f"s{i:04}", *anywhere()) for i in range(30)]
    sites += [(f"t{i:04}", 43 + draw.random() / 50, -79 + draw.random() / 50) for i in range(crowd)]
    sites += [("b", 10.0, 180.0), ("a", 10.0, -180.0), ("north", 90.0, 12.0), ("lost", None, 3.0)]
    points = [(f"p{i}", *anywhere()) for i in range(40)] + [("city", 43.01, -78.99), ("line", 10.0, 179.9), ("pole", 89.9, -100.0),
                                                           ("nowhere", None, 1.0), ("city", 43.01, -78.99)]
    found = wx.nearest_site(spark.createDataFrame(points, "point_id string, lat double, lon double"),
                            spark.createDataFrame(sites, "site_id string, latitude double, longitude double")).collect()
    assert len(found) == len(points)
    where = {p: (lat, lon) for p, lat, lon in points}
    for r in found:
        lat, lon = where[r.point_id]
        if lat is None:
            assert r.site_id is None and r.distance_km is None
            continue
        all_of = {s: haversine_km_py(lat, lon, a, b) for s, a, b in sites if a is not None}
        assert r.distance_km == pytest.approx(min(all_of.values()), abs=1e-6)
        assert all_of[r.site_id] == pytest.approx(min(all_of.values()), abs=1e-6)


def test_ties_and_many_sites(spark):
    """Sites come in pairs at the same spot; the smaller identifier is taken."""
    sites = spark.range(100_000).select(
        F.concat(F.lit("s"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("site_id"),
        (F.floor(F.col("id") / 2) % 250 / 10).alias("latitude"), (F.floor(F.col("id") / 500) / 10).alias("longitude"))
    points = spark.createDataFrame([("p", 1.01, 2.02), ("q", 24.9, 19.9)], "point_id string, lat double, lon double")
    found = {r.point_id: r.site_id for r in wx.nearest_site(points, sites).collect()}
    assert found == {"p": f"s{20 * 500 + 20:06}", "q": f"s{199 * 500 + 498:06}"}


def test_no_sites(spark):
    points = spark.createDataFrame([("p", 1.0, 2.0)], "point_id string, lat double, lon double")
    sites = spark.createDataFrame([], "site_id string, latitude double, longitude double")
    assert wx.nearest_site(points, sites).collect() == [("p", None, None)]
