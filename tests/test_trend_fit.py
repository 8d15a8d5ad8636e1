"""Exponential trend fit: the best curve of all, whatever the shape of the data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from pedalgrid.operators import weather as wx


def fit(spark, rows):
    data = spark.createDataFrame(rows, "user_type string, tavg double, num_trips double")
    return {r.user_type: r for r in wx.exp_trend_fit(data, "user_type", "tavg", "num_trips").collect()}


def least_error(points) -> float:
    """Least squared error over a dense grid of ``b``."""
    x, y = np.array(points).T
    least = math.inf
    for b in np.concatenate([-np.geomspace(1e-5, 25, 40_000), [0], np.geomspace(1e-5, 25, 40_000)]):
        e = np.exp(-b * (x - (x.min() if b > 0 else x.max())))
        a = (y @ e) / (e @ e)
        least = min(least, ((y - a * e) ** 2).sum())
    return least


def test_recovers_curves_and_flags_degenerate_groups(spark):
    rng = random.Random(3)
    rows = []
    for g, a, b in (("Annual Member", 900.0, 0.04), ("Casual Member", 200.0, -0.06)):
        for _ in range(300):
            t = rng.uniform(-15, 30)
            rows.append((g, t, a * math.exp(-b * t) * (1 + rng.gauss(0, 0.05))))
    exact = [("Exact", float(t), 100 * math.exp(0.05 * t)) for t in range(-10, 30)]
    odd = [("Single", 5.0, 10.0), ("Single", 5.0, 12.0), ("Annual Member", None, 3.0), ("Annual Member", 1.0, None),
           (None, 1.0, 2.0), (None, 2.0, 1.0), ("Zero", 1.0, 0.0), ("Zero", 3.0, 0.0)]
    found = fit(spark, rows + exact + odd)
    assert math.isclose(found["Annual Member"].a, 900.0, rel_tol=0.05) and found["Annual Member"].n == 300
    assert math.isclose(found["Casual Member"].b, -0.06, rel_tol=0.1)
    assert math.isclose(found["Exact"].a, 100, rel_tol=1e-9) and math.isclose(found["Exact"].b, -0.05, rel_tol=1e-9)
    assert found["Exact"].sse < 1e-12
    assert math.isclose(found[None].b, math.log(2), rel_tol=1e-9)
    assert found["Zero"].sse == 0
    single = found["Single"]
    assert single.n == 2 and single.a is None and single.b is None and single.sse is None and not single.converged
    assert all(r.converged for g, r in found.items() if g != "Single")


def test_finds_the_lowest_of_several_minima(spark):
    ends = [(float(t), float(y)) for t, y in zip(range(-10, 30, 5), [100, 1, 1, 1, 1, 1, 1, 90])]
    steep = [(20.0, 1000.0), (20.1, 1.0)]
    draw = random.Random(8)
    others = [[(draw.uniform(-12, 28), draw.choice([0.0, 5.0, 80.0, 300.0])) for _ in range(12)] for _ in range(6)]
    cases = {"ends": ends, **{f"case {i}": points for i, points in enumerate(others)}}
    found = fit(spark, [(g, *p) for g, points in {**cases, "steep": steep}.items() for p in points])
    for g, points in cases.items():
        assert found[g].sse <= least_error(points) * (1 + 1e-6), g
    assert found["ends"].sse == pytest.approx(8106, abs=2)
    # No curve that drops by a factor of 1000 within 0.1 degrees is within the range of doubles at 20.
    assert found["steep"].b == pytest.approx(wx.LARGEST_EXPONENT / 20.1) and math.isfinite(found["steep"].a)


def test_no_rows(spark):
    assert fit(spark, []) == {}
