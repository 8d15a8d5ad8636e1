"""Weather: nearest observation site, date clipping, temperature trend fit.

The trend fit is ``trips = a * exp(-b * tavg)`` by least squares on the original
scale. For a given ``b`` the best ``a`` follows from two sums, so the error is a
function of ``b`` alone. One aggregation finds it for a whole grid of ``b``; the
lowest places are then narrowed, again by one aggregation each time. The data
stays in Spark whatever its size; only these sums reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.geo import MEAN_EARTH_RADIUS_KM, haversine_km
from pedalgrid.session import materialize

# Cells of the site search are cubes around the sphere of radius 1; each level halves their edge.
SITE_LEVELS = 16
SITES_PER_CELL = 64


def _cell(lat: str, lon: str, edge: float, by: tuple[Column, Column, Column] | None = None) -> Column:
    """The cube that holds a position, or its neighbour ``by`` so many cubes."""
    phi, lam = F.radians(lat), F.radians(lon)
    place = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    by = by or (F.lit(0),) * 3
    return F.struct(*[(F.floor(p / edge) + step).alias(axis) for axis, p, step in zip("xyz", place, by)])


def _first_level(sites: DataFrame) -> int:
    """The coarsest level at which no cell holds over ``SITES_PER_CELL`` sites, or the finest one."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), _cell("latitude", "longitude", 2.0 ** -level).alias("cell"))
        for level in range(SITE_LEVELS)])).alias("at")
    fullest = sites.select(cells).groupBy("at").count().groupBy("at.level").agg(F.max("count").alias("most")).collect()
    return min((r["level"] for r in fullest if r["most"] <= SITES_PER_CELL), default=SITE_LEVELS - 1)


def nearest_site(points: DataFrame, sites: DataFrame, radius_km: float = MEAN_EARTH_RADIUS_KM) -> DataFrame:
    """For each (point_id, lat, lon), the site with the smallest haversine distance.

    Ties go to the smaller ``site_id``. A point meets the sites of its own cell
    and the cells around it. It is settled when its nearest one is no further
    than a cell's edge, since no site outside can be nearer; the others try
    again with cells twice as large. A point without a position, or any point
    without sites, gets NULL. Rows that repeat a point stay.
    """
    sites = sites.select("site_id", "latitude", "longitude").filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    places = points.select("lat", "lon").filter("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    open_places, settled = materialize(places, "places"), None
    level = _first_level(sites)
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    while not open_places.isEmpty():
        edge = 2.0 ** -level
        near = open_places.withColumn("_x", F.explode(steps)).withColumn("_y", F.explode(steps)).withColumn(
            "_z", F.explode(steps)).withColumn("_cell", _cell("lat", "lon", edge, (F.col("_x"), F.col("_y"), F.col("_z"))))
        distance = haversine_km("lat", "lon", "latitude", "longitude", radius_km)
        met = near.join(sites.withColumn("_cell", _cell("latitude", "longitude", edge)), "_cell").groupBy("lat", "lon").agg(
            F.min(F.struct(distance.alias("distance_km"), "site_id")).alias("best"))
        # With an edge of 2, the cells around any point hold the whole sphere.
        reach = 2 * radius_km * math.asin(edge / 2) * (1 - 1e-9) if level >= 0 else math.inf
        found = materialize(met.filter(F.col("best.distance_km") <= reach), "nearest")
        settled = settled.unionByName(found) if settled else found
        if level < 0:
            break
        open_places, level = materialize(open_places.join(found, ["lat", "lon"], "left_anti"), "places"), level - 1
    if settled is None:
        settled = places.withColumn("best", F.lit(None).cast("struct<distance_km: double, site_id: string>"))
    return points.join(settled, ["lat", "lon"], "left").select("point_id", "best.site_id", "best.distance_km")


def clip_dates(weather: DataFrame, site_id: str, first, last) -> DataFrame:
    """Rows of one site with ``obs_date`` between ``first`` and ``last`` inclusive."""
    return weather.filter(
        (F.col("site_id") == site_id) & F.col("obs_date").between(F.lit(first), F.lit(last))
    ).select("obs_date", "tavg", "tmin", "tmax", "prcp")


# Candidates for ``b`` on either side of 0 in the first pass, and between two of them in each later one.
GRID = 200
FINER = 32
# The lowest places of the first grid that are narrowed.
PLACES = 3
# ``exp`` of a larger number is out of range.
LARGEST_EXPONENT = 700.0


def _errors(points: DataFrame, candidates: list[tuple]) -> dict[tuple, tuple]:
    """(group, b) -> (a at the reference x, squared error without the sum of y squared, its slope).

    ``points`` has one row per group and distinct x, with the number of rows
    and the sum of their y. The reference x is the end where the curve is
    largest, so no power overflows.
    """
    tried = points.sparkSession.createDataFrame(candidates, "g string, b double, ref double")
    e = F.exp(-F.col("b") * (F.col("x") - F.col("ref")))
    shift = F.col("x") - F.col("ref")
    sums = points.join(F.broadcast(tried), "g").groupBy("g", "b").agg(
        F.sum(F.col("y") * e).alias("ye"), F.sum(F.col("n") * e * e).alias("ee"),
        F.sum(F.col("y") * e * shift).alias("yex"), F.sum(F.col("n") * e * e * shift).alias("eex"))
    out = {}
    for r in sums.collect():
        a = r["ye"] / r["ee"]
        out[r["g"], r["b"]] = a, -a * r["ye"], 2 * a * (r["yex"] - a * r["eex"])
    return out


def exp_trend_fit(data: DataFrame, group: str, x: str, y: str, tol: float = 1e-13) -> DataFrame:
    """Per group, the ``a`` and ``b`` of ``y = a * exp(-b * x)`` with the least squared error of all.

    Rows with NULL ``x`` or ``y`` are dropped. ``b`` is sought wherever the
    curve stays within the range of doubles at every x. ``converged`` says that
    it is known to a relative ``tol``, or to be at the end of that range.
    Groups with fewer than two distinct ``x`` give NULL ``a``, ``b`` and ``sse``.
    A NULL group is a group.
    """
    spark = data.sparkSession
    # JSON tells a NULL group from an empty one, and sums over equal x serve every candidate.
    rows = materialize(data.select(
        F.to_json(F.struct(F.col(group).cast("string").alias("g"))).alias("g"),
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
    ).filter("x IS NOT NULL AND y IS NOT NULL"), "trend_points")
    points = materialize(rows.groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")), "trend_sums")
    groups = {r["g"]: r for r in points.groupBy("g").agg(
        F.sum("n").alias("n"), F.min("x").alias("low"), F.max("x").alias("high")).collect()}
    fitted = {g: r for g, r in groups.items() if r["low"] < r["high"]}
    end = lambda g, b: fitted[g]["low"] if b > 0 else fitted[g]["high"]

    def tried(candidates: set) -> dict:
        return _errors(points, [(g, b, end(g, b)) for g, b in sorted(candidates)]) if candidates else {}

    grids = {}
    for g, r in fitted.items():
        most = LARGEST_EXPONENT / max(abs(r["low"]), abs(r["high"]))
        least = min(1e-4 / (r["high"] - r["low"]), most / 2)
        steps = [least * (most / least) ** (i / (GRID - 1)) for i in range(GRID)]
        grids[g] = [-s for s in reversed(steps)] + [0.0] + steps
    errors = tried({(g, b) for g, grid in grids.items() for b in grid})
    brackets = []
    for g, grid in grids.items():
        cost = [errors[g, b][1] for b in grid]
        lows = [i for i in range(len(grid)) if cost[i] <= min(cost[max(i - 1, 0):i + 2])]
        for i in sorted(lows, key=lambda i: (cost[i], abs(grid[i])))[:PLACES]:
            brackets.append((g, grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]))

    # Below a grid's first step, a curve can't be told from a constant.
    narrow = lambda g, low, high: high - low <= tol * max(abs(low), abs(high), grids[g][GRID + 1])
    for _ in range(16):
        wide = [k for k, bracket in enumerate(brackets) if not narrow(*bracket)]
        if not wide:
            break
        inner = {k: [brackets[k][1] + (brackets[k][2] - brackets[k][1]) * i / FINER for i in range(FINER + 1)] for k in wide}
        errors = tried({(brackets[k][0], b) for k, bs in inner.items() for b in bs})
        for k, bs in inner.items():
            g = brackets[k][0]
            # The error falls before its least value and rises after it.
            rising = next((i for i, b in enumerate(bs) if errors[g, b][2] > 0), len(bs) - 1)
            brackets[k] = (g, bs[max(rising - 1, 0)], bs[rising])

    middle = [(g, (low + high) / 2, narrow(g, low, high)) for g, low, high in brackets]
    errors = tried({(g, b) for g, b, _ in middle})
    best = {}
    for g, b, done in middle:
        a, cost, _ = errors[g, b]
        if g not in best or (cost, abs(b)) < best[g][0]:
            best[g] = (cost, abs(b)), a * math.exp(b * end(g, b)), b, done
    chosen = spark.createDataFrame(
        [(g, r["n"], *(best[g][1:] if g in best else (None, None, False))) for g, r in groups.items()],
        "g string, n bigint, a double, b double, converged boolean")
    off = F.col("y") - F.col("a") * F.exp(-F.col("b") * F.col("x"))
    sse = rows.join(F.broadcast(chosen), "g").groupBy("g").agg(F.sum(off * off).alias("sse"))
    return chosen.join(sse, "g").select(
        F.from_json("g", "g string")["g"].alias(group), "n", "a", "b", "sse", "converged")
