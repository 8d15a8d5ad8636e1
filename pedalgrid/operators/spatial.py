"""Point-in-polygon join and polygon measures on plain DataFrames.

Polygons are rows of ``parts``: array of parts, each an array of closed rings
(ring 0 the shell, later rings holes), each an array of ``[lon, lat]``.

Point in polygon (strict containment, planar lon/lat)
-----------------------------------------------------
Every polygon edge is copied to the grid cells of its latitude band that lie
between the west edge of its part's bounding box and the edge's own eastern
end. A point looks only at its own cell, so the join is an equi-join on
``(cx, cy)`` instead of a nested loop; the copies hold exactly the edges a
ray cast east from any point of the cell can meet. Crossings are counted with
cross-product signs (no division, so horizontal edges are safe under ANSI
mode) and a zero cross product inside the edge's box marks a point on the
boundary, which never matches.

Points are hash-partitioned by a row token before the join and the edge cells
are broadcast when their count is small, so the per-ring and per-part
aggregations run without a further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions.geo import (
    mercator_lon,
    mercator_x,
    web_mercator_y,
    world_mercator_lat,
    world_mercator_y,
)
from pedalgrid.session import BROADCAST_MAX_ROWS

DEFAULT_CELL_DEG = 0.01


def polygon_table(areas: DataFrame, keys: Sequence[str], parts: Column) -> DataFrame:
    """Key columns plus the ``parts`` array; rows without geometry are dropped."""
    return areas.select(*keys, parts.alias("parts")).filter(F.col("parts").isNotNull())


def polygon_edges(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ring edge: keys, part, ring, (x1, y1) -> (x2, y2), part_xmin."""
    parts = polygons.select(*keys, F.posexplode("parts").alias("part", "rings")).withColumn(
        "part_xmin", F.expr("array_min(transform(rings[0], v -> v[0]))")
    )
    rings = parts.select(*keys, "part", "part_xmin", F.posexplode("rings").alias("ring", "v"))
    edge_structs = F.expr(
        "CASE WHEN size(v) >= 2 THEN transform(sequence(1, size(v) - 1), i -> named_struct("
        "'x1', v[i - 1][0], 'y1', v[i - 1][1], 'x2', v[i][0], 'y2', v[i][1])) END"
    )
    return rings.select(*keys, "part", "ring", "part_xmin", F.inline(edge_structs))


def _edge_cells(edges: DataFrame, cell_deg: float) -> DataFrame:
    g = F.lit(cell_deg)
    cx0 = F.floor(F.col("part_xmin") / g)
    cx1 = F.floor(F.greatest("x1", "x2") / g)
    cy0 = F.floor(F.least("y1", "y2") / g)
    cy1 = F.floor(F.greatest("y1", "y2") / g)
    return (
        edges.withColumn("cx", F.explode(F.sequence(cx0, F.greatest(cx0, cx1))))
        .withColumn("cy", F.explode(F.sequence(cy0, cy1)))
        .drop("part_xmin")
    )


def _edge_side(cells: DataFrame) -> DataFrame:
    """Broadcast the edge cells only when a count shows they are small."""
    cells = cells.persist()
    if cells.count() <= BROADCAST_MAX_ROWS:
        return F.broadcast(cells)
    return cells


def locate_points(
    points: DataFrame,
    polygons: DataFrame,
    keys: Sequence[str],
    cell_deg: float = DEFAULT_CELL_DEG,
) -> DataFrame:
    """Per point row: the polygons strictly containing it.

    ``points`` needs ``lon`` and ``lat``; all its columns are kept. The result
    has the point columns, a row token ``_pt``, the polygon ``keys`` and
    ``inside``; a point in no polygon gives one row with NULL keys and
    ``inside`` false (NULL coordinates included).
    """
    payload = [c for c in points.columns if c not in ("lon", "lat")]
    g = F.lit(cell_deg)
    pts = (
        points.select(F.struct(*payload).alias("_p"), "lon", "lat")
        .withColumn("_pt", F.monotonically_increasing_id())
        .repartition("_pt")
        .withColumn("cx", F.floor(F.col("lon") / g))
        .withColumn("cy", F.floor(F.col("lat") / g))
    )
    cells = _edge_side(_edge_cells(polygon_edges(polygons, keys), cell_deg))
    joined = pts.join(cells, ["cx", "cy"], "left")

    px, py = F.col("lon"), F.col("lat")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cross = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)
    on_edge = (
        (cross == 0)
        & px.between(F.least(x1, x2), F.greatest(x1, x2))
        & py.between(F.least(y1, y2), F.greatest(y1, y2))
    )
    crosses = ((y1 > py) != (y2 > py)) & (cross != 0) & ((cross > 0) == (y2 > y1))

    per_part = joined.groupBy("_pt", "_p", "lon", "lat", *keys, "part").agg(
        F.sum(F.when(crosses & (F.col("ring") == 0), 1).otherwise(0)).alias("_shell"),
        F.sum(F.when(crosses & (F.col("ring") > 0), 1).otherwise(0)).alias("_holes"),
        F.bool_or(F.coalesce(on_edge, F.lit(False))).alias("_touch"),
    )
    part_inside = (F.col("_shell") % 2 == 1) & (F.col("_holes") % 2 == 0) & ~F.col("_touch")
    per_poly = per_part.groupBy("_pt", "_p", "lon", "lat", *keys).agg(
        F.bool_or(part_inside).alias("inside")
    )
    return per_poly.select("_pt", "_p.*", "lon", "lat", *keys, "inside")


def points_in_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str], cell_deg: float = DEFAULT_CELL_DEG
) -> DataFrame:
    """Inner theta join on strict containment: one row per (point, polygon).

    A point on an edge or vertex, in a hole, outside every polygon or with
    NULL coordinates gives no row; overlapping polygons give one row each.
    """
    located = locate_points(points, polygons, keys, cell_deg)
    return located.filter(F.col("inside")).drop("inside", "_pt")


def points_outside_polygons(
    points: DataFrame, polygons: DataFrame, keys: Sequence[str], cell_deg: float = DEFAULT_CELL_DEG
) -> DataFrame:
    """Point rows strictly inside no polygon, NULL coordinates included."""
    located = locate_points(points, polygons, keys, cell_deg)
    payload = [c for c in located.columns if c not in ("_pt", "inside", *keys)]
    return (
        located.groupBy("_pt", *payload)
        .agg(F.bool_or(F.coalesce("inside", F.lit(False))).alias("_any"))
        .filter(~F.col("_any"))
        .drop("_any", "_pt")
    )


def polygon_measures(polygons: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Planar area in EPSG:3857 m² and area-weighted centroid from EPSG:3395.

    Ring 0 of each part adds and later rings subtract, whatever their winding.
    Shoelace sums are taken relative to the polygon's first vertex to avoid
    cancellation. Returns keys, ``shape_area_m2``, ``centroid_lon``,
    ``centroid_lat``.
    """
    with_origin = polygons.withColumn("_o", F.expr("parts[0][0][0]"))
    edges = polygon_edges(with_origin.select(*keys, "parts"), keys).join(
        with_origin.select(*keys, F.col("_o")[0].alias("_olon"), F.col("_o")[1].alias("_olat")),
        list(keys),
    )
    xo, wyo, myo = mercator_x("_olon"), web_mercator_y("_olat"), world_mercator_y("_olat")
    ax1, ax2 = mercator_x("x1") - xo, mercator_x("x2") - xo
    wy1, wy2 = web_mercator_y("y1") - wyo, web_mercator_y("y2") - wyo
    my1, my2 = world_mercator_y("y1") - myo, world_mercator_y("y2") - myo
    web_cross = ax1 * wy2 - ax2 * wy1
    world_cross = ax1 * my2 - ax2 * my1
    rings = edges.groupBy(*keys, "part", "ring").agg(
        F.sum(web_cross).alias("web_s"),
        F.sum(world_cross).alias("world_s"),
        F.sum((ax1 + ax2) * world_cross).alias("world_mx"),
        F.sum((my1 + my2) * world_cross).alias("world_my"),
        F.first("_olon").alias("_olon"),
        F.first("_olat").alias("_olat"),
    )
    role = F.when(F.col("ring") == 0, 1.0).otherwise(-1.0)
    # Shells count positive and holes negative whatever the ring's winding.
    flip = role * F.signum("world_s")
    per_poly = rings.groupBy(*keys).agg(
        F.sum(role * F.abs("web_s") / 2).alias("shape_area_m2"),
        F.sum(flip * F.col("world_s")).alias("_s"),
        F.sum(flip * F.col("world_mx")).alias("_mx"),
        F.sum(flip * F.col("world_my")).alias("_my"),
        F.first("_olon").alias("_olon"),
        F.first("_olat").alias("_olat"),
    )
    cx = F.try_divide(F.col("_mx"), 3 * F.col("_s")) + mercator_x("_olon")
    cy = F.try_divide(F.col("_my"), 3 * F.col("_s")) + world_mercator_y("_olat")
    return per_poly.select(
        *keys,
        "shape_area_m2",
        mercator_lon(cx).alias("centroid_lon"),
        world_mercator_lat(cy).alias("centroid_lat"),
    )
