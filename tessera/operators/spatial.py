"""Distributed point-in-polygon joins without a geometry library.

Polygons are multipolygons: parts -> rings (first outer, then holes) ->
vertices ``struct<x, y>``.  The join never compares every point with every
polygon:

1. Every ring edge is copied into each latitude band it touches and into each
   longitude cell between its part's west edge and the edge's own east end --
   exactly the cells whose points can send a ray (towards +x) through it or
   lie on it.
2. Each point falls in one (band, cell); an equi-join on that pair, with the
   band's y-range and the edge's east end as join conditions, yields only the
   edges that matter for the point.
3. Per (point, polygon, part) the ray crossings are counted (even-odd rule,
   so holes subtract) and contact with any edge is detected exactly.

``within``: odd crossings and no edge contact (boundary points excluded).
``intersects``: odd crossings or edge contact.  The edge table depends only on
the polygons, so it stays the same size however many points are located; Spark
broadcasts it when its statistics say it is small and shuffles both sides
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.geometry import on_segment, ray_crosses

DEFAULT_BAND = 0.05   # degrees of latitude per band
DEFAULT_CELL = 0.25   # degrees of longitude per cell


def ring_edges(polygons: DataFrame, polygon_id: str, geometry: str = "geometry") -> DataFrame:
    """Ring edges of every polygon part, with the west end of the part as ``minx``.

    Rings are closed implicitly: when a ring's last vertex differs from its
    first, the closing edge is added.
    """
    parts = polygons.select(polygon_id, F.posexplode(geometry).alias("part", "rings"))
    parts = parts.where(F.size("rings") > 0).withColumn(
        "minx", F.array_min(F.transform(F.element_at("rings", 1), lambda v: v["x"])))
    rings = parts.select(polygon_id, "part", "minx",
                         F.posexplode("rings").alias("ring", "v"))
    rings = rings.where(F.size("v") >= 2)
    closed = F.when(F.element_at("v", 1) == F.element_at("v", -1), F.col("v")).otherwise(
        F.concat(F.col("v"), F.array(F.element_at("v", 1))))
    rings = rings.withColumn("v", closed)
    edges = rings.select(
        polygon_id, "part", "minx",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("v") - 1),
                              lambda i: F.struct(F.element_at("v", i).alias("a"),
                                                 F.element_at("v", i + 1).alias("b"))))
        .alias("e"))
    edges = edges.select(polygon_id, "part", "minx",
                         F.col("e.a.x").alias("x1"), F.col("e.a.y").alias("y1"),
                         F.col("e.b.x").alias("x2"), F.col("e.b.y").alias("y2"))
    return edges.where(F.col("x1").isNotNull() & F.col("y1").isNotNull()
                       & F.col("x2").isNotNull() & F.col("y2").isNotNull())


def polygon_edges(polygons: DataFrame, polygon_id: str, geometry: str = "geometry",
                  band: float = DEFAULT_BAND, cell: float = DEFAULT_CELL) -> DataFrame:
    """Ring edges of every polygon part, copied into the (band, cell) pairs they serve."""
    edges = ring_edges(polygons, polygon_id, geometry)
    lo_band = F.floor(F.least("y1", "y2") / band)
    hi_band = F.floor(F.greatest("y1", "y2") / band)
    lo_cell = F.floor(F.col("minx") / cell)
    hi_cell = F.floor(F.greatest("x1", "x2") / cell)
    return (edges
            .withColumn("band", F.explode(F.sequence(lo_band, hi_band)))
            .withColumn("cell", F.explode(F.sequence(lo_cell, hi_cell)))
            .select("band", "cell", polygon_id, "part", "x1", "y1", "x2", "y2"))


def edge_tests(points: DataFrame, point_id: Sequence[str], x: str, y: str, edges: DataFrame, polygon_id: str,
               band: float = DEFAULT_BAND, cell: float = DEFAULT_CELL) -> DataFrame:
    """Every point with each edge that a ray towards +x can meet: whether it crosses and whether they touch."""
    pts = (points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
           .select(*point_id, F.col(x).cast("double").alias("px"),
                   F.col(y).cast("double").alias("py"))
           .withColumn("band", F.floor(F.col("py") / band))
           .withColumn("cell", F.floor(F.col("px") / cell)))
    e = edges.alias("e")
    p = pts.alias("p")
    cond = ((F.col("p.band") == F.col("e.band")) & (F.col("p.cell") == F.col("e.cell"))
            & (F.col("p.py") >= F.least("e.y1", "e.y2")) & (F.col("p.py") <= F.greatest("e.y1", "e.y2"))
            & (F.col("p.px") <= F.greatest("e.x1", "e.x2")))
    return p.join(e, cond).select(
        *[F.col(f"p.{c}") for c in point_id], F.col(f"e.{polygon_id}"), F.col("e.part"),
        ray_crosses("p.px", "p.py", "e.x1", "e.y1", "e.x2", "e.y2").cast("int").alias("crossing"),
        on_segment("p.px", "p.py", "e.x1", "e.y1", "e.x2", "e.y2").alias("touch"))


def locate(points: DataFrame, point_id: Sequence[str], x: str, y: str, polygons: DataFrame,
           polygon_id: str, geometry: str = "geometry", predicate: str = "within",
           band: float = DEFAULT_BAND, cell: float = DEFAULT_CELL,
           edges: DataFrame | None = None) -> DataFrame:
    """Pairs (point_id..., polygon_id) where the point is within / intersects the polygon.

    ``point_id`` must identify points uniquely; a polygon that contains a point
    through several parts gives one pair.
    """
    if predicate not in ("within", "intersects"):
        raise ValueError(f"unknown spatial predicate {predicate!r}")
    point_id = list(point_id)
    if edges is None:
        edges = polygon_edges(polygons, polygon_id, geometry, band, cell)
    pairs = edge_tests(points, point_id, x, y, edges, polygon_id, band, cell)
    per_part = pairs.groupBy(*point_id, polygon_id, "part").agg(
        F.sum("crossing").alias("crossings"), F.max("touch").alias("touch"))
    inside = (F.col("crossings") % 2) == 1
    keep = (inside & ~F.col("touch")) if predicate == "within" else (inside | F.col("touch"))
    return per_part.where(keep).select(*point_id, polygon_id).distinct()


def border_cells(edges: DataFrame, size: float) -> DataFrame:
    """Square cells ``(cx, cy)`` of ``size`` degrees that a ring edge may pass through; all others lie wholly
    inside or outside of every polygon."""
    rows = edges.withColumn("cy", F.explode(F.sequence(F.floor(F.least("y1", "y2") / size), F.floor(F.greatest("y1", "y2") / size))))

    def x_at(y: Column) -> Column:
        """Where the edge meets the height ``y``, or its nearer end."""
        along = (F.least(F.greatest(y, F.least("y1", "y2")), F.greatest("y1", "y2")) - F.col("y1")) / (F.col("y2") - F.col("y1"))
        return F.col("x1") + along * (F.col("x2") - F.col("x1"))
    level = F.col("y1") == F.col("y2")
    low = F.when(level, F.col("x1")).otherwise(x_at(F.col("cy") * size))
    high = F.when(level, F.col("x2")).otherwise(x_at((F.col("cy") + 1) * size))
    slack = 1e-9  # degrees, far above rounding
    return rows.select("cy", F.explode(F.sequence(F.floor((F.least(low, high) - slack) / size),
                                                  F.floor((F.greatest(low, high) + slack) / size))).alias("cx")).distinct()


def split_by_border(points: DataFrame, x: str, y: str, edges: DataFrame, size: float) -> tuple[DataFrame, DataFrame]:
    """``points`` with their cell, as those in cells without an edge and those in border cells."""
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn(
        "cx", F.floor(F.col(x) / size)).withColumn("cy", F.floor(F.col(y) / size))
    border = border_cells(edges, size)
    return placed.join(border, ["cx", "cy"], "left_anti"), placed.join(border, ["cx", "cy"], "left_semi")


def locate_by_cells(points: DataFrame, point_id: Sequence[str], x: str, y: str, polygons: DataFrame, polygon_id: str,
                    geometry: str = "geometry", predicate: str = "within", sizes: Sequence[float] = (0.4, 0.1)) -> DataFrame:
    """:func:`locate` for many points and detailed boundaries.

    Points are put into cells of falling ``sizes``.  A cell that no edge passes through is located once, for all of
    its points; only points in border cells of the last size are tested themselves.
    """
    point_id, found = list(point_id), []
    edges = ring_edges(polygons, polygon_id, geometry)
    rest = points.select(*point_id, F.col(x).alias("__x"), F.col(y).alias("__y"))
    for size in sizes:
        free, rest = split_by_border(rest, "__x", "__y", edges, size)
        one_each = free.groupBy("cx", "cy").agg(F.min("__x").alias("__x"), F.min("__y").alias("__y"))
        cells = locate(one_each, ["cx", "cy"], "__x", "__y", polygons, polygon_id, geometry, predicate)
        found.append(free.join(cells, ["cx", "cy"]).select(*point_id, polygon_id))
        rest = rest.drop("cx", "cy")
    return reduce(DataFrame.union, found, locate(rest, point_id, "__x", "__y", polygons, polygon_id, geometry, predicate))
