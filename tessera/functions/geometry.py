"""Planar point-in-polygon arithmetic and great-circle distance as column expressions.

Ray casting: a horizontal ray from the point towards +x crosses an edge when
the edge straddles the point's y (half-open: one end above, the other at or
below) and the crossing lies east of the point.  The side test uses the sign
of a cross product instead of dividing by the edge's height, so horizontal
edges need no special case and nothing divides by zero.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cross(px, py, x1, y1, x2, y2) -> Column:
    """(x2 - x1) * (py - y1) - (y2 - y1) * (px - x1): > 0 when the point is left of the edge."""
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    return (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)


def on_segment(px, py, x1, y1, x2, y2) -> Column:
    """True when the point lies on the closed segment (vertices included)."""
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    at_vertex = ((px == x1) & (py == y1)) | ((px == x2) & (py == y2))
    in_box = ((px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
              & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))
    return at_vertex | (in_box & (cross(px, py, x1, y1, x2, y2) == 0))


def ray_crosses(px, py, x1, y1, x2, y2) -> Column:
    """True when a ray from the point towards +x crosses the edge (half-open rule)."""
    px, py, x1, y1, x2, y2 = map(_c, (px, py, x1, y1, x2, y2))
    c = cross(px, py, x1, y1, x2, y2)
    straddles = (y1 > py) != (y2 > py)
    return straddles & (((y2 > y1) & (c > 0)) | ((y2 < y1) & (c < 0)))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_c, (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
