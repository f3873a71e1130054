"""Exact nearest neighbours by great-circle distance, found cell by cell from coarse to fine.

Points and candidates are placed on the unit sphere, in cubes that halve in size from level to level.
Straight-line and great-circle distances rank neighbours alike, and cubes know no poles or date line.
A pair (cell of points, cell of candidates) is followed to its smaller cells only if some candidate there could
be nearest: its least possible distance must not exceed the largest possible distance to the closest
candidate cell.  Few pairs per cell of points stay, wherever the candidates lie, so no step compares a point with
every candidate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tessera.functions.geometry import haversine_km
from tessera.session import scratch_path

#: Halvings of the sphere's surrounding cube: the smallest cells are about 12 m wide.
FINEST = 20
#: The first level has at most a few hundred occupied cells, however large the tables are.
FIRST = 3
#: The search stops at a level where a point is left with about this many candidates, or with few
#: that smaller cells don't tell apart.
ENOUGH, FEW = 2, 20


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, f"nearest-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _cell(lat: str, lon: str) -> Column:
    """The finest cube of a coordinate pair, as three whole numbers."""
    phi, lam = F.radians(lat), F.radians(lon)
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    size = 1 << FINEST
    return F.struct(*[F.least(F.floor((a + 1) / 2 * size), F.lit(size - 1)).cast("int").alias(n) for n, a in axes.items()])


def _at(cell: str, level: int) -> Column:
    """The cube of ``level`` around a finest cube."""
    return F.struct(*[F.shiftright(f"{cell}.{n}", FINEST - level).alias(n) for n in "xyz"])


def _gaps(per_axis: str) -> str:
    return " + ".join(f"pow({per_axis.format(d=f'abs(pcell.{n} - ccell.{n})')}, 2)" for n in "xyz")


def candidate_cells(points: DataFrame, candidates: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, int]:
    """Pairs ``(pcell, groups..., ccell)`` that can hold a nearest neighbour, and the level of their cells.

    ``points`` and ``candidates`` have their finest cube as ``cell``.
    """
    n = points.count()
    pairs, above, before = None, 0, 0
    for level in range(FIRST, FINEST + 1):
        def parent(cell: str) -> Column:
            return F.struct(*[F.shiftright(f"{cell}.{a}", level - above).alias(a) for a in "xyz"])

        near = points.groupBy(_at("cell", level).alias("pcell")).agg(F.count(F.lit(1)).alias("np"))
        far = candidates.groupBy(*groups, _at("cell", level).alias("ccell")).agg(F.count(F.lit(1)).alias("nc"))
        near, far = near.withColumn("pup", parent("pcell")), far.withColumn("cup", parent("ccell"))
        # Above the first level lies the one cube around the sphere.
        made = pairs.join(near, "pup").join(far, ["cup", *groups]) if pairs else near.join(far, near.pup == far.cup)
        least, most = F.expr(_gaps("greatest({d} - 1, 0)")), F.expr(_gaps("({d} + 1)"))
        closest = F.min(most).over(Window.partitionBy("pcell", *groups))
        kept = _stored(made.select("pcell", *groups, "ccell", "np", "nc", least.alias("least"), closest.alias("closest"))
                       .where("least <= closest").drop("least", "closest"), f"cells-{level}")
        pairs, above = kept.select(F.col("pcell").alias("pup"), *groups, F.col("ccell").alias("cup")), level
        compared, sets = kept.agg(F.sum(F.col("np") * F.col("nc")), F.count_distinct(*groups) if groups else F.lit(1)).first()
        compared, searches = compared or 0, n * max(1, sets)
        if compared <= ENOUGH * searches or (compared <= FEW * searches and compared > 0.8 * before > 0):
            break
        before = compared
    return kept.select("pcell", *groups, "ccell"), level


def nearest(points: DataFrame, point_id: Sequence[str], lat: str, lon: str,
            candidates: DataFrame, cand_cols: Sequence[str], cand_id: str, cand_lat: str,
            cand_lon: str, distance_col: str = "distance_km", groups: Sequence[str] = ()) -> DataFrame:
    """For each point (unique ``point_id``): the nearest candidate, ties to the smallest id.

    Returns ``point_id``, ``cand_cols`` and ``distance_col``; candidate columns are null when there is no candidate
    at all.  With ``groups``, columns of the candidates that are not null, it returns the nearest candidate of every
    group that has any.  Points without coordinates have no row; candidates without them are passed over.
    """
    point_id, groups = list(point_id), list(groups)
    pts = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        *point_id, F.col(lat).alias("__plat"), F.col(lon).alias("__plon"), _cell(lat, lon).alias("cell"))
    pts = _stored(pts, "points")
    # Of candidates at one place only the smallest id can win.
    found = candidates.where(F.col(cand_lat).isNotNull() & F.col(cand_lon).isNotNull()).groupBy(
        *groups, F.col(cand_lat).alias("__clat"), F.col(cand_lon).alias("__clon")).agg(
        F.min(F.struct(F.col(cand_id).alias("__id"), *[c for c in cand_cols if c not in groups])).alias("__c"))
    cands = _stored(found.withColumn("cell", _cell("__clat", "__clon")), "candidates")
    if not groups and cands.isEmpty():
        kinds = dict(cands.select("__c.*").dtypes)
        return pts.select(*point_id, *[F.lit(None).cast(kinds[c]).alias(c) for c in cand_cols],
                          F.lit(None).cast("double").alias(distance_col))
    pairs, level = candidate_cells(pts, cands, groups)
    lists = pairs.join(cands.withColumn("ccell", _at("cell", level)).drop("cell"), ["ccell", *groups]).drop("ccell")
    distance = haversine_km("__plat", "__plon", "__clat", "__clon")
    best = (pts.withColumn("pcell", _at("cell", level)).join(lists, "pcell")
            .select(*point_id, *groups, F.struct(distance.alias("__d"), "__c").alias("__found"))
            .groupBy(*point_id, *groups).agg(F.min("__found").alias("__best")))
    return best.select(*point_id, *[F.col(c) if c in groups else F.col(f"__best.__c.{c}").alias(c) for c in cand_cols],
                       *[g for g in groups if g not in cand_cols], F.col("__best.__d").alias(distance_col))
