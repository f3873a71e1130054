"""Reverse geocoding: gazetteer places, postal codes and ward polygons.

The lattice job labels every point of a 0.01-degree grid over the ward area
with the ward strictly containing it; the result is a lookup table keyed by
``'LAT;LON'`` in thousandths of a degree, so a coordinate is geocoded by
snapping it to the lattice and joining on the key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.keys import grid_key_from_milli, milli_degrees
from tessera.operators.matching import distinct_plays
from tessera.operators.nearest import nearest
from tessera.operators.spatial import locate
from tessera.plans.star import artists_last_wins
from tessera.session import scratch_path
from tessera.sources.tables import read_table

log = logging.getLogger("tessera")

# Lattice over the ward area, in thousandths of a degree: first value, last value, step.
LATTICE_LAT = (-35000, -21020, 10)
LATTICE_LON = (15900, 33480, 10)

WARD_ATTRIBUTES = [
    ("WardID", "ward_id"), ("WardNumber", "ward_number"), ("Shape_Length", "ward_length"),
    ("Shape_Area", "ward_area"), ("LocalMunicipalityName", "local_municipality"),
    ("DistrictMunicipalityCode", "district_municipal_code"),
    ("DistrictMunicipalityName", "district_municipality"),
    ("ProvinceName", "province_name"), ("ProvinceCode", "province_code"),
]


def grid_step_degrees(accuracy_m) -> float:
    """Lattice step in degrees for an accuracy in metres: 10**max(digits, 3) / 100000.

    Every accuracy from 1 to 999 m gives 0.01 degree (about 1.1 km); a
    non-numeric accuracy raises ``ValueError``.
    """
    if isinstance(accuracy_m, bool) or not isinstance(accuracy_m, (int, float)):
        raise ValueError(f"accuracy must be a number of metres, got {accuracy_m!r}")
    digits = len(str(int(abs(accuracy_m))))
    return 10 ** max(digits, 3) / 100000


def milli_range(first: float, last: float, step: float) -> tuple[int, int, int]:
    """A lattice axis in integer thousandths of a degree (first and last included)."""
    return round(first * 1000), round(last * 1000), round(step * 1000)


def lattice_at(accuracy_m) -> dict[str, tuple[int, int, int]]:
    """The two lattice axes at an accuracy in metres; both stay inside the default lattice."""
    step = round(grid_step_degrees(accuracy_m) * 1000)
    return {name: (first, last - (last - first) % step, step)
            for name, (first, last, _) in {"lat": LATTICE_LAT, "lon": LATTICE_LON}.items()}


def lattice(spark: SparkSession, lat=LATTICE_LAT, lon=LATTICE_LON,
            partitions: int | None = None) -> DataFrame:
    """Every lattice point as integer milli-degrees ``lat_m``, ``lon_m`` (no float drift)."""
    n_lat = (lat[1] - lat[0]) // lat[2] + 1
    n_lon = (lon[1] - lon[0]) // lon[2] + 1
    n = n_lat * n_lon
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // 250_000)
    ids = spark.range(0, n, numPartitions=parts)
    return ids.select((F.lit(lat[0]) + F.lit(lat[2]) * F.floor(F.col("id") / n_lon))
                      .cast("long").alias("lat_m"),
                      (F.lit(lon[0]) + F.lit(lon[2]) * (F.col("id") % n_lon))
                      .cast("long").alias("lon_m"))


def ward_attributes(wards: DataFrame) -> DataFrame:
    """Ward attribute columns under their output names."""
    return wards.select(*[F.col(src).alias(dst) for src, dst in WARD_ATTRIBUTES])


def label_lattice(points: DataFrame, wards: DataFrame) -> DataFrame:
    """Lattice points (``lat_m``, ``lon_m``) with the wards strictly containing them."""
    pts = points.withColumn("x", F.col("lon_m") / 1000.0).withColumn("y", F.col("lat_m") / 1000.0)
    inside = locate(pts, ["lat_m", "lon_m"], "x", "y", wards, "WardID", predicate="within")
    return (inside.join(ward_attributes(wards), inside.WardID == F.col("ward_id"))
            .select(grid_key_from_milli("lat_m", "lon_m").alias("key"),
                    (F.col("lat_m") / 1000.0).alias("latitude"),
                    (F.col("lon_m") / 1000.0).alias("longitude"),
                    *[dst for _, dst in WARD_ATTRIBUTES]))


def write_grid(grid: DataFrame, table_path: str, export_path: str | None = None) -> DataFrame:
    """Write a lookup table as Parquet, optionally also as gzip JSON records with nulls, and read it back."""
    grid.write.mode("errorifexists").parquet(table_path)
    table = grid.sparkSession.read.parquet(table_path)
    if export_path:
        (table.write.mode("errorifexists").option("compression", "gzip")
         .option("ignoreNullFields", "false").json(export_path))
    return table


def build_location_grid(spark: SparkSession, wards: DataFrame, table_path: str,
                        export_path: str | None = None, accuracy_m: float = 100) -> DataFrame:
    """Write the labelled lattice as Parquet (and optionally as gzip JSON records)."""
    return write_grid(label_lattice(lattice(spark, **lattice_at(accuracy_m)), wards), table_path, export_path)


def settlements(places: DataFrame, metropole_population: int = 100_000) -> DataFrame:
    """Populated places by ``kind``: suburbs, cities (inhabited, no suburb) and metropoles (large cities)."""
    suburb = F.coalesce(F.col("feature_code") == "PPLX", F.lit(False))
    city = ~suburb & (F.col("population") > 0)
    kinds = F.array_compact(F.array(F.when(suburb, F.lit("suburb")), F.when(city, F.lit("city")), F.when(
        city & (F.col("population") >= metropole_population), F.lit("metropole"))))
    return places.where(F.col("feature_class") == "P").select(
        F.explode(kinds).alias("kind"), "geonameid", F.col("latitude").alias("plat"), F.col("longitude").alias("plon"))


def add_closest_settlements(grid: DataFrame, places: DataFrame) -> DataFrame:
    """``grid`` with the id and name of the closest suburb, city and metropole, and the distance to the last.

    ``grid`` has one row or more per ``key``, with its ``latitude`` and ``longitude``.  A kind without any place gives nulls.
    """
    near = nearest(grid.select("key", "latitude", "longitude").distinct(), ["key"], "latitude", "longitude",
                   settlements(places), ["geonameid"], "geonameid", "plat", "plon", groups=["kind"])
    kinds = ("suburb", "city", "metropole")
    # Only numbers are gathered per key; the names follow by id.
    ids = near.groupBy("key").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("geonameid"))).alias(f"{kind}_id") for kind in kinds],
        F.max(F.when(F.col("kind") == "metropole", F.col("distance_km"))).alias("metropole_km"))
    out = grid.join(ids, "key", "left")
    for kind in kinds:
        out = out.join(places.select(F.col("geonameid").alias(f"{kind}_id"), F.col("name").alias(kind)), f"{kind}_id", "left")
    return out.select(*grid.columns, *[c for kind in kinds for c in (f"{kind}_id", kind)], "metropole_km")


def grid_report(spark: SparkSession, grid: DataFrame, wards: DataFrame) -> dict[str, int]:
    """Sizes of the lattice, the wards and the labelled grid."""
    n_lat = (LATTICE_LAT[1] - LATTICE_LAT[0]) // LATTICE_LAT[2] + 1
    n_lon = (LATTICE_LON[1] - LATTICE_LON[0]) // LATTICE_LON[2] + 1
    return {"lattice_points": n_lat * n_lon, "wards": wards.count(), "grid_rows": grid.count()}


def places_in_wards(places: DataFrame, wards: DataFrame, predicate: str) -> DataFrame:
    """(geonameid, ward_id) pairs of places within / intersecting wards."""
    return locate(places, ["geonameid"], "longitude", "latitude", wards, "WardID",
                  predicate=predicate).select("geonameid", F.col("WardID").alias("ward_id"))


def postal_points(postal: DataFrame) -> DataFrame:
    """Postal rows reduced to distinct output points with their repeat count."""
    return (postal.groupBy("postal_code", "place_name", "latitude", "longitude")
            .agg(F.count(F.lit(1)).alias("__copies")))


def postal_in_wards(postal: DataFrame, wards: DataFrame) -> DataFrame:
    """(ward, postal row) pairs for rows inside or on a ward; repeated rows repeat."""
    pts = postal_points(postal)
    keys = ["postal_code", "place_name", "latitude", "longitude"]
    hits = locate(pts, keys, "longitude", "latitude", wards, "WardID", predicate="intersects")
    counted = hits.join(pts, keys)
    return counted.select(F.col("WardID").alias("ward_id"), *keys,
                          F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int")))
                          .alias("__one")).drop("__one")


def snap_to_lattice(lat_col, lon_col):
    """Snap degrees to the lattice: thousandths rounded half to even, then floored to the step."""
    lat_m = F.floor(milli_degrees(lat_col) / LATTICE_LAT[2]) * LATTICE_LAT[2]
    lon_m = F.floor(milli_degrees(lon_col) / LATTICE_LON[2]) * LATTICE_LON[2]
    return lat_m.cast("long"), lon_m.cast("long")


def geocode_points(points: DataFrame, id_cols: list[str], lat: str, lon: str,
                   wards: DataFrame) -> DataFrame:
    """Grid key and ward of each point's lattice cell (ward columns null when none).

    Points are snapped to the lattice, the distinct snapped cells are located
    (so a crowded cell is tested once), and the result joins back on the key.
    """
    lat_m, lon_m = snap_to_lattice(F.col(lat), F.col(lon))
    snapped = points.select(*id_cols, lat_m.alias("lat_m"), lon_m.alias("lon_m"))
    on_lattice = ((F.col("lat_m") >= LATTICE_LAT[0]) & (F.col("lat_m") <= LATTICE_LAT[1])
                  & (F.col("lon_m") >= LATTICE_LON[0]) & (F.col("lon_m") <= LATTICE_LON[1]))
    cells = snapped.where(on_lattice).select("lat_m", "lon_m").distinct()
    labelled = label_lattice(cells, wards).select(
        F.col("key").alias("__key"), "ward_id", "local_municipality", "province_code",
        "province_name")
    keyed = snapped.withColumn("key", grid_key_from_milli("lat_m", "lon_m"))
    return (keyed.join(labelled, keyed.key == labelled["__key"], "left")
            .select(*id_cols, "key", "ward_id", "local_municipality", "province_code",
                    "province_name"))


def geocode(places: DataFrame, wards: DataFrame) -> DataFrame:
    """Ward, municipality and province of each place's lattice cell (nulls when none)."""
    return geocode_points(places, ["geonameid"], "latitude", "longitude", wards)


def nearest_populated(postal: DataFrame, places: DataFrame) -> DataFrame:
    """Nearest place with feature class 'P' and population > 0 for every postal row."""
    pts = postal_points(postal)
    keys = ["postal_code", "place_name", "latitude", "longitude"]
    cands = places.where((F.col("feature_class") == "P") & (F.col("population") > 0)).select(
        "geonameid", F.col("name").alias("place"), F.col("latitude").alias("plat"),
        F.col("longitude").alias("plon"))
    near = nearest(pts, keys, "latitude", "longitude", cands, ["geonameid", "place"],
                   "geonameid", "plat", "plon")
    joined = pts.join(near, keys, "left")
    return joined.select(*keys, "geonameid", F.col("place").alias("name"), "distance_km",
                         F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int")))
                         .alias("__one")).drop("__one")


def extent(df: DataFrame, name: str, lat: str, lon: str) -> DataFrame:
    """Minimum and maximum of a latitude and a longitude column, as one row named ``name``."""
    return df.agg(F.lit(name).alias("table_name"), F.min(lat).alias("min_latitude"),
                  F.max(lat).alias("max_latitude"), F.min(lon).alias("min_longitude"),
                  F.max(lon).alias("max_longitude"))


def ward_vertices(wards: DataFrame) -> DataFrame:
    """Every vertex of every ring of every ward as rows (x, y)."""
    parts = wards.select(F.explode("geometry").alias("rings"))
    rings = parts.select(F.explode("rings").alias("v"))
    return rings.select(F.inline("v"))


def shape_summary(wards: DataFrame) -> DataFrame:
    """Parts, rings, holes, vertices and open rings of each ward's geometry."""
    geom = F.coalesce(F.col("geometry"), F.array())

    def count_rings(pred):
        return F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.size(
            F.filter(F.coalesce(part, F.array()), pred)))

    n_rings = F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.size(F.coalesce(part, F.array())))
    holes = F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.greatest(
        F.size(F.coalesce(part, F.array())) - 1, F.lit(0)))
    vertices = F.aggregate(geom, F.lit(0), lambda acc, part: acc + F.aggregate(
        F.coalesce(part, F.array()), F.lit(0),
        lambda a, ring: a + F.size(F.coalesce(ring, F.array()))))
    open_rings = count_rings(lambda ring: (F.size(F.coalesce(ring, F.array())) < 4) | ~F.coalesce(
        F.element_at(ring, 1).eqNullSafe(F.element_at(ring, -1)), F.lit(False)))
    return wards.select(F.col("WardID").alias("ward_id"), F.size(geom).cast("int").alias("parts"),
                        n_rings.cast("int").alias("rings"), holes.cast("int").alias("holes"),
                        vertices.cast("int").alias("vertices"),
                        open_rings.cast("int").alias("open_rings"))


# ---------------------------------------------------------------- jobs (spark, input_dir)

def _wards(spark, input_dir):
    return read_table(spark, input_dir, "wards")


def location_grid_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Label the 0.01-degree lattice with wards; writes the table and a gzip JSON export."""
    out = scratch_path(spark, "location-grid")
    wards = _wards(spark, input_dir)
    grid = build_location_grid(spark, wards, f"{out}/table", f"{out}/export")
    log.info("location grid: %s", grid_report(spark, grid, wards))
    return grid


def location_lookup_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """The geocoder's full lookup: each lattice point on land with its ward and its closest suburb, city and metropole."""
    out = scratch_path(spark, "location-lookup")
    grid = build_location_grid(spark, _wards(spark, input_dir), f"{out}/grid").select(
        "key", "latitude", "longitude", "ward_id", "local_municipality", "province_code", "province_name")
    return write_grid(add_closest_settlements(grid, read_table(spark, input_dir, "places")), f"{out}/table", f"{out}/export")


def place_names(places: DataFrame) -> DataFrame:
    """Every name of every place, most populous place first: a lookup from names to coordinates.

    ``name_key`` is an official, plain or alternative name in lower case, without white space at its ends and with single
    spaces inside.  ``place_rank`` numbers the places of a name; ``grid_key`` leads to the location grid.
    """
    spaces = r"(?U)\s+"
    spelled = F.explode(F.array_distinct(F.transform(
        F.concat(F.array("name", "asciiname"), F.split(F.coalesce("alternatenames", F.lit("")), ",")),
        lambda n: F.btrim(F.regexp_replace(F.lower(n), spaces, " ")))))
    kept = ["geonameid", "name", "latitude", "longitude", "population"]
    keyed = places.select(*kept, grid_key_from_milli(*snap_to_lattice(F.col("latitude"), F.col("longitude"))).alias("grid_key"),
                          spelled.alias("name_key")).where("name_key <> ''")
    rank = F.row_number().over(Window.partitionBy("name_key").orderBy(F.desc("population"), "geonameid"))
    return keyed.select("name_key", rank.alias("place_rank"), *kept, "grid_key")


def place_name_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """All names of the gazetteer with the places they may mean."""
    return place_names(read_table(spark, input_dir, "places"))


def location_grid_at_accuracy(spark: SparkSession, input_dir: str, accuracy_m: float = 1000) -> DataFrame:
    """A smaller location grid, for lookups that need no better accuracy than ``accuracy_m`` metres."""
    return build_location_grid(spark, _wards(spark, input_dir),
                               f"{scratch_path(spark, 'location-grid')}/table", accuracy_m=accuracy_m)


def plays_by_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct song plays per province of the listener's location; unknown places count together."""
    plays = distinct_plays(read_table(spark, input_dir, "listen_events")).groupBy("location").count()
    points = read_table(spark, input_dir, "listener_locations").distinct().where("latitude + longitude is not null")
    homes = (geocode_points(points, ["location"], "latitude", "longitude", _wards(spark, input_dir))
             .where("ward_id is not null").select("location", "province_code", "province_name").distinct())
    return (plays.join(homes, "location", "left").groupBy("province_code", "province_name")
            .agg(F.sum("count").alias("plays")))


def places_within_wards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Places paired with every ward strictly containing them."""
    return places_in_wards(read_table(spark, input_dir, "places"), _wards(spark, input_dir),
                           "within")


def wards_intersect_places(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wards paired with every place inside them or on their boundary."""
    return places_in_wards(read_table(spark, input_dir, "places"), _wards(spark, input_dir),
                           "intersects").select("ward_id", "geonameid")


def wards_intersect_postal_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wards paired with every postal row inside them or on their boundary; repeats kept."""
    return postal_in_wards(read_table(spark, input_dir, "postal_codes"), _wards(spark, input_dir))


def ward_place_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per ward: places within it, their population, and postal rows touching it."""
    wards = _wards(spark, input_dir)
    places = read_table(spark, input_dir, "places")
    within = places_in_wards(places, wards, "within").join(
        places.select("geonameid", "population"), "geonameid")
    place_stats = within.groupBy("ward_id").agg(F.count(F.lit(1)).alias("places"),
                                                F.sum("population").alias("population"))
    postal_stats = (postal_in_wards(read_table(spark, input_dir, "postal_codes"), wards)
                    .groupBy("ward_id").agg(F.count(F.lit(1)).alias("postal_rows")))
    base = wards.select(F.col("WardID").alias("ward_id"), F.col("ProvinceCode").alias("province_code"))
    return (base.join(place_stats, "ward_id", "left").join(postal_stats, "ward_id", "left")
            .select("ward_id", "province_code",
                    F.coalesce("places", F.lit(0)).cast("long").alias("places"),
                    F.coalesce("population", F.lit(0)).cast("long").alias("population"),
                    F.coalesce("postal_rows", F.lit(0)).cast("long").alias("postal_rows")))


def province_ward_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wards, places within them, their population and touching postal rows per province and district."""
    counts = ward_place_counts(spark, input_dir)
    wards = _wards(spark, input_dir).select(
        F.col("WardID").alias("ward_id"), F.col("ProvinceName").alias("province_name"),
        F.col("DistrictMunicipalityCode").alias("district_code"))
    return (counts.join(wards, "ward_id")
            .groupBy("province_code", "province_name", "district_code")
            .agg(F.count(F.lit(1)).alias("wards"), F.sum("places").alias("places"),
                 F.sum("population").alias("population"), F.sum("postal_rows").alias("postal_rows")))


def reverse_geocode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ward, municipality and province of each place's lattice cell."""
    return geocode(read_table(spark, input_dir, "places"), _wards(spark, input_dir))


def artist_home_wards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue artists with coordinates (their last-file row) placed in wards via the lattice."""
    artists = artists_last_wins(read_table(spark, input_dir, "song_records")).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = geocode_points(artists, ["artist_id"], "latitude", "longitude",
                             _wards(spark, input_dir))
    return (artists.join(located, "artist_id")
            .select("artist_id", "name", "latitude", "longitude", "key", "ward_id",
                    "local_municipality", "province_name"))


def nearest_place(spark: SparkSession, input_dir: str) -> DataFrame:
    """Nearest populated place of every postal row by great-circle distance."""
    return nearest_populated(read_table(spark, input_dir, "postal_codes"),
                             read_table(spark, input_dir, "places"))


def coordinate_extent(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latitude and longitude ranges of places, postal codes and ward vertices."""
    places = extent(read_table(spark, input_dir, "places"), "places", "latitude", "longitude")
    postal = extent(read_table(spark, input_dir, "postal_codes"), "postal_codes", "latitude",
                    "longitude")
    wards = extent(ward_vertices(_wards(spark, input_dir)), "wards", "y", "x")
    return places.unionByName(postal).unionByName(wards)


def ward_shapes_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shape structure of each ward: parts, rings, holes, vertices, open rings."""
    return shape_summary(_wards(spark, input_dir))



# ---------------------------------------------------------------- equivalent SQL
# Independent formulation: each point is tested against every ward part whose
# bounding box holds it, over all of that part's edges.

_WARD_EDGES_CTE = """
parts AS (SELECT WardID, unnest(geometry) AS rings, generate_subscripts(geometry, 1) AS part
          FROM wards),
rings AS (SELECT WardID, part, unnest(rings) AS v FROM parts),
closed AS (SELECT WardID, part, CASE WHEN v[1] = v[-1] THEN v ELSE list_append(v, v[1]) END AS v
           FROM rings WHERE len(v) >= 2),
edges AS (SELECT WardID, part, v[i].x AS x1, v[i].y AS y1, v[i + 1].x AS x2, v[i + 1].y AS y2
          FROM (SELECT WardID, part, v, unnest(range(1, len(v))) AS i FROM closed)),
boxes AS (SELECT WardID, part, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
                 min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
          FROM edges GROUP BY WardID, part),
band_boxes AS (SELECT *, unnest(range(CAST(floor(miny * 10) AS BIGINT),
                                      CAST(floor(maxy * 10) AS BIGINT) + 1)) AS band FROM boxes)"""


def _hits_cte(ids: str) -> str:
    """CTE 'hits' of (ids, WardID, part, crossings, touch) over CTE 'pts' (ids, px, py)."""
    return f"""
cand AS (SELECT p.*, b.WardID, b.part FROM pts p JOIN band_boxes b
         ON b.band = CAST(floor(p.py * 10) AS BIGINT)
        AND p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy),
terms AS (SELECT c.*, e.x1, e.y1, e.x2, e.y2,
                 (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) AS cr
          FROM cand c JOIN edges e USING (WardID, part)),
hits AS (SELECT {ids}, WardID, part,
           sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND ((y2 > y1 AND cr > 0) OR (y2 < y1 AND cr < 0))
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((px = x1 AND py = y1) OR (px = x2 AND py = y2)
                   OR (cr = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                       AND py BETWEEN least(y1, y2) AND greatest(y1, y2))) AS touch
         FROM terms GROUP BY {ids}, WardID, part)"""


_WITHIN = "crossings % 2 = 1 AND NOT touch"
_INTERSECTS = "(crossings % 2 = 1 OR touch)"

PLACES_WITHIN_WARDS_SQL = f"""WITH {_WARD_EDGES_CTE},
pts AS (SELECT geonameid, longitude AS px, latitude AS py FROM places), {_hits_cte('geonameid')}
SELECT DISTINCT geonameid, WardID AS ward_id FROM hits WHERE {_WITHIN}"""

WARDS_INTERSECT_PLACES_SQL = f"""WITH {_WARD_EDGES_CTE},
pts AS (SELECT geonameid, longitude AS px, latitude AS py FROM places), {_hits_cte('geonameid')}
SELECT DISTINCT WardID AS ward_id, geonameid FROM hits WHERE {_INTERSECTS}"""

_POSTAL_PTS = """pr AS (SELECT row_number() OVER () AS rid, * FROM postal_codes),
pts AS (SELECT rid, longitude AS px, latitude AS py FROM pr)"""

WARDS_INTERSECT_POSTAL_CODES_SQL = f"""WITH {_WARD_EDGES_CTE}, {_POSTAL_PTS}, {_hits_cte('rid')},
pairs AS (SELECT DISTINCT rid, WardID FROM hits WHERE {_INTERSECTS})
SELECT WardID AS ward_id, postal_code, place_name, latitude, longitude
FROM pairs JOIN pr USING (rid)"""

WARD_PLACE_COUNTS_SQL = f"""WITH {_WARD_EDGES_CTE},
pts AS (SELECT geonameid, longitude AS px, latitude AS py FROM places), {_hits_cte('geonameid')},
inside AS (SELECT DISTINCT geonameid, WardID FROM hits WHERE {_WITHIN}),
pstats AS (SELECT WardID, count(*) AS places, sum(population) AS population
           FROM inside JOIN places USING (geonameid) GROUP BY WardID),
{_POSTAL_PTS.replace('pts AS', 'ppts AS')},
pcand AS (SELECT p.*, b.WardID, b.part FROM ppts p JOIN band_boxes b
         ON b.band = CAST(floor(p.py * 10) AS BIGINT)
        AND p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy),
pterms AS (SELECT c.*, e.x1, e.y1, e.x2, e.y2,
                 (e.x2 - e.x1) * (c.py - e.y1) - (e.y2 - e.y1) * (c.px - e.x1) AS cr
          FROM pcand c JOIN edges e USING (WardID, part)),
phits AS (SELECT rid, WardID, part,
           sum(CASE WHEN ((y1 > py) <> (y2 > py)) AND ((y2 > y1 AND cr > 0) OR (y2 < y1 AND cr < 0))
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or((px = x1 AND py = y1) OR (px = x2 AND py = y2)
                   OR (cr = 0 AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
                       AND py BETWEEN least(y1, y2) AND greatest(y1, y2))) AS touch
         FROM pterms GROUP BY rid, WardID, part),
ppairs AS (SELECT DISTINCT rid, WardID FROM phits WHERE {_INTERSECTS}),
qstats AS (SELECT WardID, count(*) AS postal_rows FROM ppairs GROUP BY WardID)
SELECT w.WardID AS ward_id, w.ProvinceCode AS province_code,
       CAST(coalesce(s.places, 0) AS BIGINT) AS places,
       CAST(coalesce(s.population, 0) AS BIGINT) AS population,
       CAST(coalesce(q.postal_rows, 0) AS BIGINT) AS postal_rows
FROM wards w LEFT JOIN pstats s ON s.WardID = w.WardID LEFT JOIN qstats q ON q.WardID = w.WardID"""

REVERSE_GEOCODE_SQL = f"""WITH {_WARD_EDGES_CTE},
snapped AS (SELECT geonameid,
              CAST(floor(round_even(latitude * 1000, 0) / 10) * 10 AS BIGINT) AS lat_m,
              CAST(floor(round_even(longitude * 1000, 0) / 10) * 10 AS BIGINT) AS lon_m
            FROM places),
pts AS (SELECT DISTINCT lat_m, lon_m, lon_m / 1000.0 AS px, lat_m / 1000.0 AS py FROM snapped
        WHERE lat_m BETWEEN {LATTICE_LAT[0]} AND {LATTICE_LAT[1]}
          AND lon_m BETWEEN {LATTICE_LON[0]} AND {LATTICE_LON[1]}),
{_hits_cte('lat_m, lon_m')},
inside AS (SELECT DISTINCT lat_m, lon_m, WardID FROM hits WHERE {_WITHIN})
SELECT s.geonameid, CAST(s.lat_m AS VARCHAR) || ';' || CAST(s.lon_m AS VARCHAR) AS key,
       w.WardID AS ward_id, w.LocalMunicipalityName AS local_municipality,
       w.ProvinceCode AS province_code, w.ProvinceName AS province_name
FROM snapped s LEFT JOIN inside i ON i.lat_m = s.lat_m AND i.lon_m = s.lon_m
LEFT JOIN wards w ON w.WardID = i.WardID"""

PLAYS_BY_PROVINCE_SQL = f"""
WITH points AS (SELECT DISTINCT * FROM listener_locations),
located AS ({REVERSE_GEOCODE_SQL.replace("geonameid", "location").replace("FROM places", "FROM points")}),
homes AS (SELECT DISTINCT location, province_code, province_name FROM located WHERE ward_id IS NOT NULL),
plays AS (SELECT DISTINCT * EXCLUDE (source_file) FROM listen_events WHERE page = 'NextSong')
SELECT h.province_code, h.province_name, count(*) AS plays
FROM plays p LEFT JOIN homes h ON h.location = p.location GROUP BY ALL"""


def _grid_sql(step: int) -> str:
    """The labelled lattice with a step in thousandths of a degree."""
    return f"""WITH {_WARD_EDGES_CTE},
lat AS (SELECT unnest(range({LATTICE_LAT[0]}, {LATTICE_LAT[1]} + 1, {step})) AS lat_m),
lon AS (SELECT unnest(range({LATTICE_LON[0]}, {LATTICE_LON[1]} + 1, {step})) AS lon_m),
pts AS (SELECT lat_m, lon_m, lon_m / 1000.0 AS px, lat_m / 1000.0 AS py FROM lat, lon),
{_hits_cte('lat_m, lon_m')},
inside AS (SELECT DISTINCT lat_m, lon_m, WardID FROM hits WHERE {_WITHIN})
SELECT CAST(i.lat_m AS VARCHAR) || ';' || CAST(i.lon_m AS VARCHAR) AS key,
       i.lat_m / 1000.0 AS latitude, i.lon_m / 1000.0 AS longitude,
       w.WardID AS ward_id, w.WardNumber AS ward_number, w.Shape_Length AS ward_length,
       w.Shape_Area AS ward_area, w.LocalMunicipalityName AS local_municipality,
       w.DistrictMunicipalityCode AS district_municipal_code,
       w.DistrictMunicipalityName AS district_municipality, w.ProvinceName AS province_name,
       w.ProvinceCode AS province_code
FROM inside i JOIN wards w ON w.WardID = i.WardID"""


LOCATION_GRID_BUILD_SQL = _grid_sql(10)
LOCATION_GRID_AT_ACCURACY_SQL = _grid_sql(100)

COORDINATE_EXTENT_SQL = """
SELECT 'places' AS table_name, min(latitude) AS min_latitude, max(latitude) AS max_latitude,
       min(longitude) AS min_longitude, max(longitude) AS max_longitude FROM places
UNION ALL
SELECT 'postal_codes', min(latitude), max(latitude), min(longitude), max(longitude) FROM postal_codes
UNION ALL
SELECT 'wards', min(v.y), max(v.y), min(v.x), max(v.x)
FROM (SELECT unnest(ring) AS v FROM (SELECT unnest(part) AS ring
      FROM (SELECT unnest(geometry) AS part FROM wards)))"""

WARD_SHAPES_SCAN_SQL = """
SELECT WardID AS ward_id,
  CAST(coalesce(len(geometry), 0) AS INT) AS parts,
  CAST(coalesce(list_sum(list_transform(geometry, lambda p: coalesce(len(p), 0))), 0) AS INT) AS rings,
  CAST(coalesce(list_sum(list_transform(geometry, lambda p: greatest(coalesce(len(p), 0) - 1, 0))), 0) AS INT) AS holes,
  CAST(coalesce(list_sum(list_transform(geometry, lambda p: coalesce(list_sum(
      list_transform(p, lambda r: coalesce(len(r), 0))), 0))), 0) AS INT) AS vertices,
  CAST(coalesce(list_sum(list_transform(geometry, lambda p: coalesce(list_sum(
      list_transform(p, lambda r: CASE WHEN coalesce(len(r), 0) < 4
                                        OR r[1] IS DISTINCT FROM r[-1] THEN 1 ELSE 0 END)), 0))), 0) AS INT) AS open_rings
FROM wards"""

NEAREST_PLACE_SQL = """
WITH c AS (SELECT geonameid, name, latitude AS plat, longitude AS plon FROM places
           WHERE feature_class = 'P' AND population > 0),
pr AS (SELECT row_number() OVER () AS rid, postal_code, place_name, latitude, longitude
       FROM postal_codes),
d AS (SELECT pr.rid, c.geonameid, c.name,
             2 * 6371.0088 * asin(sqrt(least(1.0,
                 pow(sin(radians(c.plat - pr.latitude) / 2), 2)
               + cos(radians(pr.latitude)) * cos(radians(c.plat))
                 * pow(sin(radians(c.plon - pr.longitude) / 2), 2)))) AS distance_km
      FROM pr, c),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY rid
                                                     ORDER BY distance_km, geonameid) = 1)
SELECT pr.postal_code, pr.place_name, pr.latitude, pr.longitude, best.geonameid, best.name,
       best.distance_km
FROM pr LEFT JOIN best USING (rid)"""

PROVINCE_WARD_ROLLUP_SQL = f"""
WITH counts AS ({WARD_PLACE_COUNTS_SQL})
SELECT c.province_code, w.ProvinceName AS province_name, w.DistrictMunicipalityCode AS district_code,
       count(*) AS wards, CAST(sum(c.places) AS BIGINT) AS places,
       CAST(sum(c.population) AS BIGINT) AS population,
       CAST(sum(c.postal_rows) AS BIGINT) AS postal_rows
FROM counts c JOIN wards w ON w.WardID = c.ward_id
GROUP BY c.province_code, w.ProvinceName, w.DistrictMunicipalityCode"""

ARTIST_HOME_WARDS_SQL = f"""WITH {_WARD_EDGES_CTE},
artists AS (SELECT artist_id, artist_name AS name, artist_latitude AS latitude,
                   artist_longitude AS longitude FROM song_records
            QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file DESC,
                artist_name DESC, artist_location DESC, artist_latitude DESC,
                artist_longitude DESC) = 1),
located AS (SELECT * FROM artists WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
snapped AS (SELECT *, CAST(floor(round_even(latitude * 1000, 0) / 10) * 10 AS BIGINT) AS lat_m,
                   CAST(floor(round_even(longitude * 1000, 0) / 10) * 10 AS BIGINT) AS lon_m
            FROM located),
pts AS (SELECT DISTINCT lat_m, lon_m, lon_m / 1000.0 AS px, lat_m / 1000.0 AS py FROM snapped
        WHERE lat_m BETWEEN {LATTICE_LAT[0]} AND {LATTICE_LAT[1]}
          AND lon_m BETWEEN {LATTICE_LON[0]} AND {LATTICE_LON[1]}),
{_hits_cte('lat_m, lon_m')},
inside AS (SELECT DISTINCT lat_m, lon_m, WardID FROM hits WHERE {_WITHIN})
SELECT s.artist_id, s.name, s.latitude, s.longitude,
       CAST(s.lat_m AS VARCHAR) || ';' || CAST(s.lon_m AS VARCHAR) AS key,
       w.WardID AS ward_id, w.LocalMunicipalityName AS local_municipality,
       w.ProvinceName AS province_name
FROM snapped s LEFT JOIN inside i ON i.lat_m = s.lat_m AND i.lon_m = s.lon_m
LEFT JOIN wards w ON w.WardID = i.WardID"""


PLACE_NAME_INDEX_SQL = r"""
WITH names AS (
  SELECT geonameid, unnest([name, asciiname] || string_split(coalesce(alternatenames, ''), ',')) AS n FROM places),
keys AS (SELECT DISTINCT geonameid, trim(regexp_replace(lower(n), '[\s\x0B\x1C-\x1F\x{85}\pZ]+', ' ', 'g')) AS name_key FROM names)
SELECT name_key, CAST(row_number() OVER (PARTITION BY name_key ORDER BY population DESC, geonameid) AS INT) AS place_rank,
       geonameid, name, latitude, longitude, population,
       CAST(CAST(floor(round_even(latitude * 1000, 0) / 10) * 10 AS BIGINT) AS VARCHAR) || ';' ||
       CAST(CAST(floor(round_even(longitude * 1000, 0) / 10) * 10 AS BIGINT) AS VARCHAR) AS grid_key
FROM keys JOIN places USING (geonameid) WHERE name_key <> ''"""
