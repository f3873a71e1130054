import math
import random

from tessera.functions.geometry import EARTH_RADIUS_KM
from tessera.operators.nearest import nearest
from tessera.plans.geo import add_closest_settlements


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = (math.sin(math.radians(lat2 - lat1) / 2) ** 2
         + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_matches_brute_force_including_wraparound_and_poles(spark):
    rng = random.Random(3)
    cands = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(300)]
    cands += [(1000, 0.0, 179.95), (1001, 89.99, 10.0), (1002, 10.0, 20.0), (1003, 10.0, 20.0)]
    pts = [(j, rng.uniform(-90, 90), rng.uniform(-180, 180)) for j in range(200)]
    pts += [(900, 0.0, -179.95), (901, 89.999, -170.0), (902, 10.0, 20.0)]
    pdf = spark.createDataFrame(pts, "pid long, lat double, lon double")
    cdf = spark.createDataFrame(cands, "cid long, clat double, clon double")
    got = {r["pid"]: (r["cid"], r["distance_km"]) for r in
           nearest(pdf, ["pid"], "lat", "lon", cdf, ["cid"], "cid", "clat", "clon").collect()}
    assert len(got) == len(pts)
    for pid, lat, lon in pts:
        best = min((haversine(lat, lon, clat, clon), cid) for cid, clat, clon in cands)
        cid, dist = got[pid]
        assert abs(dist - best[0]) < 1e-6
        assert cid == best[1]
    assert got[900][0] == 1000 and got[902][0] == 1002


def test_nearest_without_candidates_gives_nulls(spark):
    pdf = spark.createDataFrame([(1, 10.0, 10.0)], "pid long, lat double, lon double")
    cdf = spark.createDataFrame([], "cid long, clat double, clon double")
    row = nearest(pdf, ["pid"], "lat", "lon", cdf, ["cid"], "cid", "clat", "clon").first()
    assert row["pid"] == 1 and row["cid"] is None and row["distance_km"] is None


def test_each_kind_of_settlement_equals_brute_force(spark):
    rng = random.Random(8)
    # Made-up places: crowded in one corner, with ties in place and in distance.
    places = [(i, f"n{i}", -30 + rng.random() / (1 + i % 9), 20 + rng.random(), rng.choice("PPPH"),
               rng.choice(["PPLX", "PPL", None]), rng.choice([0, 500, 200_000])) for i in range(150)]
    places += [(900, "east", -31.0, 22.5, "P", "PPL", 1), (901, "west", -31.0, 21.5, "P", "PPL", 1), (902, "lost", None, 21.5, "P", "PPL", 1)]
    frame = spark.createDataFrame(places, "geonameid long, name string, latitude double, longitude double, "
                                  "feature_class string, feature_code string, population long")
    keys = [(f"{y};{x}", y / 10, x / 10, w) for y in range(-315, -290, 4) for x in range(200, 230, 5) for w in "ab"]
    grid = spark.createDataFrame(keys, "key string, latitude double, longitude double, ward_id string")
    rows = add_closest_settlements(grid, frame).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(keys)
    for r in rows:
        def closest(keep):
            return min(((round(haversine(r["latitude"], r["longitude"], p[2], p[3]), 9), p[0], p[1])
                        for p in places if p[4] == "P" and p[2] is not None and keep(p)), default=(None, None, None))
        suburb, city = closest(lambda p: p[5] == "PPLX"), closest(lambda p: p[5] != "PPLX" and p[6] > 0)
        metropole = closest(lambda p: p[5] != "PPLX" and p[6] >= 100_000)
        assert tuple(r)[4:10] == (*suburb[1:], *city[1:], *metropole[1:])
        assert abs(r["metropole_km"] - metropole[0]) < 1e-6
    empty = add_closest_settlements(grid, frame.where("feature_code = 'PPLX'")).collect()
    assert len(empty) == len(keys) and all(r["city_id"] is None and r["metropole_km"] is None for r in empty)
