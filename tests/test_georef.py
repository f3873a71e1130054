from tessera.plans.georef import build_geo_reference

GEOM = "WardID string, geometry array<array<array<struct<x:double,y:double>>>>"


def square(x0, y0, x1, y1):
    return [[{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
             {"x": x0, "y": y0}]]


def test_places_are_enriched_and_joined_to_wards(spark):
    places = spark.createDataFrame([
        (1, "Inside", -30.5, 20.5, 10, "P", "PPL"),
        (2, "Edge", -30.0, 20.5, 0, "P", "ppl"),      # code differs in case: no description
        (3, "NoCode", -40.0, 10.0, 0, "H", None),     # null code: null key
    ], "geonameid long, name string, latitude double, longitude double, population long, "
       "feature_class string, feature_code string")
    codes = spark.createDataFrame([("P.PPL", "populated place", None)],
                                  "f_code string, desc_short string, desc_long string")
    postal = spark.createDataFrame([("0001", "Town", -30.5, 20.5), ("0001", "Town", -30.5, 20.5)],
                                   "postal_code string, place_name string, latitude double, "
                                   "longitude double")
    wards = spark.createDataFrame([("W1", [square(20.0, -31.0, 21.0, -30.0)])], GEOM)
    ref = build_geo_reference(places, codes, postal, wards)
    rows = {r["geonameid"]: r for r in ref.places.collect()}
    assert rows[1]["f_key"] == "P.PPL" and rows[1]["desc_short"] == "populated place"
    assert rows[2]["f_key"] == "P.ppl" and rows[2]["desc_short"] is None
    assert rows[3]["f_key"] is None
    assert (rows[1]["point"]["x"], rows[1]["point"]["y"]) == (20.5, -30.5)
    assert sorted((r["ward_id"], r["geonameid"]) for r in ref.wards_places.collect()) == [
        ("W1", 1), ("W1", 2)]
    assert ref.wards_postal.count() == 2
    assert ref.sizes() == {"places": 3, "postal": 2, "wards": 1, "wards_places": 2,
                           "wards_postal": 2}
