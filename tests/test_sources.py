import json
from tessera.sources.geo import read_postal_codes, read_wards


def test_postal_codes_keep_leading_zeros(spark, tmp_path):
    path = tmp_path / "postal.txt"
    path.write_text("ZA\t0001\tPlace\tProv\tP1\t\t\t\t\t-25.5\t28.25\t\n", encoding="utf-8")
    row = read_postal_codes(spark, str(path)).first()
    assert row["postal_code"] == "0001" and row["accuracy"] is None and row["admin_name2"] is None


def test_wards_from_geojson_features(spark, tmp_path):
    features = [
        {"type": "Feature", "properties": {"WardID": "W1", "WardNumber": 1, "ProvinceCode": "P"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"WardID": "W2", "WardNumber": 2, "ProvinceCode": "P"},
         "geometry": {"type": "MultiPolygon",
                      "coordinates": [[[[0, 0], [1, 0], [1, 1], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}},
    ]
    path = tmp_path / "wards.geojsonl"
    path.write_text("\n".join(json.dumps(f) for f in features), encoding="utf-8")
    wards = {r["WardID"]: r["geometry"] for r in read_wards(spark, str(path), "geojson").collect()}
    assert len(wards["W1"]) == 1 and len(wards["W2"]) == 2
    assert wards["W2"][1][0][2]["x"] == 6.0 and wards["W2"][1][0][2]["y"] == 6.0
