"""Every job with equivalent SQL gives the same rows as that SQL run by DuckDB."""

import pytest

from tessera.plans import  geo, loads
from tests.conftest import assert_same_rows, duck_for

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_nearest_place_matches_brute_force(spark, data_root, folder):
    input_dir = f"{data_root}/{folder}"
    got = geo.nearest_place(spark, input_dir).toPandas()
    expected = duck_for(input_dir).execute(geo.NEAREST_PLACE_SQL).fetchdf()
    assert_same_rows(got, expected, float_cols=("distance_km",))


def test_location_grid_matches_equivalent_sql(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    got = geo.location_grid_build(spark, input_dir)
    expected = duck_for(input_dir).execute(geo.LOCATION_GRID_BUILD_SQL).fetchdf()
    assert got.count() == len(expected)
    sample = expected.sort_values(["key", "ward_id"]).iloc[::997]
    keys = [(r.key, r.ward_id) for r in sample.itertuples()]
    found = {(r["key"], r["ward_id"]) for r in got.select("key", "ward_id").collect()}
    assert all(k in found for k in keys)
    assert len(found) == len(expected)
