import csv
import json

import pytest
from tessera.plans.geo import grid_step_degrees, lattice, milli_range
from tessera.plans.reports import plays_by
from tessera.sources.staging import (conform_types, read_csv_with_source, stage_delimited,
                                     stage_json_auto, stage_json_paths)


def test_json_paths_fill_columns_in_order(spark, tmp_path):
    path = tmp_path / "songs.json"
    path.write_text("\n".join(json.dumps(r) for r in [
        {"song_id": "S1", "duration": 12.5, "year": "1999", "extra": 1},
        {"song_id": "S2", "duration": "7", "year": 2001}]) + "\nnot json\n", encoding="utf-8")
    cols = [("id", "string"), ("length", "double"), ("year", "int")]
    got = sorted(map(tuple, stage_json_paths(spark, str(path), ["$.song_id", "$.duration", "$.year"],
                                             cols).rows.collect()))
    assert got == [("S1", 12.5, 1999), ("S2", 7.0, 2001)]
    auto = stage_json_auto(spark, str(path), [("song_id", "string"), ("missing", "int")])
    assert [(r["line_number"], r["line"]) for r in auto.quarantine.collect()] == [(3, "not json")]
    auto = auto.rows.collect()
    assert sorted((r["song_id"], r["missing"]) for r in auto) == [("S1", None), ("S2", None)]
    with pytest.raises(ValueError):
        stage_json_paths(spark, str(path), ["$.a"], cols)


def test_delimited_staging_and_csv_with_source(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "x.csv").write_text('id|name\n1|"A|B\nC"\n2| spaced \n3\n4|""\n5|x|y\n', encoding="utf-8")
    staged = stage_delimited(spark, str(tmp_path / "a"), [("id", "int"), ("name", "string")], "|")
    assert sorted((r["id"], r["name"]) for r in staged.rows.collect()) == [(1, "A|B\nC"), (2, " spaced "), (4, None)]
    assert sorted((r["file_name"], r["record"].strip()) for r in staged.quarantine.collect()) == [
        ("x.csv", "3"), ("x.csv", "5|x|y")]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "d1.csv").write_text('k,v\n1,"x, ""y"""\n', encoding="utf-8")
    (tmp_path / "b" / "skip.txt").write_text("k,v\n9,9\n", encoding="utf-8")
    tagged = read_csv_with_source(spark, str(tmp_path / "b"), "k INT, v STRING").collect()
    assert [(r["k"], r["v"], r["source_file"]) for r in tagged] == [(1, 'x, "y"', "d1.csv")]


def test_conform_types_lenient_and_strict(spark):
    df = spark.createDataFrame([("1", " ", "2.5"), ("x", "3", "")], "a string, b string, c string")
    got = [tuple(r) for r in conform_types(df, {"a": "int", "b": "int", "c": "double"}).collect()]
    assert got == [(1, None, 2.5), (None, 3, None)]
    with pytest.raises(Exception):
        conform_types(df, {"a": "int"}, lenient=False).collect()


def test_grid_step_and_lattice_size(spark):
    assert grid_step_degrees(100) == 0.01 and grid_step_degrees(999) == 0.01
    assert grid_step_degrees(1500) == 0.1
    with pytest.raises(ValueError):
        grid_step_degrees("100")
    lat = milli_range(-35.0, -34.9, 0.01)
    lon = milli_range(15.9, 16.0, 0.01)
    pts = lattice(spark, lat, lon)
    assert pts.count() == 11 * 11
    assert pts.agg({"lat_m": "max"}).first()[0] == -34900


def test_plays_by_any_parts(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/listen_events.parquet")
    by_weekday = plays_by(events, "weekday", "level")
    assert by_weekday.columns == ["weekday", "level", "plays"]
    total = plays_by(events).first()["plays"]
    assert by_weekday.groupBy().sum("plays").first()[0] == total
