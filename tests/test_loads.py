import os

import pytest
from tessera.plans.loads import reset_tables, tables_reset


def odd_songs(spark):
    """Made-up songs whose artist ids hold every character up to U+00FF but NUL, or are empty or missing."""
    rows = [(i % 3, f"a{chr(c)}é%41", f"t{i}", i / 2) for i, c in enumerate(range(1, 256))]
    rows += [(None, None, None, 1.0), (0, "", "empty", 2.0), (0, None, "none", None), (1, "007", "digits", 3.0)]
    rows += [(1, "many", f"m{i}", float(i)) for i in range(12_000)]
    return spark.createDataFrame(rows, "year int, artist_id string, title string, duration double")


def test_reset_tables_recreates_empty_typed_tables(spark, tmp_path):
    names = reset_tables(spark, "reset_test", str(tmp_path / "wh"),
                         {"songs": "song_id STRING, year INT"})
    assert names == ["songs"]
    spark.sql("INSERT INTO reset_test.songs VALUES ('s', 1)")
    reset_tables(spark, "reset_test", str(tmp_path / "wh"), {"songs": "song_id STRING, year INT"})
    table = spark.table("reset_test.songs")
    assert table.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [("song_id", "string"),
                                                                          ("year", "int")]


def test_reset_leaves_filled_staging_tables_empty(spark, data_root):
    rows = {r["table_name"]: r for r in tables_reset(spark, f"{data_root}/sf0.001").collect()}
    assert len(rows) == 7 and all(r["rows"] == 0 and r["columns"] > 0 for r in rows.values())
    assert rows["staging_events"]["rows_before"] > 0 and rows["staging_songs"]["rows_before"] > 0
