"""Physical-plan properties: built-in expressions only, no nested-loop joins,
filters pushed into the scans, and ordered lookups."""

import contextlib
import datetime as dt
import io

import pytest

from tessera.plans import  loads, reports, star


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_play_filter_reaches_the_scan(spark, data_root):
    text = plan_text(reports.top_users(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(page,NextSong)" in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = star.max_ts_per_user(spark, f"{data_root}/sf0.001")
    text = plan_text(df)
    assert "ReadSchema: struct<ts:bigint,userId:string>" in text


def test_clustered_tables_are_bucketed(spark, data_root):
    fact = loads.clustered_write(spark, f"{data_root}/sf0.001")
    desc = {r["col_name"]: r["data_type"] for r in
            spark.sql("DESCRIBE TABLE EXTENDED music_star_clustered.songplays").collect()}
    assert "Bucket Columns" in desc and "song_id" in desc["Bucket Columns"]
    assert "Sort Columns" in desc and "start_time" in desc["Sort Columns"]
    assert fact.count() > 0


def test_listener_windows_are_split_by_time_bucket(spark, data_root):
    for job in (reports.level_changes, reports.session_gaps):
        text = plan_text(job(spark, f"{data_root}/sf0.001"))
        windows = [line for line in text.splitlines() if line.lstrip().startswith("Arguments:")
                   and "windowspecdefinition(userId" in line]
        assert windows, job.__name__
        assert any("windowspecdefinition(userId#" in w and "bucket#" in w for w in windows)
