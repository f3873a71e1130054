import random

import pytest

from tessera.operators.keys import (first_per_key, insert_ignore, last_per_key, new_keys_only,
                                    rows_at_group_max, upsert)


def _key(t):
    return tuple((v is not None, v if v is not None else 0) for v in t)


def rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_key)


def test_first_and_last_per_key_follow_the_order_not_the_input(spark):
    df = spark.createDataFrame(
        [("a", "f2", 1), ("a", "f1", 2), ("a", "f3", None), ("b", "f1", 5)], "k string, f string, v int")
    assert rows(first_per_key(df, ["k"], ["f"])) == [("a", "f1", 2), ("b", "f1", 5)]
    assert rows(last_per_key(df, ["k"], ["f"])) == [("a", "f3", None), ("b", "f1", 5)]


def test_insert_ignore_keeps_stored_rows_and_first_batch_row(spark):
    stored = spark.createDataFrame([("s1", "old")], "id string, v string")
    batch = spark.createDataFrame([("s1", "new", 1), ("s2", "second", 2), ("s2", "first", 1)],
                                  "id string, v string, pos int")
    merged = insert_ignore(stored, batch, ["id"], ["pos"])
    assert rows(merged) == [("s1", "old"), ("s2", "first")]
    again = insert_ignore(merged, batch, ["id"], ["pos"])
    assert rows(again) == rows(merged)


def test_upsert_replaces_every_column_with_the_last_batch_row(spark):
    stored = spark.createDataFrame([("a1", "Name", "Town"), ("a2", "Keep", "Here")],
                                   "id string, name string, loc string")
    batch = spark.createDataFrame([("a1", "Renamed", None, 2), ("a1", "Older", "X", 1)],
                                  "id string, name string, loc string, pos int")
    merged = upsert(stored, batch, ["id"], ["pos"])
    assert rows(merged) == [("a1", "Renamed", None), ("a2", "Keep", "Here")]
    assert rows(upsert(merged, batch, ["id"], ["pos"])) == rows(merged)


def test_new_keys_only_follows_not_in_null_rules(spark):
    batch = spark.createDataFrame([("k1",), ("k2",), (None,), ("k2",)], "k string")
    empty = spark.createDataFrame([], "k string")
    stored = spark.createDataFrame([("k1",)], "k string")
    with_null = spark.createDataFrame([("k9",), (None,)], "k string")
    assert rows(new_keys_only(batch, empty, "k")) == [(None,), ("k1",), ("k2",), ("k2",)]
    assert rows(new_keys_only(batch, stored, "k")) == [("k2",), ("k2",)]
    assert new_keys_only(batch, with_null, "k").count() == 0


def test_rows_at_group_max_keeps_ties(spark):
    df = spark.createDataFrame([("u", 5, "a"), ("u", 5, "b"), ("u", 3, "c"), ("", 1, "d")],
                               "userId string, ts long, x string")
    assert rows(rows_at_group_max(df, "userId", "ts"), "x") == [("a",), ("b",), ("d",)]


def test_rows_at_group_max_does_not_sort_the_rows(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("a", 2, "y"), (None, 3, "z")], "k string, v int, w string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more groups than fit a broadcast
    try:
        latest = rows_at_group_max(df, "k", "v")
        plan = latest._jdf.queryExecution().executedPlan().toString()
        assert rows(latest) == [(None, 3, "z"), ("a", 2, "y"), ("a", 2, "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan
