import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tessera.functions.calendar import (calendar_names, calendar_parts, epoch_ms_to_second,
                                        epoch_ms_to_timestamp)
from tessera.functions.keys import grid_key, hash_play_id, whole_seconds


def ms(y, mo, d, h=0, mi=0, s=0, milli=0):
    return int(dt.datetime(y, mo, d, h, mi, s, milli * 1000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_calendar_parts_on_edge_dates(spark):
    df = spark.createDataFrame([(ms(2025, 11, 30, 23, 59, 59, 999),), (ms(2018, 12, 31, 5),),
                                (ms(2025, 12, 29),)], "ts long")
    t = epoch_ms_to_timestamp("ts")
    out = df.select(t.alias("t"), *calendar_parts(t)).orderBy("t").collect()
    by_day = {(r["year"], r["month"], r["day"]): r for r in out}
    sunday = by_day[(2025, 11, 30)]
    assert (sunday["weekday"], sunday["hour"], sunday["week"]) == (0, 23, 48)
    assert sunday["t"].microsecond == 999000
    assert by_day[(2018, 12, 31)]["week"] == 1 and by_day[(2018, 12, 31)]["year"] == 2018
    assert by_day[(2025, 12, 29)]["week"] == 1


def test_calendar_names_are_full_english(spark):
    df = spark.createDataFrame([(ms(2025, 11, 30, 12),)], "ts long")
    r = df.select(*calendar_names(epoch_ms_to_timestamp("ts"))).first()
    assert (r["month"], r["year"], r["weekday"]) == ("November", "2025", "Sunday")


def test_whole_second_times_and_play_hash(spark):
    ts = ms(2025, 9, 1, 8, 30, 15, 999)
    df = spark.createDataFrame([(ts, 42), (ts, None)], "ts long, sid long")
    out = df.select(epoch_ms_to_second("ts").alias("st"),
                    hash_play_id("sid", epoch_ms_to_second("ts")).alias("h")).collect()
    assert out[0]["st"] == dt.datetime(2025, 9, 1, 8, 30, 15)
    assert out[0]["h"] == hashlib.md5(b"422025-09-01 08:30:15").hexdigest()
    assert out[1]["h"] is None


def test_rounding_rules(spark):
    df = spark.createDataFrame([(200.5, -34.0005, 18.0015)], "d double, lat double, lon double")
    r = df.select(whole_seconds("d").alias("s"), grid_key("lat", "lon").alias("k")).first()
    assert r["s"] == 201.0
    assert r["k"] == "-34000;18002" or r["k"] == "-34001;18002"
    assert df.select(F.bround(F.lit(2.5), 0)).first()[0] == 2.0
