"""Bring a star lake up to date with newly delivered log files, without rebuilding it.

A refreshable lake stores two things more than a plain one: every fact row keeps a digest of its play,
and every user row the place of its play in the log's order.  New plays are then compared only with
the digests of the months they fall in, and late files cannot roll a listener back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.functions.calendar import epoch_ms_to_timestamp
from tessera.operators.keys import last_per_key
from tessera.operators.loads import write_table
from tessera.operators.matching import play_key, song_plays
from tessera.plans.star import (EVENT_ORDER, STAR_LAKE_FACT_SQL, artists_distinct, lake_fact_rows,
                                latest_plays, load_catalogue, load_events, run_writes, songs_distinct, time_lake)
from tessera.session import scratch_path

MONTH = ["year", "month"]
#: Columns of a play that its facts are made from.
PLAY_COLUMNS = ["ts", "userId", "level", "sessionId", "location", "userAgent", "artist", "song"]
#: The refresh job builds the lake from the files before this one and takes in the rest.
FIRST_NEW_FILE = "log_data/2025/11/2025-11-15"


def keyed_plays(events: DataFrame) -> DataFrame:
    """What the fact keeps of each distinct play, with ``play_key``, the digest that tells plays apart, as bytes."""
    plays = song_plays(events)
    return plays.select(*PLAY_COLUMNS, F.unhex(play_key(plays)).alias("play_key")).distinct()


def stored_key() -> Column:
    """The digest as the fact table stores it, in hexadecimal text."""
    return F.lower(F.hex("play_key")).alias("play_key")


def ordered_users(events: DataFrame) -> DataFrame:
    """One row per listener from their latest play, with the columns that say which play is the latest."""
    return latest_plays(events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        "gender", "level", *EVENT_ORDER)


def build_refreshable_lake(events: DataFrame, catalogue: DataFrame, output: str) -> dict[str, str]:
    """Write the five star tables to the new folder ``output``, ready for :func:`refresh_lake`; returns table -> path."""
    paths = {name: f"{output.rstrip('/')}/{name}" for name in ("songs", "artists", "users", "time", "songplays")}
    run_writes([
        lambda: write_table(songs_distinct(catalogue), paths["songs"], partition_by=["year"]),
        lambda: write_table(artists_distinct(catalogue), paths["artists"]),
        lambda: write_table(ordered_users(events), paths["users"]),
        lambda: write_table(time_lake(events), paths["time"], partition_by=MONTH),
        lambda: write_table(lake_fact_rows(keyed_plays(events), catalogue, [stored_key()]), paths["songplays"],
                            partition_by=MONTH, id_col="songplay_id")])
    return paths


def _month(year: Column, month: Column) -> Column:
    return F.coalesce(year * 100 + month, F.lit(-1))


def refresh_lake(events: DataFrame, catalogue: DataFrame, lake: dict[str, str]) -> dict[str, str]:
    """Take the plays of new log files into ``lake``; returns the paths of its tables.

    Facts and times are added to the folders of their own months, whatever day's file delivered them; other months'
    files stay as they are.  A play that an earlier file delivered adds nothing, so taking in the same files again,
    also after a refresh that broke off, changes no row.  Stored facts keep their ids.  Users are
    written to a new folder, which the returned paths name.
    """
    spark = events.sparkSession
    start = epoch_ms_to_timestamp("ts")
    plays = keyed_plays(events)
    touched = [r[0] for r in plays.select(_month(F.year(start), F.month(start))).distinct().collect()]

    def stored(name: str) -> DataFrame:
        """The rows of the touched months; a filter on folder columns, so other folders are not read."""
        return spark.read.parquet(lake[name]).where(_month(F.col("year"), F.col("month")).isin(touched))

    known = stored("songplays").select(F.unhex("play_key").alias("play_key")).distinct()
    fresh = plays.join(known, "play_key", "left_anti")
    top = spark.read.parquet(lake["songplays"]).agg(F.max("songplay_id")).first()[0]
    times = time_lake(events).join(stored("time").select("start_time"), "start_time", "left_anti")
    users = last_per_key(spark.read.parquet(lake["users"]).unionByName(ordered_users(events)), ["user_id"], EVENT_ORDER)
    paths = {**lake, "users": scratch_path(spark, "lake-users")}
    run_writes([
        lambda: write_table(lake_fact_rows(fresh, catalogue, [stored_key()]), lake["songplays"], "append", MONTH,
                            id_col="songplay_id", first_id=0 if top is None else top + 1),
        lambda: write_table(times, lake["time"], "append", MONTH),
        lambda: write_table(users, paths["users"])])
    return paths


def lake_facts(spark: SparkSession, lake: dict[str, str]) -> DataFrame:
    """The song plays of a refreshable lake."""
    return spark.read.parquet(lake["songplays"]).drop("play_key")


def star_lake_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the lake from the log files before mid-November, then take in the later ones; returns the fact."""
    events, catalogue = load_events(spark, input_dir), load_catalogue(spark, input_dir)
    early = F.col("source_file") < FIRST_NEW_FILE
    lake = build_refreshable_lake(events.where(early), catalogue, scratch_path(spark, "refreshed-lake"))
    return lake_facts(spark, refresh_lake(events.where(~early), catalogue, lake))


#: A refreshed lake holds the facts of a full build (ids are open).
STAR_LAKE_REFRESH_SQL = STAR_LAKE_FACT_SQL
