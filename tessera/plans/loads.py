"""Keyed merges, load modes and physical layouts of the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators.keys import first_per_key, insert_ignore, last_per_key, upsert
from tessera.operators.loads import check_load_request, insert_columns, load_into, write_table
from tessera.operators.matching import song_plays
from tessera.plans.facts import CATALOGUE_CUTOFF_FILE
from tessera.plans.keyed import PARSED_CTE, cleaned_source
from tessera.plans.star import (SONG_COLUMNS, artist_rows, artists_distinct, fact_lake,
                                load_catalogue, load_events, run_writes, songs_distinct, time_lake,
                                users_latest_play)
from tessera.schemas import STAGING_DDL, STAR_DDL
from tessera.session import scratch_path

ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


def merge_to_new_location(merged: DataFrame, path: str) -> DataFrame:
    """Write a merge result to a fresh folder and read it back."""
    merged.write.mode("errorifexists").parquet(path)
    return merged.sparkSession.read.parquet(path)


def keyed_insert_ignore(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stored songs win; within the new catalogue batch the first row per song_id wins."""
    rows = load_catalogue(spark, input_dir).select(*SONG_COLUMNS, "source_file")
    early = F.col("source_file") < CATALOGUE_CUTOFF_FILE
    out = scratch_path(spark, "insert-ignore")
    stored = merge_to_new_location(
        first_per_key(rows.where(early), ["song_id"], ["source_file"]).select(*SONG_COLUMNS),
        f"{out}/stored")
    merged = insert_ignore(stored, rows.where(~early), ["song_id"], ["source_file"])
    return merge_to_new_location(merged, f"{out}/merged")


def keyed_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    """The last batch row per artist_id replaces every stored column, nulls included."""
    rows = artist_rows(load_catalogue(spark, input_dir), ["source_file"])
    early = F.col("source_file") < CATALOGUE_CUTOFF_FILE
    out = scratch_path(spark, "upsert")
    stored = merge_to_new_location(
        last_per_key(rows.where(early), ["artist_id"], ["source_file"]).select(*ARTIST_COLUMNS),
        f"{out}/stored")
    merged = upsert(stored, rows.where(~early), ["artist_id"], ["source_file"])
    return merge_to_new_location(merged, f"{out}/merged")


def load_mode_apply(spark: SparkSession, input_dir: str, mode: str = "append") -> DataFrame:
    """Load the play keys into a table already holding them, by append (default) or delete-load."""
    check_load_request("play_keys", mode)
    query = song_plays(load_events(spark, input_dir)).select("ts", "userId", "sessionId",
                                                            "itemInSession")
    target = f"{scratch_path(spark, 'load-mode')}/play_keys"
    query.write.parquet(target)
    columns = spark.read.parquet(target).columns
    load_into(query, target, columns, mode, table="play_keys")
    return spark.read.parquet(target)


def reset_tables(spark: SparkSession, database: str, location: str,
                 tables: dict[str, str] | None = None) -> list[str]:
    """Create the namespace, drop the named tables if present and recreate them empty.

    Tables are Parquet tables under ``location``; returns the recreated names.
    """
    tables = tables or {**STAR_DDL, **STAGING_DDL}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for name, ddl in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.sql(f"CREATE TABLE `{database}`.`{name}` ({ddl}) USING parquet")
    return list(tables)


def tables_reset(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage the inputs, then drop the star and staging tables and recreate them empty.

    Returns one row per table with its declared column count, the rows it held before and the rows it holds now.
    """
    database = "music_star"
    location = scratch_path(spark, "warehouse")
    names = reset_tables(spark, database, location)
    for table, rows in (("staging_events", load_events(spark, input_dir)), ("staging_songs", load_catalogue(spark, input_dir))):
        rows.select(*spark.table(f"{database}.{table}").columns).write.insertInto(f"{database}.{table}")
    before = {name: spark.table(f"{database}.{name}").count() for name in names}
    reset_tables(spark, database, location)
    return spark.createDataFrame(
        [(name, len(spark.table(f"{database}.{name}").columns), before[name], spark.table(f"{database}.{name}").count())
         for name in names], "table_name string, columns int, rows_before long, rows long")


def table_insert_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Insert the played titles of the cleaned CSV log, without listener names, into an empty table."""
    reset_tables(spark, "music_inserts", scratch_path(spark, "inserts"), {
        "heard": "sessionId BIGINT, userId BIGINT, itemInSession INT, artist STRING, song STRING, "
                 "firstName STRING, lastName STRING"})
    insert_columns(cleaned_source(spark, input_dir), "music_inserts.heard",
                   ["song", "artist", "itemInSession", "sessionId", "userId"])
    return spark.table("music_inserts.heard")


# Distribution and sort keys of each star table: joins on the distribution key
# need no shuffle; sorted files let range filters skip row groups.
CLUSTERING = {
    "songs": ("song_id", ["song_id"]),
    "artists": ("artist_id", ["artist_id"]),
    "users": ("user_id", ["user_id"]),
    "time": ("start_time", ["start_time"]),
    "songplays": ("song_id", ["start_time"]),
}


def clustered_tables(spark: SparkSession, tables: dict[str, DataFrame], database: str,
                     location: str, buckets: int | None = None) -> dict[str, str]:
    """Save tables bucketed by their distribution key and sorted by their sort keys, one file per bucket.

    Tables with the same distribution key join without a shuffle.  Facts get their ids here."""
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    names = {}
    for name, df in tables.items():
        dist, sort = CLUSTERING[name]
        # The same hash deals rows to tasks and to buckets, so each bucket is one file.
        df = df.repartition(n, dist)
        if name == "songplays":
            df = df.select(F.monotonically_increasing_id().alias("songplay_id"), "*")
        full = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        df.write.bucketBy(n, dist).sortBy(*sort).format("parquet").saveAsTable(
            f"{database}.{name}")
        names[name] = f"{database}.{name}"
    return names


def clustered_write(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the lake star tables clustered; returns the fact table."""
    events, catalogue = load_events(spark, input_dir), load_catalogue(spark, input_dir)
    tables = {"songs": songs_distinct(catalogue), "artists": artists_distinct(catalogue),
              "users": users_latest_play(events), "time": time_lake(events),
              "songplays": fact_lake(events, catalogue)}
    names = clustered_tables(spark, tables, "music_star_clustered",
                             scratch_path(spark, "clustered"))
    return spark.table(names["songplays"])


def lake_partitioned_write(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write songs by (year, artist_id), time and plays by (year, month); returns the plays."""
    events, catalogue = load_events(spark, input_dir), load_catalogue(spark, input_dir)
    out = scratch_path(spark, "partitioned")
    run_writes([
        lambda: write_table(songs_distinct(catalogue), f"{out}/songs", "errorifexists", ["year", "artist_id"],
                            spread="hash"),
        lambda: write_table(time_lake(events), f"{out}/time", "errorifexists", ["year", "month"]),
        lambda: write_table(fact_lake(events, catalogue), f"{out}/songplays", "errorifexists",
                            ["year", "month"], id_col="songplay_id")])
    return spark.read.parquet(f"{out}/songplays")


# ---------------------------------------------------------------- equivalent SQL

KEYED_INSERT_IGNORE_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_records
QUALIFY row_number() OVER (PARTITION BY song_id
    ORDER BY source_file, title, artist_id, year, duration) = 1"""

KEYED_UPSERT_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_records
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file DESC,
    artist_name DESC, artist_location DESC, artist_latitude DESC, artist_longitude DESC) = 1"""

TABLE_INSERT_COLUMNS_SQL = f"""WITH {PARSED_CTE}
SELECT sessionId, userId, itemInSession, artist, song, CAST(NULL AS VARCHAR) AS firstName,
       CAST(NULL AS VARCHAR) AS lastName FROM clean"""

LOAD_MODE_APPLY_SQL = """
SELECT ts, userId, sessionId, itemInSession FROM listen_events WHERE page = 'NextSong'
UNION ALL
SELECT ts, userId, sessionId, itemInSession FROM listen_events WHERE page = 'NextSong'"""
