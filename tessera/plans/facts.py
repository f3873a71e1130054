"""Play matching, fact ids and key-based increments.

These are the building steps that the star loads share, exposed one by one
so they can be inspected and tested on their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.calendar import epoch_ms_to_second, epoch_ms_to_timestamp
from tessera.functions.keys import hash_play_id
from tessera.operators.keys import new_keys_only
from tessera.operators.matching import (distinct_plays, match_by_name, match_exact_first,
                                        match_keep_unmatched, song_plays)
from tessera.operators.sequence import dense_sequence
from tessera.plans.sqltext import EVENT_COLUMNS
from tessera.plans.star import EVENT_ORDER, load_catalogue, load_events

# Files delivered before this path form the stored fact in the increment example.
FACT_CUTOFF_FILE = "log_data/2025/10/2025-10-16"
# Catalogue files before this path form the stored songs table in the increment examples.
CATALOGUE_CUTOFF_FILE = "song_data/M"

PLAY_IDENTITY = ["sessionId", "itemInSession", "ts", "userId"]


def play_match_by_name(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays joined to catalogue rows on artist name and title; may fan out."""
    plays = song_plays(load_events(spark, input_dir))
    pairs = match_by_name(plays, load_catalogue(spark, input_dir))
    return pairs.select(*PLAY_IDENTITY, "song_id", "artist_id", "duration", "length")


def play_match_exact_first(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each play with at most one song matching title, artist name and exact duration."""
    plays = song_plays(load_events(spark, input_dir))
    return match_exact_first(plays, load_catalogue(spark, input_dir)).select(
        *PLAY_IDENTITY, "song_id", "artist_id")


def play_match_keep_unmatched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays left-joined on title, artist name and whole-second duration."""
    plays = song_plays(load_events(spark, input_dir))
    return match_keep_unmatched(plays, load_catalogue(spark, input_dir)).select(
        *PLAY_IDENTITY, "song_id", "artist_id")


def with_hash_ids(plays: DataFrame) -> DataFrame:
    """Add whole-second ``start_time`` and the MD5 ``songplay_id`` of session and time."""
    start = epoch_ms_to_second("ts")
    return (plays.withColumn("start_time", start)
            .withColumn("songplay_id", hash_play_id("sessionId", "start_time")))


def songplay_hash_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each play with its whole-second start time and MD5 fact id."""
    plays = with_hash_ids(song_plays(load_events(spark, input_dir)))
    return plays.select("sessionId", "itemInSession", "ts", "start_time", "songplay_id")


def numbered_plays(events: DataFrame) -> DataFrame:
    """Distinct plays numbered 1, 2, ... by (ts, sessionId, itemInSession), gap-free.

    The remaining columns complete the order, so repeated runs give the same ids.
    """
    plays = distinct_plays(events)
    order = [*EVENT_ORDER, *[c for c in plays.columns if c not in EVENT_ORDER]]
    return dense_sequence(plays, order, "songplay_id")


def songplay_surrogate_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct plays numbered 1, 2, ... in time order, gap-free and reproducible."""
    numbered = numbered_plays(load_events(spark, input_dir))
    return numbered.select("songplay_id", "ts", "sessionId", "itemInSession", "userId")


def new_facts(batch_plays: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """Batch plays whose (start_time, user) pair is not stored; batch duplicates kept."""
    stored = stored_plays.select("ts", "userId").distinct()
    return batch_plays.join(stored, ["ts", "userId"], "left_anti")


def new_facts_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plays of the later files whose (start time, user) pair the earlier files do not hold."""
    plays = song_plays(load_events(spark, input_dir))
    stored = plays.where(F.col("source_file") < FACT_CUTOFF_FILE)
    batch = plays.where(~(F.col("source_file") < FACT_CUTOFF_FILE))
    return new_facts(batch, stored).select(
        epoch_ms_to_timestamp("ts").alias("start_time"), F.col("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
        "source_file")


def new_dimension_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Catalogue batch rows whose song_id is not in the stored songs (SQL NOT IN rules)."""
    cols = ["song_id", "title", "artist_id", "year", "duration", "source_file"]
    catalogue = load_catalogue(spark, input_dir).select(*cols)
    stored = catalogue.where(F.col("source_file") < CATALOGUE_CUTOFF_FILE)
    batch = catalogue.where(~(F.col("source_file") < CATALOGUE_CUTOFF_FILE))
    return new_keys_only(batch, stored, "song_id")


def song_artist_lookup(catalogue: DataFrame) -> DataFrame:
    """Distinct songs joined to distinct (artist_id, artist_name) rows by artist id."""
    songs = catalogue.select("song_id", "title", "artist_id", "duration").distinct()
    artists = catalogue.select("artist_id", "artist_name").distinct()
    return songs.join(artists, "artist_id").select("song_id", "title", "artist_id",
                                                    "artist_name", "duration")


def song_artist_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct songs with their artist names: the lookup base for matching plays."""
    return song_artist_lookup(load_catalogue(spark, input_dir))


# ---------------------------------------------------------------- equivalent SQL

_PLAYS = "(SELECT * FROM listen_events WHERE page = 'NextSong')"

PLAY_MATCH_BY_NAME_SQL = f"""
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, c.song_id, c.artist_id, c.duration, p.length
FROM {_PLAYS} p JOIN song_records c ON p.artist = c.artist_name AND p.song = c.title"""

PLAY_MATCH_EXACT_FIRST_SQL = f"""
WITH k AS (SELECT title, artist_name, duration, song_id, artist_id FROM song_records
           QUALIFY row_number() OVER (PARTITION BY title, artist_name, duration
                                      ORDER BY song_id, artist_id) = 1)
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, k.song_id, k.artist_id
FROM {_PLAYS} p JOIN k ON p.song = k.title AND p.artist = k.artist_name AND p.length = k.duration"""

PLAY_MATCH_KEEP_UNMATCHED_SQL = f"""
SELECT p.sessionId, p.itemInSession, p.ts, p.userId, c.song_id, c.artist_id
FROM {_PLAYS} p LEFT JOIN song_records c
  ON p.song = c.title AND p.artist = c.artist_name AND round(p.length) = round(c.duration)"""

SONGPLAY_HASH_IDS_SQL = f"""
SELECT sessionId, itemInSession, ts, make_timestamp((ts // 1000) * 1000000) AS start_time,
       md5(CAST(sessionId AS VARCHAR)
           || strftime(make_timestamp((ts // 1000) * 1000000), '%Y-%m-%d %H:%M:%S')) AS songplay_id
FROM {_PLAYS}"""

_TIE_BREAK = ", ".join(f"{c.strip()} NULLS FIRST" for c in EVENT_COLUMNS.split(",")
                       if c.strip() not in EVENT_ORDER)
SONGPLAY_SURROGATE_IDS_SQL = f"""
WITH plays AS (SELECT DISTINCT {EVENT_COLUMNS} FROM listen_events WHERE page = 'NextSong')
SELECT row_number() OVER (ORDER BY ts, sessionId, itemInSession, {_TIE_BREAK}) AS songplay_id,
       ts, sessionId, itemInSession, userId
FROM plays"""

NEW_FACTS_ONLY_SQL = f"""
WITH stored AS (SELECT * FROM {_PLAYS} WHERE source_file < '{FACT_CUTOFF_FILE}'),
batch AS (SELECT * FROM {_PLAYS} WHERE NOT (source_file < '{FACT_CUTOFF_FILE}'))
SELECT make_timestamp(ts * 1000) AS start_time, userId AS user_id, sessionId AS session_id,
       itemInSession AS item_in_session, source_file
FROM batch b WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.ts = b.ts AND s.userId = b.userId)"""

NEW_DIMENSION_KEYS_SQL = f"""
WITH stored AS (SELECT * FROM song_records WHERE source_file < '{CATALOGUE_CUTOFF_FILE}'),
batch AS (SELECT * FROM song_records WHERE NOT (source_file < '{CATALOGUE_CUTOFF_FILE}'))
SELECT song_id, title, artist_id, year, duration, source_file FROM batch
WHERE song_id NOT IN (SELECT song_id FROM stored)"""

SONG_ARTIST_JOIN_SQL = """
SELECT s.song_id, s.title, s.artist_id, a.artist_name, s.duration
FROM (SELECT DISTINCT song_id, title, artist_id, duration FROM song_records) s
JOIN (SELECT DISTINCT artist_id, artist_name FROM song_records) a ON s.artist_id = a.artist_id"""
