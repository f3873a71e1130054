"""Star schema over the song catalogue and the activity log.

Four load profiles share the same operators but differ in how they match
plays to songs and how they resolve repeated keys:

* ``lake``        -- full rebuild as partitioned Parquet; distinct rows.
* ``upsert``      -- merge into existing tables; first row wins for songs,
  time and plays, last row wins for users and artists.
* ``incremental`` -- append only keys that are not stored yet.
* ``reload``      -- per run date: stage one log file, append facts, replace
  dimensions, check keys.

The builders here take DataFrames; the ``(spark, input_dir)`` functions read
the input tables and call them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.functions.calendar import calendar_names, calendar_parts, epoch_ms_to_timestamp
from tessera.operators.keys import first_per_key, last_per_key, rows_at_group_max
from tessera.operators.matching import distinct_plays, match_by_name, song_plays
from tessera.operators.loads import read_small_folders, write_table
from tessera.plans.sqltext import EVENT_COLUMNS
from tessera.session import scratch_path
from tessera.sources.tables import read_table, table_version

EVENT_ORDER = ["ts", "sessionId", "itemInSession"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
#: The lake keeps its songs in one folder per year and artist.
SONG_FOLDERS = ["year", "artist_id"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]


def load_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """The activity log of ``input_dir``."""
    return read_table(spark, input_dir, "listen_events")


def load_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """The song catalogue of ``input_dir``."""
    return read_table(spark, input_dir, "song_records")


# ---------------------------------------------------------------- songs

def songs_distinct(catalogue: DataFrame) -> DataFrame:
    """Distinct catalogue rows over the five song columns (one song_id may repeat)."""
    return catalogue.select(*SONG_COLUMNS).distinct()


def songs_first_wins(catalogue: DataFrame) -> DataFrame:
    """One row per song_id, from its row in the smallest source file."""
    return first_per_key(catalogue.select(*SONG_COLUMNS, "source_file"), ["song_id"],
                         ["source_file"]).select(*SONG_COLUMNS)


# ---------------------------------------------------------------- artists

def artist_rows(catalogue: DataFrame, keep=()) -> DataFrame:
    return catalogue.select(F.col("artist_id"), F.col("artist_name").alias("name"),
                            F.col("artist_location").alias("location"),
                            F.col("artist_latitude").alias("latitude"),
                            F.col("artist_longitude").alias("longitude"), *keep)


def artists_distinct(catalogue: DataFrame) -> DataFrame:
    """Distinct artist rows; an artist_id with an edited location has several rows."""
    return artist_rows(catalogue).distinct()


def artists_last_wins(catalogue: DataFrame) -> DataFrame:
    """One row per artist_id from its row in the largest source file, nulls included."""
    return last_per_key(artist_rows(catalogue, ["source_file"]), ["artist_id"],
                        ["source_file"]).select(*ARTIST_COLUMNS)


def artists_max_coordinates(catalogue: DataFrame) -> DataFrame:
    """One row per (artist_id, name, location) with the largest latitude and longitude, each on its own."""
    return (catalogue.groupBy(F.col("artist_id"), F.col("artist_name").alias("name"),
                              F.col("artist_location").alias("location"))
            .agg(F.max("artist_latitude").alias("latitude"),
                 F.max("artist_longitude").alias("longitude")))


# ---------------------------------------------------------------- users

def user_rows(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                     F.col("lastName").alias("last_name"), "gender", "level", *keep)


def latest_plays(events: DataFrame) -> DataFrame:
    """Each listener's latest play by (ts, sessionId, itemInSession), with these three columns."""
    plays = song_plays(events)
    return last_per_key(plays.select("userId", *EVENT_ORDER, "firstName", "lastName",
                                     "gender", "level"), ["userId"], EVENT_ORDER)


def users_latest_play(events: DataFrame) -> DataFrame:
    """One row per listener from their latest play by (ts, sessionId, itemInSession)."""
    return user_rows(latest_plays(events))


def users_last_processed(events: DataFrame) -> DataFrame:
    """One row per listener from the last play in file processing order (a late file can win)."""
    plays = song_plays(events)
    order = ["source_file", *EVENT_ORDER]
    latest = last_per_key(plays.select("userId", *order, "firstName", "lastName", "gender",
                                       "level"), ["userId"], order)
    return user_rows(latest)


def users_distinct_levels(events: DataFrame) -> DataFrame:
    """Distinct listener rows among plays; a listener who changed level has one row per level."""
    return user_rows(song_plays(events)).distinct()


# ---------------------------------------------------------------- time

def _play_times(events: DataFrame) -> DataFrame:
    return song_plays(events).select(epoch_ms_to_timestamp("ts").alias("start_time")).distinct()


def time_numeric(events: DataFrame) -> DataFrame:
    """Distinct play times with numeric calendar parts; weekday 0 is Sunday."""
    return _play_times(events).select("start_time", *calendar_parts("start_time"))


def time_named(events: DataFrame) -> DataFrame:
    """Distinct play times with English month and weekday names and the year as text."""
    return _play_times(events).select("start_time", *calendar_names("start_time"))


def time_lake(events: DataFrame) -> DataFrame:
    """Distinct play times as the lake writes them: weekday as the text '0' (Sunday) to '6'."""
    t = time_numeric(events)
    return t.withColumn("weekday", F.col("weekday").cast("string"))


def time_from_facts(facts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One calendar row per fact row (repeated start times repeat)."""
    return facts.select("start_time", *calendar_parts("start_time"), *keep)


# ---------------------------------------------------------------- facts

def lake_fact_rows(plays: DataFrame, catalogue: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct ``plays`` paired with every distinct catalogue row of the same artist name and title."""
    pairs = match_by_name(plays, catalogue.drop("source_file").distinct())
    start = epoch_ms_to_timestamp("ts")
    return pairs.select(
        start.alias("start_time"), F.col("userId").alias("user_id"), "level", "song_id", "artist_id",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        F.year(start).alias("year"), F.month(start).alias("month"), *keep)


def fact_lake(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct (play, catalogue row) pairs matched on artist name and title, without their ids."""
    return lake_fact_rows(distinct_plays(events), catalogue)


def build_lake(events: DataFrame, catalogue: DataFrame, output: str, replace: bool = False,
               song_partitions=tuple(SONG_FOLDERS), concurrent: bool = True) -> dict[str, str]:
    """Write the five star tables as Parquet under ``output``; returns table -> path.

    Refuses to write over existing output unless ``replace`` is true.  The five
    writes are independent, so they are submitted as concurrent Spark jobs: a
    write bound by file creation (songs, one folder per year and artist) then
    overlaps with the compute-bound ones instead of running after them.
    """
    mode = "overwrite" if replace else "errorifexists"
    paths = {name: f"{output.rstrip('/')}/{name}" for name in
             ("songs", "artists", "users", "time", "songplays")}
    writes = [
        lambda: write_table(songs_distinct(catalogue), paths["songs"], mode, list(song_partitions),
                            spread="hash"),
        lambda: write_table(artists_distinct(catalogue), paths["artists"], mode),
        lambda: write_table(users_latest_play(events), paths["users"], mode),
        lambda: write_table(time_lake(events), paths["time"], mode, ["year", "month"]),
        lambda: write_table(fact_lake(events, catalogue), paths["songplays"], mode,
                            ["year", "month"], id_col="songplay_id"),
    ]
    run_writes(writes, concurrent)
    return paths


def run_writes(writes: Sequence[Callable[[], None]], concurrent: bool = True) -> None:
    """Run independent writes, as concurrent Spark jobs unless told otherwise; the first error is raised."""
    with ThreadPoolExecutor(max_workers=len(writes) if concurrent else 1) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


_lakes: dict[tuple, dict[str, str]] = {}


def built_lake_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """The lake tables of ``input_dir``, reused by later checks until an input file changes."""
    token = (id(spark), input_dir, table_version(spark, input_dir, "listen_events", "song_records"))
    catalogue = load_catalogue(spark, input_dir)
    if token not in _lakes:
        _lakes[token] = build_lake(load_events(spark, input_dir), catalogue, scratch_path(spark, "star-lake"))
    paths = _lakes[token]
    songs = read_small_folders(spark, paths["songs"], songs_distinct(catalogue).schema, SONG_FOLDERS)
    return {"songs": songs, **{name: spark.read.parquet(path) for name, path in paths.items() if name != "songs"}}


# ---------------------------------------------------------------- jobs (spark, input_dir)

def star_lake_build(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full rebuild of the star schema as Parquet; returns the song-play fact read back."""
    paths = build_lake(load_events(spark, input_dir), load_catalogue(spark, input_dir),
                       scratch_path(spark, "star-lake"))
    return spark.read.parquet(paths["songplays"])


def song_plays_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Only the song-play events of the log, all columns unchanged."""
    return song_plays(load_events(spark, input_dir))


def songs_dim_lake(spark: SparkSession, input_dir: str) -> DataFrame:
    """Songs as distinct catalogue rows over the five song columns."""
    return songs_distinct(load_catalogue(spark, input_dir))


def songs_dim_first_wins(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per song id from its first-file row."""
    return songs_first_wins(load_catalogue(spark, input_dir))


def artists_dim_lake(spark: SparkSession, input_dir: str) -> DataFrame:
    """Artists as distinct catalogue rows over the artist columns."""
    return artists_distinct(load_catalogue(spark, input_dir))


def artists_dim_last_wins(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per artist id from its last-file row, nulls included."""
    return artists_last_wins(load_catalogue(spark, input_dir))


def artists_dim_max_coordinates(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per (artist_id, name, location) with the largest coordinates."""
    return artists_max_coordinates(load_catalogue(spark, input_dir))


def users_dim_latest_play(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per listener from their latest play."""
    return users_latest_play(load_events(spark, input_dir))


def users_dim_last_processed(spark: SparkSession, input_dir: str) -> DataFrame:
    """One row per listener from their last play in file processing order."""
    return users_last_processed(load_events(spark, input_dir))


def users_dim_distinct_levels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct listener rows among plays (one per level held)."""
    return users_distinct_levels(load_events(spark, input_dir))


def time_dim_named(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar rows of play times with English names."""
    return time_named(load_events(spark, input_dir))


def time_dim_numeric(spark: SparkSession, input_dir: str) -> DataFrame:
    """Calendar rows of play times with numeric parts."""
    return time_numeric(load_events(spark, input_dir))


def time_dim_lake(spark: SparkSession, input_dir: str) -> DataFrame:
    """The lake's time table, written partitioned by year and month and read back."""
    path = scratch_path(spark, "time-lake")
    write_table(time_lake(load_events(spark, input_dir)), path, "errorifexists", ["year", "month"])
    return spark.read.parquet(path).select("start_time", "hour", "day", "week", "month", "year",
                                           "weekday")


def catalogue_disagreements(catalogue: DataFrame) -> DataFrame:
    """Song ids whose catalogue rows disagree, with the distinct values of each field.

    Exact repeats do not count; a copied file that edits the year or the
    artist's location does.  Arrays of distinct values are bounded by the
    number of copies of one song file.
    """
    fields = ["title", "artist_id", "year", "duration", "artist_location"]
    rows = catalogue.select("song_id", "source_file", *fields)
    per_song = rows.groupBy("song_id").agg(
        F.count_distinct("source_file").alias("files"),
        *[F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(f"{c}_values") for c in fields])
    differs = None
    for c in fields:
        cond = F.size(f"{c}_values") > 1
        differs = cond if differs is None else (differs | cond)
    return per_song.where(differs)


def catalogue_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit of song ids whose copies disagree, to check first/last-row-wins choices."""
    return catalogue_disagreements(load_catalogue(spark, input_dir))


def max_ts_per_user(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each user's last event time over all pages and their number of events."""
    events = load_events(spark, input_dir)
    return (events.groupBy(F.col("userId").alias("user_id"))
            .agg(F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))
            .select("user_id", "last_ts", epoch_ms_to_timestamp("last_ts").alias("last_time"),
                    "events"))


def latest_event_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every log row at its user's latest event time (all pages); ties and replays kept."""
    return rows_at_group_max(load_events(spark, input_dir), "userId", "ts")


# ---------------------------------------------------------------- equivalent SQL

SONG_PLAYS_FILTER_SQL = "SELECT * FROM listen_events WHERE page = 'NextSong'"

SONGS_DIM_LAKE_SQL = "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records"

SONGS_DIM_FIRST_WINS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM song_records
QUALIFY row_number() OVER (PARTITION BY song_id
    ORDER BY source_file, title, artist_id, year, duration) = 1"""

ARTISTS_DIM_LAKE_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_records"""

ARTISTS_DIM_LAST_WINS_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_records
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file DESC,
    artist_name DESC, artist_location DESC, artist_latitude DESC, artist_longitude DESC) = 1"""

ARTISTS_DIM_MAX_COORDINATES_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       max(artist_latitude) AS latitude, max(artist_longitude) AS longitude
FROM song_records GROUP BY artist_id, artist_name, artist_location"""

USERS_DIM_LATEST_PLAY_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC,
    itemInSession DESC, firstName DESC, lastName DESC, gender DESC, level DESC) = 1"""

USERS_DIM_LAST_PROCESSED_SQL = """
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'
QUALIFY row_number() OVER (PARTITION BY userId ORDER BY source_file DESC, ts DESC,
    sessionId DESC, itemInSession DESC, firstName DESC, lastName DESC, gender DESC,
    level DESC) = 1"""

USERS_DIM_DISTINCT_LEVELS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM listen_events WHERE page = 'NextSong'"""

_PLAY_TIMES = ("(SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM listen_events "
               "WHERE page = 'NextSong')")

TIME_DIM_NUMERIC_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS INT) AS weekday
FROM {_PLAY_TIMES}"""

TIME_DIM_NAMED_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, monthname(start_time) AS month,
       CAST(year(start_time) AS VARCHAR) AS year, dayname(start_time) AS weekday
FROM {_PLAY_TIMES}"""

TIME_DIM_LAKE_SQL = f"""
SELECT start_time, CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
       CAST(weekofyear(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
       CAST(year(start_time) AS INT) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM {_PLAY_TIMES}"""

MAX_TS_PER_USER_SQL = """
SELECT userId AS user_id, max(ts) AS last_ts, make_timestamp(max(ts) * 1000) AS last_time,
       count(*) AS events
FROM listen_events GROUP BY userId"""

LATEST_EVENT_ROWS_SQL = """
SELECT e.* FROM listen_events e
JOIN (SELECT userId, max(ts) AS m FROM listen_events GROUP BY userId) x
  ON e.userId IS NOT DISTINCT FROM x.userId AND e.ts = x.m"""

# The fact without its id, whose values are open.
STAR_LAKE_FACT_SQL = f"""
WITH plays AS (SELECT DISTINCT {EVENT_COLUMNS} FROM listen_events WHERE page = 'NextSong'),
cat AS (SELECT DISTINCT num_songs, artist_id, artist_latitude, artist_longitude, artist_location,
        artist_name, song_id, title, duration, year FROM song_records)
SELECT make_timestamp(p.ts * 1000) AS start_time, p.userId AS user_id, p.level, c.song_id,
       c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent,
       CAST(year(make_timestamp(p.ts * 1000)) AS INT) AS year,
       CAST(month(make_timestamp(p.ts * 1000)) AS INT) AS month
FROM plays p JOIN cat c ON p.artist = c.artist_name AND p.song = c.title"""

CATALOGUE_DUPLICATES_SQL = """
WITH per_song AS (
  SELECT song_id, count(DISTINCT source_file) AS files,
         list_sort(list_distinct(list(CAST(title AS VARCHAR)))) AS title_values,
         list_sort(list_distinct(list(CAST(artist_id AS VARCHAR)))) AS artist_id_values,
         list_sort(list_distinct(list(CAST(year AS VARCHAR)))) AS year_values,
         list_sort(list_distinct(list(CAST(duration AS VARCHAR)))) AS duration_values,
         list_sort(list_distinct(list(CAST(artist_location AS VARCHAR)))) AS artist_location_values
  FROM song_records GROUP BY song_id)
SELECT * FROM per_song
WHERE len(title_values) > 1 OR len(artist_id_values) > 1 OR len(year_values) > 1
   OR len(duration_values) > 1 OR len(artist_location_values) > 1"""
