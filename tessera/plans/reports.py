"""Usage reports over the activity log and the catalogue.

Counting reports never join individual plays to the catalogue: distinct plays
are first counted per (artist, title) text -- a partially aggregated group-by
-- and only those counts meet the catalogue's match keys.  Top-k results use
``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed
by a merge of k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.functions.calendar import (CALENDAR_PARTS, calendar_part, epoch_ms_to_timestamp,
                                       utc_day, weekday_sunday0)
from tessera.operators.keys import first_per_key, last_per_key
from tessera.operators.matching import distinct_plays, play_counts_by_text, play_key, song_plays
from tessera.plans.geo import ARTIST_HOME_WARDS_SQL, artist_home_wards
from tessera.plans.sqltext import PLAYS_CTE
from tessera.plans.star import EVENT_ORDER, load_catalogue, load_events

TOP_K = 10


def _ranked(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Top ``k`` rows by plays descending, key ascending, numbered from 1."""
    top = counts.orderBy(F.col("plays").desc(), F.col(key).asc()).limit(k)
    # The window sees at most k rows.
    rank = F.row_number().over(Window.orderBy(F.col("plays").desc(), F.col(key).asc()))
    return top.withColumn("rank", rank.cast("int"))


def plays_per_catalogue_id(events: DataFrame, catalogue: DataFrame, id_col: str) -> DataFrame:
    """Distinct plays matched (artist name and title) to each song_id or artist_id.

    A play names one (artist, title); for a given id each distinct match key is
    a different text, so a play is counted at most once per id.
    """
    counts = play_counts_by_text(distinct_plays(events))
    keys = catalogue.select("artist_name", "title", id_col).distinct()
    joined = counts.join(keys, (counts.artist == keys.artist_name) & (counts.song == keys.title))
    return joined.groupBy(id_col).agg(F.sum("plays").cast("long").alias("plays"))


def names_from_first_file(catalogue: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Per key, the named columns of its row in the smallest source file."""
    return first_per_key(catalogue.select(key, "source_file", *cols), [key],
                         ["source_file"]).select(key, *cols)


def _with_names(ranked: DataFrame, catalogue: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach names from each ranked id's first-file catalogue row.

    The k ranked rows (a proven bound) are broadcast into the catalogue scan,
    and the matching rows are reduced per id, so the ranking is computed once
    and the catalogue is never reduced as a whole.
    """
    rows = catalogue.select(key, "source_file", *cols).join(F.broadcast(ranked), key)
    return first_per_key(rows, [key], ["source_file"])


def top_songs_report(events: DataFrame, catalogue: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` song ids by distinct matched plays, ties by id, with first-file names."""
    counts = plays_per_catalogue_id(events, catalogue, "song_id")
    ranked = _ranked(counts, "song_id", k)
    return (_with_names(ranked, catalogue, "song_id", ["title", "artist_name"])
            .select("rank", "song_id", "title", "artist_name", "plays").orderBy("rank"))


def top_artists_report(events: DataFrame, catalogue: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` artist ids by distinct matched plays, ties by id, with first-file names."""
    counts = plays_per_catalogue_id(events, catalogue, "artist_id")
    ranked = _ranked(counts, "artist_id", k)
    return (_with_names(ranked, catalogue, "artist_id", ["artist_name"])
            .select("rank", "artist_id", "artist_name", "plays").orderBy("rank"))


def weekly_top_songs(events: DataFrame, catalogue: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most played catalogue songs of each ISO week (Monday start), ties by song id.

    Distinct plays are counted per (week, artist, title) before meeting the
    catalogue, so the ranking window of a week holds at most one row per song
    id -- bounded by the catalogue, not by the number of plays.
    """
    plays = distinct_plays(events).withColumn(
        "week", F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts"))))
    counts = plays.groupBy("week", "artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    keys = catalogue.select("artist_name", "title", "song_id").distinct()
    per_song = (counts.join(keys, (counts.artist == keys.artist_name) & (counts.song == keys.title))
                .groupBy("week", "song_id").agg(F.sum("plays").cast("long").alias("plays")))
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.col("plays").desc(), "song_id"))
    return (per_song.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("week", "rank", "song_id", "plays"))


def province_top_artists(counts: DataFrame, homes: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` artists of each home province by plays, ties by artist id.

    ``counts`` holds (artist_id, plays) and ``homes`` (artist_id, province_name);
    an artist on a shared ward edge may have two provinces and ranks in each.
    Both sides are bounded by the catalogue, and the ranking window of a
    province holds at most one row per artist.
    """
    provinces = (homes.where(F.col("province_name").isNotNull())
                 .select("artist_id", "province_name").distinct())
    rank = F.row_number().over(Window.partitionBy("province_name")
                               .orderBy(F.col("plays").desc(), "artist_id"))
    return (provinces.join(counts, "artist_id").withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= k).select("province_name", "rank", "artist_id", "plays"))


def top_users_report(events: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` listeners by distinct plays, ties by user id."""
    plays = distinct_plays(events).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    counts = plays.groupBy(F.col("userId").alias("user_id")).agg(F.count(F.lit(1)).alias("plays"))
    return _ranked(counts, "user_id", k).select("rank", "user_id", "plays").orderBy("rank")


def plays_by(events: DataFrame, *parts: str) -> DataFrame:
    """Distinct plays counted by any calendar parts of their UTC time (and other columns).

    ``parts`` may name ``hour``, ``day``, ``week``, ``month``, ``year``,
    ``weekday`` (Sunday = 0) or any log column such as ``level``.
    """
    plays = distinct_plays(events)
    start = epoch_ms_to_timestamp("ts")
    cols = [calendar_part(start, p) if p in CALENDAR_PARTS else F.col(p) for p in parts]
    return plays.groupBy(*cols).agg(F.count(F.lit(1)).alias("plays"))


def plays_by_hour_report(events: DataFrame) -> DataFrame:
    """Distinct plays per UTC hour and level."""
    plays = distinct_plays(events)
    return (plays.groupBy(F.hour(epoch_ms_to_timestamp("ts")).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("plays")))


def plays_by_day_report(events: DataFrame) -> DataFrame:
    """Distinct plays, paid plays and distinct listeners per UTC day."""
    plays = distinct_plays(events)
    listener = F.when(F.col("userId") != "", F.col("userId"))
    return (plays.groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_if(F.col("level") == "paid").alias("paid_plays"),
                 F.count_distinct(listener).alias("listeners")))


def daily_listeners_estimate(events: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct listeners per day with one mergeable HLL sketch per day.

    Each task keeps one fixed-size sketch per day (2**lg_k registers), so the
    cost does not grow with a listener's activity and nothing but sketches is
    shuffled.  The DataSketches HLL used here counts small sets exactly (coupon
    mode) and switches to HLL estimation for large ones; at ``lg_k = 14`` its
    relative standard error is about 0.8%.
    """
    active = events.where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    return (active.groupBy(utc_day("ts").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userId", lg_k))
                 .cast("double").alias("listeners")))


def level_changes_report(events: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Plays whose level differs from the same listener's previous play.

    A listener can own a large share of all plays, so the ordered scan is not
    one window per listener: plays are windowed per (listener, time bucket),
    and the first play of each bucket is compared with the last play of the
    listener's previous non-empty bucket, found from a per-bucket summary.
    """
    # Only the ordering fields and the level matter: plays equal on these five
    # can never add a change row, so a narrow distinct replaces the full one.
    plays = (song_plays(events)
             .where(F.col("userId").isNotNull() & (F.col("userId") != ""))
             .select("userId", *EVENT_ORDER, "level").distinct()
             .withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms))))
    order = [*EVENT_ORDER, "level"]
    in_bucket = Window.partitionBy("userId", "bucket").orderBy(*order)
    lagged = (plays.withColumn("rn", F.row_number().over(in_bucket))
              .withColumn("prev", F.lag(F.struct("level")).over(in_bucket)))
    summary = (plays.groupBy("userId", "bucket")
               .agg(F.max(F.struct(*order)).alias("last")))
    by_bucket = Window.partitionBy("userId").orderBy("bucket")
    summary = summary.select("userId", "bucket",
                             F.lag(F.struct(F.col("last.level").alias("level")))
                             .over(by_bucket).alias("prev_bucket"))
    joined = lagged.join(summary, ["userId", "bucket"])
    prev = F.when(F.col("rn") == 1, F.col("prev_bucket")).otherwise(F.col("prev"))
    changed = joined.withColumn("p", prev).where(
        F.col("p").isNotNull() & ~F.col("p.level").eqNullSafe(F.col("level")))
    return changed.select(F.col("userId").alias("user_id"),
                          epoch_ms_to_timestamp("ts").alias("changed_at"),
                          F.col("p.level").alias("from_level"), F.col("level").alias("to_level"))


def star_join(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each distinct (play, matched song_id) with user, song, artist and calendar attributes.

    Songs and users are first reduced to one row per key, so dimension rows
    never multiply report rows.
    """
    plays = distinct_plays(events)
    keys = catalogue.select("artist_name", "title", "song_id").distinct()
    matched = (plays.join(keys, (plays.artist == keys.artist_name) & (plays.song == keys.title))
               .drop("artist_name", "title"))
    songs = names_from_first_file(catalogue, "song_id", ["title", "artist_id", "artist_name"])
    # A maximum is unchanged by replays, so users come from the raw plays with
    # partial aggregation rather than from a second full de-duplication.
    users = last_per_key(song_plays(events).select("userId", *EVENT_ORDER, "firstName", "lastName"),
                         ["userId"], EVENT_ORDER).select(
        "userId", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
    start = epoch_ms_to_timestamp("ts")
    return (matched.join(songs, "song_id").join(users, "userId", "left")
            .select(start.alias("start_time"), F.col("userId").alias("user_id"),
                    "first_name", "last_name",
                    "level", F.col("sessionId").alias("session_id"), "song_id", "title",
                    "artist_id", "artist_name", F.hour(start).alias("hour"),
                    weekday_sunday0(start).alias("weekday")))


def session_summaries(events: DataFrame) -> DataFrame:
    """Per (listener, session): distinct plays, distinct songs, seconds listened, first and last play.

    A partially aggregated group-by, so a very long session is reduced inside
    each input task.  Sessions may cross midnight; they are keyed by id, not day.
    Lengths are summed as 5-decimal numbers, so the total does not depend on
    the order in which tasks add them up.
    """
    plays = distinct_plays(events)
    song = F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(),
                  F.struct("artist", "song"))
    return (plays.groupBy(F.col("userId").alias("user_id"), F.col("sessionId").alias("session_id"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count_distinct(song).alias("distinct_songs"),
                 F.sum(F.col("length").cast("decimal(18,5)")).cast("double")
                 .alias("listened_seconds"),
                 epoch_ms_to_timestamp(F.min("ts")).alias("started_at"),
                 epoch_ms_to_timestamp(F.max("ts")).alias("ended_at")))


def _loose(col):
    return F.lower(F.trim(F.col(col)))


def unmatched_titles(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Played (artist, title) texts with no exact catalogue match, with a near-match flag.

    ``near_match`` is true when the catalogue has the text up to letter case
    and leading or trailing spaces -- plays the exact matching rules drop.
    """
    heard = song_plays(events).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    plays = heard.select("artist", "song", "userId", F.unhex(play_key(heard)).alias("play_key")).distinct()
    counts = plays.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct(F.when(F.col("userId") != "", F.col("userId"))).alias("listeners"))
    exact = catalogue.select(F.col("artist_name").alias("artist"),
                             F.col("title").alias("song")).distinct()
    missing = counts.join(exact, ["artist", "song"], "left_anti")
    loose = catalogue.select(_loose("artist_name").alias("__a"), _loose("title").alias("__t")).distinct()
    flagged = missing.join(loose, (_loose("artist") == loose["__a"]) & (_loose("song") == loose["__t"]),
                           "left")
    return flagged.select("artist", "song", "plays", "listeners",
                          F.col("__a").isNotNull().alias("near_match"))


def gap_sessions(events: DataFrame, gap_ms: int = 30 * 60 * 1000,
                 bucket_ms: int = 3_600_000) -> DataFrame:
    """Listening sessions cut wherever a listener is idle for more than ``gap_ms``.

    One row per listener and gap session (numbered from 1 in time order) with
    its first and last play, plays, and how many logged session ids it spans.
    As in :func:`level_changes_report`, the ordered scan is windowed per
    (listener, time bucket): each bucket's first play looks back to the last
    play of the listener's previous non-empty bucket, and session numbers are
    running counts within the bucket plus the counts of earlier buckets, taken
    from a per-bucket summary -- no window ever holds a listener's whole history.
    """
    order = [*EVENT_ORDER]
    plays = (distinct_plays(events)
             .where(F.col("userId").isNotNull() & (F.col("userId") != ""))
             .select("userId", *order)
             .withColumn("bucket", F.floor(F.col("ts") / F.lit(bucket_ms))))
    in_bucket = Window.partitionBy("userId", "bucket").orderBy(*order)
    lagged = (plays.withColumn("rn", F.row_number().over(in_bucket))
              .withColumn("prev_ts", F.lag("ts").over(in_bucket)))
    by_bucket = Window.partitionBy("userId").orderBy("bucket")
    last_ts = (plays.groupBy("userId", "bucket").agg(F.max("ts").alias("last_ts"))
               .select("userId", "bucket", F.lag("last_ts").over(by_bucket).alias("before_ts")))
    prev = F.when(F.col("rn") == 1, F.col("before_ts")).otherwise(F.col("prev_ts"))
    flagged = (lagged.join(last_ts, ["userId", "bucket"])
               .withColumn("new", (prev.isNull() | ((F.col("ts") - prev) > gap_ms)).cast("int")))
    running = flagged.withColumn(
        "in_bucket", F.sum("new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy("userId").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (flagged.groupBy("userId", "bucket").agg(F.sum("new").alias("n"))
               .select("userId", "bucket",
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    numbered = running.join(offsets, ["userId", "bucket"]).withColumn(
        "gap_session", (F.col("before") + F.col("in_bucket")).cast("int"))
    return (numbered.groupBy(F.col("userId").alias("user_id"), "gap_session")
            .agg(epoch_ms_to_timestamp(F.min("ts")).alias("started_at"),
                 epoch_ms_to_timestamp(F.max("ts")).alias("ended_at"),
                 F.count(F.lit(1)).alias("plays"),
                 F.count_distinct("sessionId").alias("logged_sessions")))


def churned_listeners(events: DataFrame, idle_days: int = 14) -> DataFrame:
    """Listeners idle for more than ``idle_days`` at the end of the log, by their last level.

    The end of the log is the latest play time.  Each listener's last play
    (largest ts, sessionId, itemInSession) gives their level; ``churned``
    counts those whose last play is more than ``idle_days`` before the end.
    """
    plays = song_plays(events).where(F.col("userId").isNotNull() & (F.col("userId") != ""))
    last = plays.groupBy("userId").agg(F.max(F.struct(*EVENT_ORDER, "level")).alias("r"))
    end_ts = plays.agg(F.max("ts")).first()[0]
    idle = F.lit(end_ts) - F.col("r.ts") > F.lit(idle_days * 86_400_000)
    return (last.groupBy(F.col("r.level").alias("level"))
            .agg(F.count(F.lit(1)).alias("listeners"),
                 F.count_if(idle).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("listeners")))


def weekly_retention(events: DataFrame) -> DataFrame:
    """Listeners active in each week after the week they registered, per registration week.

    A listener's cohort is the (Monday-based) week of their earliest registration
    time; activity weeks come from their plays.  Both sides are reduced to one
    row per listener, or per listener and week, before they meet, so a very
    active listener contributes at most one row per week.
    """
    plays = song_plays(events).where(F.col("userId").isNotNull() & (F.col("userId") != "")
                                     & F.col("registration").isNotNull())
    cohorts = plays.groupBy("userId").agg(F.min("registration").alias("registration")).select(
        "userId", F.to_date(F.date_trunc("week", F.timestamp_millis(
            F.floor("registration").cast("long")))).alias("cohort_week"))
    weeks = plays.select("userId", F.to_date(F.date_trunc("week", epoch_ms_to_timestamp("ts")))
                         .alias("week")).distinct()
    active = weeks.join(cohorts, "userId")
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                             .alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("listeners")))
    return (counts.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "listeners", "cohort_size",
                    (F.col("listeners") / F.col("cohort_size")).alias("retention")))


# ---------------------------------------------------------------- jobs (spark, input_dir)

def session_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessions re-cut by 30-minute inactivity gaps, with the logged sessions each spans."""
    return gap_sessions(load_events(spark, input_dir))


def listener_churn(spark: SparkSession, input_dir: str) -> DataFrame:
    """Listeners idle for more than 14 days at the end of the log, by last subscription level."""
    return churned_listeners(load_events(spark, input_dir))


def listener_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly retention of listeners by registration week."""
    return weekly_retention(load_events(spark, input_dir))


def top_songs_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten most played catalogue songs of each week."""
    return weekly_top_songs(load_events(spark, input_dir), load_catalogue(spark, input_dir))


def session_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per listener session: plays, distinct songs, seconds listened, first and last play."""
    return session_summaries(load_events(spark, input_dir))


def unmatched_play_titles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Played texts missing from the catalogue, with a near-match flag."""
    return unmatched_titles(load_events(spark, input_dir), load_catalogue(spark, input_dir))


def top_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten most played catalogue songs."""
    return top_songs_report(load_events(spark, input_dir), load_catalogue(spark, input_dir))


def top_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten artists with the most distinct plays of their songs."""
    return top_artists_report(load_events(spark, input_dir), load_catalogue(spark, input_dir))


def top_artists_by_province(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten most played artists of each province their home ward lies in."""
    counts = plays_per_catalogue_id(load_events(spark, input_dir), load_catalogue(spark, input_dir),
                                    "artist_id")
    return province_top_artists(counts, artist_home_wards(spark, input_dir))


def top_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """The ten most active listeners."""
    return top_users_report(load_events(spark, input_dir))


def plays_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distinct plays per UTC hour and level."""
    return plays_by_hour_report(load_events(spark, input_dir))


def plays_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily plays, paid plays and distinct listeners."""
    return plays_by_day_report(load_events(spark, input_dir))


def daily_listeners_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct listeners per UTC day (mergeable sketches)."""
    return daily_listeners_estimate(load_events(spark, input_dir))


def level_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each change of a listener's subscription level, in play order."""
    return level_changes_report(load_events(spark, input_dir))


def star_join_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Matched plays with user, song, artist and calendar attributes."""
    return star_join(load_events(spark, input_dir), load_catalogue(spark, input_dir))


# ---------------------------------------------------------------- equivalent SQL

_MATCHED = ("m AS (SELECT DISTINCT c.{id}, p.* FROM plays p JOIN song_records c "
            "ON p.artist = c.artist_name AND p.song = c.title)")

TOP_SONGS_SQL = f"""
WITH {PLAYS_CTE}, {_MATCHED.format(id='song_id')},
counts AS (SELECT song_id, count(*) AS plays FROM m GROUP BY song_id),
names AS (SELECT song_id, title, artist_name FROM song_records
          QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY source_file, title, artist_name) = 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, song_id) AS INT) AS rank, song_id, title,
       artist_name, plays
FROM counts JOIN names USING (song_id) ORDER BY rank LIMIT 10"""

TOP_ARTISTS_SQL = f"""
WITH {PLAYS_CTE}, {_MATCHED.format(id='artist_id')},
counts AS (SELECT artist_id, count(*) AS plays FROM m GROUP BY artist_id),
names AS (SELECT artist_id, artist_name FROM song_records
          QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY source_file, artist_name) = 1)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist_id) AS INT) AS rank, artist_id,
       artist_name, plays
FROM counts JOIN names USING (artist_id) ORDER BY rank LIMIT 10"""

TOP_ARTISTS_BY_PROVINCE_SQL = f"""
WITH {PLAYS_CTE}, {_MATCHED.format(id='artist_id')},
counts AS (SELECT artist_id, count(*) AS plays FROM m GROUP BY artist_id),
homes AS (SELECT DISTINCT artist_id, province_name FROM ({ARTIST_HOME_WARDS_SQL}) h
          WHERE province_name IS NOT NULL)
SELECT province_name,
       CAST(row_number() OVER (PARTITION BY province_name ORDER BY plays DESC, artist_id) AS INT)
           AS rank, artist_id, plays
FROM homes JOIN counts USING (artist_id)
QUALIFY rank <= 10"""

TOP_USERS_SQL = f"""
WITH {PLAYS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, userId) AS INT) AS rank,
       userId AS user_id, count(*) AS plays
FROM plays WHERE userId IS NOT NULL AND userId <> '' GROUP BY userId ORDER BY rank LIMIT 10"""

PLAYS_BY_HOUR_SQL = f"""
WITH {PLAYS_CTE}
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour, level, count(*) AS plays
FROM plays GROUP BY 1, 2"""

PLAYS_BY_DAY_SQL = f"""
WITH {PLAYS_CTE}
SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS plays,
       CAST(count_if(level = 'paid') AS BIGINT) AS paid_plays,
       count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
FROM plays GROUP BY 1"""

LEVEL_CHANGES_SQL = f"""
WITH {PLAYS_CTE},
o AS (SELECT userId, ts, level, lag(level) OVER w AS prev, row_number() OVER w AS rn
      FROM plays WHERE userId IS NOT NULL AND userId <> ''
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level NULLS FIRST))
SELECT userId AS user_id, make_timestamp(ts * 1000) AS changed_at, prev AS from_level,
       level AS to_level
FROM o WHERE rn > 1 AND prev IS DISTINCT FROM level"""

STAR_JOIN_REPORT_SQL = f"""
WITH {PLAYS_CTE}, {_MATCHED.format(id='song_id')},
songs AS (SELECT song_id, title, artist_id, artist_name FROM song_records
          QUALIFY row_number() OVER (PARTITION BY song_id
              ORDER BY source_file, title, artist_id, artist_name) = 1),
users AS (SELECT userId, firstName, lastName FROM plays
          QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC,
              itemInSession DESC, firstName DESC, lastName DESC) = 1)
SELECT make_timestamp(m.ts * 1000) AS start_time, m.userId AS user_id,
       u.firstName AS first_name, u.lastName AS last_name, m.level, m.sessionId AS session_id,
       m.song_id, s.title, s.artist_id, s.artist_name,
       CAST(hour(make_timestamp(m.ts * 1000)) AS INT) AS hour,
       CAST(dayofweek(make_timestamp(m.ts * 1000)) AS INT) AS weekday
FROM m JOIN songs s USING (song_id) LEFT JOIN users u ON u.userId = m.userId"""

SESSION_SUMMARY_SQL = f"""
WITH {PLAYS_CTE}
SELECT userId AS user_id, sessionId AS session_id, count(*) AS plays,
       count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL
                           THEN struct_pack(a := artist, s := song) END) AS distinct_songs,
       CAST(sum(CAST(length AS DECIMAL(18,5))) AS DOUBLE) AS listened_seconds,
       make_timestamp(min(ts) * 1000) AS started_at, make_timestamp(max(ts) * 1000) AS ended_at
FROM plays GROUP BY userId, sessionId"""

UNMATCHED_PLAY_TITLES_SQL = f"""
WITH {PLAYS_CTE},
counts AS (SELECT artist, song, count(*) AS plays,
                  count(DISTINCT CASE WHEN userId <> '' THEN userId END) AS listeners
           FROM plays WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY artist, song),
missing AS (SELECT * FROM counts c WHERE NOT EXISTS (
              SELECT 1 FROM song_records s WHERE s.artist_name = c.artist AND s.title = c.song)),
loose AS (SELECT DISTINCT lower(trim(artist_name)) AS a, lower(trim(title)) AS t FROM song_records)
SELECT m.artist, m.song, m.plays, m.listeners, l.a IS NOT NULL AS near_match
FROM missing m LEFT JOIN loose l ON lower(trim(m.artist)) = l.a AND lower(trim(m.song)) = l.t"""

LISTENER_RETENTION_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
               AND userId <> '' AND registration IS NOT NULL),
cohorts AS (SELECT userId, CAST(date_trunc('week', make_timestamp(
                CAST(floor(min(registration)) AS BIGINT) * 1000)) AS DATE) AS cohort_week
            FROM plays GROUP BY userId),
weeks AS (SELECT DISTINCT userId, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
          FROM plays),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
counts AS (SELECT cohort_week, CAST(datediff('day', cohort_week, week) / 7 AS INT) AS week_offset,
                  count(*) AS listeners
           FROM weeks JOIN cohorts USING (userId) GROUP BY 1, 2)
SELECT cohort_week, week_offset, listeners, cohort_size, listeners / cohort_size AS retention
FROM counts JOIN sizes USING (cohort_week)"""

SESSION_GAPS_SQL = f"""
WITH {PLAYS_CTE},
o AS (SELECT userId, ts, sessionId, itemInSession,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS new
      FROM plays WHERE userId IS NOT NULL AND userId <> ''
      WINDOW w AS (PARTITION BY userId ORDER BY ts, sessionId, itemInSession)),
n AS (SELECT *, CAST(sum(new) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INT) AS gap_session FROM o)
SELECT userId AS user_id, gap_session, make_timestamp(min(ts) * 1000) AS started_at,
       make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS plays,
       count(DISTINCT sessionId) AS logged_sessions
FROM n GROUP BY userId, gap_session"""

LISTENER_CHURN_SQL = """
WITH plays AS (SELECT * FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL
               AND userId <> ''),
last AS (SELECT userId, ts, level FROM plays
         QUALIFY row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC,
                                    itemInSession DESC, level DESC) = 1),
e AS (SELECT max(ts) AS end_ts FROM plays)
SELECT level, count(*) AS listeners, CAST(count_if(end_ts - ts > 14 * 86400000) AS BIGINT) AS churned,
       count_if(end_ts - ts > 14 * 86400000) / count(*) AS churn_rate
FROM last, e GROUP BY level"""

TOP_SONGS_BY_WEEK_SQL = f"""
WITH {PLAYS_CTE}, {_MATCHED.format(id='song_id')},
counts AS (SELECT CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week, song_id,
                  count(*) AS plays FROM m GROUP BY 1, 2)
SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INT) AS rank,
       song_id, plays
FROM counts QUALIFY rank <= 10"""
