"""Songs heard in the same listening sessions, and recommendations that follow from them.

Songs are numbered in the order of their texts, so the wide joins carry one number per song and ties between
songs are ties between numbers.  Sessions are distinct songs; a very long session is cut into
blocks, and each pair of its blocks is a task's work of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.operators.matching import song_plays
from tessera.operators.sequence import dense_sequence
from tessera.plans.star import load_events
from tessera.session import scratch_path

#: Songs per block of a session.
BLOCK = 500
TOP_K = 10


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_plays(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct ``(sessionId, userId, song_no)`` of the log, and its songs as ``(song_no, artist, song)``.

    Plays without an artist or a song title are left out."""
    plays = song_plays(events).where("artist is not null and song is not null")
    songs = dense_sequence(plays.select("artist", "song").distinct(), ["artist", "song"], "song_no")
    return _stored(plays.join(songs, ["artist", "song"]).select("sessionId", "userId", "song_no").distinct(), "numbered-plays"), songs


def pair_counts(heard: DataFrame, session: str = "sessionId", item: str = "song_no", block: int = BLOCK) -> DataFrame:
    """``(a, b, sessions)``: in how many sessions both items occur, for every pair ``a < b`` that shares one.

    ``heard`` has distinct rows.
    """
    sizes = heard.groupBy(session).agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    dealt = heard.join(sizes, session).withColumn("mine", F.pmod(F.xxhash64(item), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select(session, F.col(item).alias("a"), F.col("mine").alias("i"), other.alias("j"))
    right = dealt.select(session, F.col(item).alias("b"), F.col("mine").alias("j"), other.alias("i"))
    return left.join(right, [session, "i", "j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("sessions"))


def best_of(scored: DataFrame, key: str, score: str, item: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows per key with the highest score, ties to the smaller item, with their ``rank``."""
    order = Window.partitionBy(key).orderBy(F.desc(score), item)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def companions(heard: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(song_no, other_no, sessions, rank)``: each song's ``k`` most frequent companions."""
    pairs = _stored(pair_counts(heard.select("sessionId", "song_no").distinct()), "song-pairs")
    both = pairs.toDF("song_no", "other_no", "sessions").union(pairs.select("b", "a", "sessions"))
    return best_of(both, "song_no", "sessions", "other_no", k)


def _named(rows: DataFrame, songs: DataFrame, number: str, artist: str, song: str) -> DataFrame:
    return rows.join(songs.select(F.col("song_no").alias(number), F.col("artist").alias(artist), F.col("song").alias(song)), number)


def songs_played_together(spark: SparkSession, input_dir: str) -> DataFrame:
    """For every played song, the ten songs most often heard in the same sessions."""
    heard, songs = numbered_plays(load_events(spark, input_dir))
    named = _named(_named(companions(heard), songs, "song_no", "artist", "song"), songs, "other_no", "other_artist", "other_song")
    return named.select("artist", "song", "rank", "other_artist", "other_song", "sessions")


def recommended(heard: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(userId, song_no, score, rank)``: the songs a listener never played whose companions they played most.

    The score adds up the shared sessions over all played songs that name the candidate among their companions.
    """
    played = _stored(heard.where("userId <> ''").select("userId", "song_no").distinct(), "listener-songs")
    led_to = played.join(companions(heard, k), "song_no").groupBy("userId", F.col("other_no").alias("song_no")).agg(
        F.sum("sessions").alias("score"))
    return best_of(led_to.join(played, ["userId", "song_no"], "left_anti"), "userId", "score", "song_no", k)


def song_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Ten songs for every listener that they never played but that go with what they play."""
    heard, songs = numbered_plays(load_events(spark, input_dir))
    return _named(recommended(heard), songs, "song_no", "artist", "song").select(
        F.col("userId").alias("user_id"), "rank", "artist", "song", "score")


# ---------------------------------------------------------------- equivalent SQL

_COMPANIONS_CTE = """
heard AS (SELECT DISTINCT sessionId, artist, song FROM listen_events
          WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL),
together AS (SELECT a.artist, a.song, b.artist AS other_artist, b.song AS other_song, count(*) AS sessions
             FROM heard a JOIN heard b ON a.sessionId = b.sessionId AND (a.artist, a.song) <> (b.artist, b.song) GROUP BY ALL),
companions AS (SELECT artist, song, CAST(row_number() OVER (PARTITION BY artist, song
                   ORDER BY sessions DESC, other_artist, other_song) AS INT) AS rank, other_artist, other_song, sessions
               FROM together QUALIFY rank <= 10)"""

SONGS_PLAYED_TOGETHER_SQL = f"WITH {_COMPANIONS_CTE} SELECT * FROM companions"

SONG_RECOMMENDATIONS_SQL = f"""
WITH {_COMPANIONS_CTE},
played AS (SELECT DISTINCT userId, artist, song FROM listen_events
           WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL AND userId <> ''),
scored AS (SELECT p.userId, c.other_artist AS artist, c.other_song AS song, CAST(sum(c.sessions) AS BIGINT) AS score
           FROM played p JOIN companions c ON p.artist = c.artist AND p.song = c.song GROUP BY ALL)
SELECT userId AS user_id, CAST(row_number() OVER (PARTITION BY userId ORDER BY score DESC, artist, song) AS INT) AS rank,
       artist, song, score
FROM scored s WHERE NOT EXISTS (SELECT 1 FROM played p WHERE p.userId = s.userId AND p.artist = s.artist AND p.song = s.song)
QUALIFY rank <= 10"""
