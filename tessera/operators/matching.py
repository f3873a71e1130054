"""Song plays and their matching to the catalogue.

Plays name songs by artist and title text, so matching is an equi-join on
(artist, title) -- optionally with the duration -- between the log (large)
and the catalogue.  Spark chooses broadcast or sort-merge from the catalogue
side's size; a few very popular songs are heavy join keys, which adaptive
execution splits (skew join) when the join is shuffled.  Wherever only counts
are needed the plays are first aggregated per (artist, title), so the join
sees one row per distinct song text instead of one per play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tessera.functions.keys import whole_seconds

PLAY_PAGE = "NextSong"


def song_plays(events: DataFrame) -> DataFrame:
    """Events that are song plays (page exactly ``NextSong``); all columns kept."""
    return events.where(F.col("page") == F.lit(PLAY_PAGE))


def distinct_plays(events: DataFrame) -> DataFrame:
    """Song plays with replays collapsed: rows equal in every column but the file count once."""
    plays = song_plays(events)
    if "source_file" in plays.columns:
        plays = plays.drop("source_file")
    return plays.distinct()


def play_key(plays: DataFrame) -> Column:
    """A digest of all columns of a play but its file; nulls count as values.

    Replays have equal digests, so a few columns and the digest tell plays apart as all columns do.
    """
    values = [F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)  # makes -0.0 equal to 0.0
              for name, kind in plays.dtypes if name != "source_file"]
    names = [name for name in plays.columns if name != "source_file"]
    return F.md5(F.to_json(F.struct(*[v.alias(n) for n, v in zip(names, values)]), {"ignoreNullFields": "false"}))


def _name_match(plays: DataFrame, catalogue: DataFrame):
    return (plays.artist == catalogue.artist_name) & (plays.song == catalogue.title)


def match_by_name(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (play, catalogue row) pair with equal artist name and title; may fan out."""
    cat = catalogue.drop("source_file") if "source_file" in catalogue.columns else catalogue
    p = plays.drop("source_file") if "source_file" in plays.columns else plays
    return p.join(cat, _name_match(p, cat), "inner")


def match_exact_first(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """At most one catalogue song per play on title, artist name and exact duration.

    The catalogue is first reduced to one (song_id, artist_id) per match key
    -- both taken from the same row -- so the join cannot fan out.
    """
    keys = (catalogue.groupBy("title", "artist_name", "duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("m"))
            .select("title", "artist_name", "duration",
                    F.col("m.song_id").alias("song_id"), F.col("m.artist_id").alias("artist_id")))
    cond = _name_match(plays, keys) & (plays.length == keys.duration)
    return plays.join(keys, cond, "inner").drop("title", "artist_name", "duration")


def match_keep_unmatched(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join on title, artist name and duration rounded half up to whole seconds.

    Unmatched plays keep null song and artist ids; several matches give
    several rows.
    """
    cat = catalogue.select("title", "artist_name", "song_id", "artist_id",
                           whole_seconds("duration").alias("__secs"))
    cond = _name_match(plays, cat) & (whole_seconds(plays.length) == cat["__secs"])
    return plays.join(cat, cond, "left").drop("title", "artist_name", "__secs")


def catalogue_song_keys(catalogue: DataFrame, id_col: str) -> DataFrame:
    """Distinct (artist_name, title, id) rows: the match keys of each song or artist id."""
    return catalogue.select("artist_name", "title", id_col).distinct()


def play_counts_by_text(plays: DataFrame) -> DataFrame:
    """Number of plays per (artist, song) text; partially aggregated before the shuffle."""
    return plays.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
