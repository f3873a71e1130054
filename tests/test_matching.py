from tessera.operators.matching import (distinct_plays, match_by_name, match_exact_first,
                                        match_keep_unmatched, song_plays)

CAT = "song_id string, title string, artist_id string, artist_name string, duration double"
PLAYS = "pid int, artist string, song string, length double"


def catalogue(spark):
    return spark.createDataFrame([
        ("S1", "Song", "A1", "Band", 200.5),
        ("S2", "Song", "A1", "Band", 200.5),     # same match key as S1
        ("S3", "Song", "A2", "Other", 200.5),    # same title, other artist
        ("S4", "Tune", "A1", "Band", 150.0),
    ], CAT)


def plays(spark):
    return spark.createDataFrame([
        (1, "Band", "Song", 200.5),     # exact; two songs share the key
        (2, "Band", "song", 200.5),     # letter case differs
        (3, "Band", "Tune", 150.1),     # 0.1 s off: same whole second
        (4, "Band", "Tune", 152.0),     # 2 s off
        (5, None, "Song", 200.5),       # no artist
        (6, "Band ", "Song", 200.5),    # trailing space
        (7, "Nobody", "Nothing", 10.0),
    ], PLAYS)


def test_exact_first_gives_at_most_one_song_per_play(spark):
    got = {r["pid"]: (r["song_id"], r["artist_id"])
           for r in match_exact_first(plays(spark), catalogue(spark)).collect()}
    assert got == {1: ("S1", "A1")}


def test_by_name_fans_out_and_ignores_duration(spark):
    got = sorted((r["pid"], r["song_id"]) for r in match_by_name(plays(spark), catalogue(spark)).collect())
    assert got == [(1, "S1"), (1, "S2"), (3, "S4"), (4, "S4")]


def test_keep_unmatched_rounds_to_whole_seconds(spark):
    got = sorted((r["pid"], r["song_id"] or "") for r in
                 match_keep_unmatched(plays(spark), catalogue(spark)).collect())
    assert got == [(1, "S1"), (1, "S2"), (2, ""), (3, "S4"), (4, ""), (5, ""), (6, ""), (7, "")]


def test_plays_are_exactly_next_song_and_replays_collapse(spark):
    events = spark.createDataFrame(
        [("NextSong", 1, "f1"), ("NextSong", 1, "f2"), ("nextsong", 2, "f1"), ("NextSong ", 3, "f1"),
         ("Home", 4, "f1")], "page string, ts long, source_file string")
    assert song_plays(events).count() == 2
    assert distinct_plays(events).count() == 1
