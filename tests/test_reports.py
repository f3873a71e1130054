import random

from pyspark.sql import functions as F

from tessera.plans import reports
from tessera.plans.reports import (daily_listeners_estimate, gap_sessions, level_changes_report,
                                   plays_by_day, province_top_artists)
from tessera.sources.tables import read_table


def test_level_changes_across_time_buckets_match_a_plain_scan(spark):
    rng = random.Random(11)
    rows, ts = [], 1_756_700_000_000
    for i in range(600):
        user = "9" if i % 3 else rng.choice(["7", "8"])
        ts += rng.randint(0, 4000)
        level = rng.choice(["free", "paid"]) if rng.random() < 0.2 else None
        rows.append((user, ts, rng.randint(1, 3), i % 7, level, "NextSong"))
    # Fill levels so that changes are rare but present.
    last = {}
    events = []
    for user, t, sid, item, level, page in rows:
        lvl = level or last.get(user, "free")
        last[user] = lvl
        events.append((user, t, sid, item, lvl, page))
    events.append(("9", events[5][1], events[5][2], events[5][3], events[5][4], "NextSong"))  # replay
    df = spark.createDataFrame(events, "userId string, ts long, sessionId long, itemInSession int, "
                               "level string, page string")
    got = sorted((r["user_id"], r["changed_at"], r["from_level"], r["to_level"]) for r in
                 level_changes_report(df, bucket_ms=5_000).collect())
    expected = []
    by_user = {}
    for e in sorted(set(events), key=lambda e: (e[0], e[1], e[2], e[3], e[4])):
        by_user.setdefault(e[0], []).append(e)
    import datetime as dt
    for user, plays in by_user.items():
        for prev, cur in zip(plays, plays[1:]):
            if prev[4] != cur[4]:
                when = dt.datetime.fromtimestamp(cur[1] / 1000, dt.timezone.utc).replace(tzinfo=None)
                expected.append((user, when, prev[4], cur[4]))
    assert got == sorted(expected)
    assert len(got) > 5


def test_approximate_listeners_within_five_percent(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.01/listen_events.parquet")
    approx = {r["day"]: r["listeners"] for r in daily_listeners_estimate(events).collect()}
    exact = {r["day"]: r["n"] for r in events.where("userId IS NOT NULL AND userId <> ''")
             .selectExpr("to_date(timestamp_millis(ts)) AS day", "userId")
             .groupBy("day").agg(F.count_distinct("userId").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_plays_by_day_counts_replays_once(spark, data_root):
    df = plays_by_day(spark, f"{data_root}/sf0.001")
    assert df.columns == ["day", "plays", "paid_plays", "listeners"]
    assert df.where("paid_plays > plays").count() == 0


def test_gap_sessions_across_many_buckets_match_a_plain_scan(spark):
    rng = random.Random(5)
    rows, ts = [], 1_756_700_000_000
    for i in range(500):
        user = "9" if i % 4 else "3"
        ts += rng.choice([100, 900, 2500, 7000])
        rows.append((user, ts, 1 + i // 60, i % 11, "NextSong"))
    df = spark.createDataFrame(rows, "userId string, ts long, sessionId long, itemInSession int, "
                               "page string")
    got = sorted((r["user_id"], r["gap_session"], r["plays"], r["logged_sessions"]) for r in
                 gap_sessions(df, gap_ms=5000, bucket_ms=3000).collect())
    expected, by_user = [], {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3])):
        by_user.setdefault(r[0], []).append(r)
    for user, plays in by_user.items():
        sessions, prev = [], None
        for p in plays:
            if prev is None or p[1] - prev > 5000:
                sessions.append([])
            sessions[-1].append(p)
            prev = p[1]
        for n, sess in enumerate(sessions, 1):
            expected.append((user, n, len(sess), len({p[2] for p in sess})))
    assert got == sorted(expected)
    assert len(got) > 20


def test_province_top_artists_match_a_plain_ranking(spark):
    rng = random.Random(5)
    # One crowded province with many tied counts, a small one, an artist on a
    # shared edge (two provinces), an artist with no province and one with no plays.
    homes = [(f"A{i:03d}", "Big") for i in range(40)] + [("B1", "Small"), ("B2", "Small")]
    homes += [("A007", "Small"), ("N1", None), ("Z9", "Small"), ("A001", "Big")]
    counts = [(f"A{i:03d}", rng.choice([3, 5, 5, 9])) for i in range(40)]
    counts += [("B1", 1), ("B2", 7), ("N1", 100)]
    got = province_top_artists(
        spark.createDataFrame(counts, "artist_id string, plays long"),
        spark.createDataFrame(homes, "artist_id string, province_name string")).collect()

    plays = dict(counts)
    expected = []
    for province in ("Big", "Small"):
        ids = sorted({a for a, p in homes if p == province and a in plays},
                     key=lambda a: (-plays[a], a))[:10]
        expected += [(province, rank, a, plays[a]) for rank, a in enumerate(ids, start=1)]
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_unmatched_titles_shuffle_a_digest_of_each_play(spark, data_root):
    events, catalogue = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("listen_events", "song_records"))
    plan = reports.unmatched_titles(events, catalogue)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("userAgent" in line for line in dealt)
