"""Refreshing a lake against building it at once, and joins of clustered tables."""



from tessera.plans import lake, loads
from tessera.plans.star import load_catalogue, load_events, time_lake, users_latest_play
from tests.conftest import assert_same_rows, duck_for


def files_of(spark, path):
    return {r[0] for r in spark.read.parquet(path).select("_metadata.file_path").distinct().collect()}


def test_refreshed_lake_equals_a_full_build(spark, data_root):
    for name in ("sf0.001", "odd"):
        input_dir = f"{data_root}/{name}"
        got = lake.star_lake_refresh(spark, input_dir).toPandas()
        assert got["songplay_id"].is_unique
        expected = duck_for(input_dir).execute(lake.STAR_LAKE_REFRESH_SQL).fetchdf()
        assert_same_rows(got.drop(columns="songplay_id"), expected)


def test_refresh_touches_only_its_months_and_repeats_change_nothing(spark, data_root, tmp_path):
    input_dir = f"{data_root}/sf0.001"
    events, catalogue = load_events(spark, input_dir), load_catalogue(spark, input_dir)
    first = events.where("source_file < 'log_data/2025/11/2025-11-20'")
    paths = lake.build_refreshable_lake(first, catalogue, str(tmp_path / "lake"))
    before = {name: files_of(spark, paths[name]) for name in ("songplays", "time")}
    ids = {r[0] for r in lake.lake_facts(spark, paths).select("songplay_id").collect()}
    rest = events.where("source_file >= 'log_data/2025/11/2025-11-20'")
    refreshed = lake.refresh_lake(rest, catalogue, paths)
    for name, files in before.items():
        added = files_of(spark, paths[name]) - files
        assert added and all("month=11" in f for f in added) and files <= files_of(spark, paths[name])
    rows = sorted(map(tuple, spark.read.parquet(refreshed["songplays"]).collect()), key=str)
    assert ids < {r[0] for r in rows}
    again = lake.refresh_lake(rest.union(first), catalogue, refreshed)
    assert sorted(map(tuple, spark.read.parquet(again["songplays"]).collect()), key=str) == rows
    assert_same_rows(spark.read.parquet(again["time"]).select(time_lake(events).columns).toPandas(), time_lake(events).toPandas())
    users = users_latest_play(events)
    assert_same_rows(spark.read.parquet(again["users"]).select(users.columns).toPandas(), users.toPandas())


def test_tables_of_one_distribution_key_join_without_a_shuffle(spark, data_root):
    facts = loads.clustered_write(spark, f"{data_root}/sf0.001")
    songs = spark.table("music_star_clustered.songs")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = facts.join(songs, "song_id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert len({r[0] for r in facts.select("_metadata.file_path").distinct().collect()}) <= buckets
    assert facts.select("songplay_id").distinct().count() == facts.count()


def test_new_plays_are_told_apart_without_shuffling_all_columns(spark, data_root):
    plays = lake.keyed_plays(load_events(spark, f"{data_root}/sf0.001"))
    plan = plays._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert dealt and not any("firstName" in line for line in dealt)
