import pytest
from pyspark.sql import functions as F
from tessera.plans.star import built_lake_tables, songs_dim_lake


def test_songs_of_the_lake_keep_artist_ids_made_of_digits(spark, data_root, tmp_path):
    songs = spark.read.parquet(f"{data_root}/sf0.001/song_records.parquet")
    # Made up for the test: every artist id is a number with leading zeros.
    songs.withColumn("artist_id", F.format_string("%08d", F.abs(F.hash("artist_id")) % 1000)).write.parquet(
        str(tmp_path / "song_records.parquet"))
    spark.read.parquet(f"{data_root}/sf0.001/listen_events.parquet").write.parquet(str(tmp_path / "listen_events.parquet"))
    read = built_lake_tables(spark, str(tmp_path))["songs"]
    expected = songs_dim_lake(spark, str(tmp_path))
    assert read.schema == expected.schema
    assert read.exceptAll(expected).count() == expected.exceptAll(read).count() == 0
