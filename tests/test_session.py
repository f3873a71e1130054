from tessera.plans import reports
from tessera.session import checkpoint_dir, scratch_path


def test_inputs_pin_the_session_to_utc(spark, data_root):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = reports.plays_by_hour(spark, f"{data_root}/sf0.001")
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert df.count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_scratch_paths_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a.startswith(base) and b.startswith(base) and a != b
