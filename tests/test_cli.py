import pytest

from tessera.__main__ import main, resolve
from tessera.plans import reports


def test_resolve_finds_jobs_and_rejects_bad_names():
    assert resolve("reports.top_users") is reports.top_users
    with pytest.raises(SystemExit):
        resolve("top_users")
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")


def test_main_writes_the_result(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["reports.top_users", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 10
