"""Access to input tables stored as Parquet files named ``<table>.parquet`` in one folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.schemas import INPUT_COLUMNS

log = logging.getLogger("tessera")

INPUT_TABLES = ["song_records", "listen_events", "listen_csv_lines", "places",
                "feature_codes", "postal_codes", "wards"]


def input_schema(name: str) -> str | None:
    """Declared schema (DDL) of a known input table."""
    cols = INPUT_COLUMNS.get(name)
    return ", ".join(f"`{c}` {t}" for c, t in cols) if cols else None


UTC_NAMES = {"UTC", "Etc/UTC", "Etc/UCT", "UCT", "GMT", "Etc/GMT", "Z", "+00:00"}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: every time part the jobs compute is a UTC part."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_NAMES:
        log.warning("setting spark.sql.session.timeZone to UTC (was %s)",
                    spark.conf.get("spark.sql.session.timeZone"))
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read one input table from ``input_dir`` with its declared schema when known.

    Reading an input pins the session time zone to UTC (see :func:`ensure_utc`).
    """
    ensure_utc(spark)
    reader = spark.read
    ddl = input_schema(name)
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def table_version(spark: SparkSession, input_dir: str, *names: str) -> tuple:
    """Changes whenever a file of the named tables is added, removed or rewritten."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([f"{input_dir.rstrip('/')}/{name}.parquet" for name in names])
             .select(F.xxhash64("path", "modificationTime", "length").alias("file")))
    return tuple(files.agg(F.count("file"), F.sum(F.col("file") % (1 << 40))).first())


def register_views(spark: SparkSession, input_dir: str, names=None) -> None:
    """Register input tables as temporary views under their own names."""
    for name in names or INPUT_TABLES:
        read_table(spark, input_dir, name).createOrReplaceTempView(name)
