"""Steps that several corpus operators share: stored intermediates, size-checked
broadcasts, binary search over sorted bounds, running totals and connected components."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.session import scratch_path

#: A join side of at most this many slim rows (an id or two each) may be broadcast.
BROADCAST_ROWS = 1_000_000

_remembered: dict[Hashable, Any] = {}


def remembered(key: Hashable, make: Callable[[], Any]) -> Any:
    """What ``make`` returned for ``key``; this process keeps it until it is asked for another key.

    Python workers live on from stage to stage, so they would otherwise hold what every operator before has learnt."""
    if key not in _remembered:
        _remembered.clear()
        _remembered[key] = make()
    return _remembered[key]


def bound_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let at most ``rows`` rows at a time go to Python workers, for the rest of the session.

    Whole texts are large, and a worker holds what it makes of a batch beside the batch itself."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def stored(df: DataFrame, name: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back: cuts the lineage,
    survives lost executors and lets several later steps read the same rows.

    ``folders`` names columns that get a folder per value, so that later filters on them read only their rows."""
    path = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a slim, already stored table for broadcast if it has at most ``limit`` rows.

    Beyond the limit the table is returned as it is and the planner shuffles the join.
    """
    return F.broadcast(df) if df.count() <= limit else df


def interval_of(key: Column, bounds: Sequence[int] | Sequence[str]) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, by binary search."""
    if not len(bounds):
        return F.lit(0)
    table = (F.array(*map(F.lit, bounds)) if isinstance(bounds[0], str)
             else F.lit(np.asarray(bounds, dtype=np.int64)))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= key, at + step).otherwise(at))


def running_total(df: DataFrame, keys: Sequence[str], cell: str, order: Sequence[str],
                  value: Column, name: str, few: bool = True) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the same ``keys``.

    Rows are ordered by ``cell`` and then by ``order``.  ``cell`` cuts every group into
    pieces that separate tasks can sum; only one total per (keys, cell) is broadcast, so
    callers keep the number of cells fixed.  Where that makes too many totals, ``few=False`` shuffles
    them instead.  ``keys`` and ``cell`` must not be null.
    """
    on = [*keys, cell]
    totals = df.groupBy(*on).agg(F.sum(value).alias("__cell_total"))
    earlier = Window.partitionBy(*keys).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*on, F.coalesce(F.sum("__cell_total").over(earlier), F.lit(0))
                           .alias("__cell_start"))
    inside = Window.partitionBy(*on).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.join(F.broadcast(starts) if few else starts, on)
            .withColumn(name, F.col("__cell_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("__cell_start"))


def components(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Connected components of ``links(a, b)`` as ``(node, component)``.

    ``known`` holds stored components of earlier links.  The new links then only join those components to
    each other or to new nodes, so the earlier links are not followed again.

    ``component`` is the smallest node reachable.  Nodes without links are absent.
    Alternates two rewrites of the link table until it no longer changes: every node's larger
    neighbours, then its smaller ones, are re-linked to the smallest node it sees.  The table
    never grows, each pass is a distributed join and aggregation, and only two totals
    per pass reach the driver.
    """
    if known is not None:
        for end in ("a", "b"):
            links = links.join(known.toDF(end, "__known"), end, "left").withColumn(
                end, F.coalesce("__known", end)).drop("__known")
        joined = stored(components(links), "joined")
        moved = known.join(joined.toDF("component", "__joined"), "component", "left").select(
            "node", F.coalesce("__joined", "component").alias("component"))
        return moved.union(joined).distinct()

    def pairs(df):
        return df.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()

    def mark(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()

    now = stored(pairs(links), "links")
    before, seen = None, mark(now)
    while seen[0] and seen != before:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"),
                                                            F.col("m").alias("b"))
        large = pairs(large)
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m"))
        now = stored(pairs(small.toDF("a", "b")), "links")
        before, seen = seen, mark(now)
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(now.select("b", "b").distinct())
