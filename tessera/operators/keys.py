"""Keyed reductions and merges.

Every "first" or "last" row per key is chosen by an explicit total order,
never by file or partition order, so results do not depend on how the input
was split.  The reductions are aggregations of a packed struct
(``min``/``max`` of ``struct(order..., values...)``), which Spark evaluates with
map-side partial aggregation: a key that holds a third of all rows is reduced
inside each input task before the shuffle, so no single task receives it whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

_ORDER_PREFIX = "__order_"


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values, pick):
    keys = list(keys)
    values = [c for c in (values or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"{_ORDER_PREFIX}{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in values])
    picked = df.groupBy(*keys).agg(pick(packed).alias("__picked"))
    return picked.select(*keys, *[F.col(f"__picked.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row smallest in ``order`` (remaining columns break ties)."""
    out = _pick_per_key(df, keys, order, values, F.min)
    return out.select(*[c for c in df.columns if c in out.columns])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row largest in ``order`` (remaining columns break ties)."""
    out = _pick_per_key(df, keys, order, values, F.max)
    return out.select(*[c for c in df.columns if c in out.columns])


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Merge where stored rows win and, within the batch, the first row per key wins.

    Returns the full merged table; write it to a new location (Parquet tables
    cannot be overwritten while they are being read).  Merging the same batch
    again returns the same rows.
    """
    cols = target.columns
    fresh = first_per_key(batch.select(*set(cols) | set(order)), keys, order).select(*cols)
    new_rows = fresh.join(target.select(*keys).distinct(), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*cols))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           order: Sequence[str]) -> DataFrame:
    """Merge where the last batch row per key replaces every stored column, nulls included."""
    cols = target.columns
    latest = last_per_key(batch.select(*set(cols) | set(order)), keys, order).select(*cols)
    kept = target.join(latest.select(*keys), list(keys), "left_anti")
    return kept.unionByName(latest)


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key is absent from the stored table, with SQL ``NOT IN`` null rules.

    A null stored key lets nothing pass; a null batch key passes only while the
    stored table is empty.  The two null tests are single-row scalar probes; the
    key comparison itself is a shuffled anti join, so the stored key set is
    never broadcast however large it grows.
    """
    stored_keys = stored.select(key)
    if stored_keys.where(F.col(key).isNull()).limit(1).count() > 0:
        return batch.limit(0)
    stored_empty = stored_keys.limit(1).count() == 0
    result = batch.join(stored_keys.distinct(), key, "left_anti")
    if not stored_empty:
        result = result.where(F.col(key).isNotNull())
    return result.select(*batch.columns)


def rows_at_group_max(df: DataFrame, group: str, value: str) -> DataFrame:
    """Every row whose ``value`` equals the maximum of its ``group``; ties all kept.

    The maximum is a partially aggregated group-by; the rows are then kept
    with a semi join on (group, value), a key that stays spread out even when
    one group is very large.  The maxima, one row per group, are the hashed side,
    so the rows themselves are never sorted.
    """
    latest = df.groupBy(group).agg(F.max(value).alias("__max"))
    cond = F.col(f"l.{group}").eqNullSafe(F.col(f"r.{group}")) & (F.col(f"l.{value}") == F.col("r.__max"))
    return df.alias("l").join(latest.alias("r").hint("shuffle_hash"), cond, "left_semi")
