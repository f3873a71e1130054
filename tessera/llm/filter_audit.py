"""Audit how corpus filters interact: what each removes in every order of application.

Each filter is a relation of the documents that fail it.  Documents are split by one filter after the
other: a left semi join with its relation gives those it removes, a left anti join the
survivors.  A document's fate in any order depends only on which filters it fails, so the counts
of the split documents give survivors, removals, redundancies and lost labels of every prefix of every order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def failing_ids(documents: DataFrame, conditions: Mapping[str, Column], keys: Sequence[str]) -> dict[str, DataFrame]:
    """The ``keys`` of the rows that meet each condition, one stored table per filter, from one pass over the texts.

    A null condition is not met.
    """
    failed = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in conditions.items()]))
    rows = stored(documents.select(*keys, F.explode(failed).alias("filter")), "failing-ids", ["filter"])
    return {name: rows.where(F.col("filter") == name).select(*keys) for name in conditions}


def earlier_copies(documents: DataFrame, text_key: str, id_col: str) -> DataFrame:
    """Rows whose ``text_key`` a smaller ``id_col`` has as well."""
    first = documents.groupBy(text_key).agg(F.min(id_col).alias(id_col))
    # The join is on both columns, so the copies of one text are spread over all tasks.
    return documents.where(F.col(id_col).isNotNull()).join(first, [text_key, id_col], "left_anti").select(*documents.columns)


def split_by_failures(documents: DataFrame, failing: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """``documents`` with ``failed``: bit k is set if the row is in the k-th relation of ``failing``."""
    rows = documents.withColumn("failed", F.lit(0))
    for k, ids in enumerate(failing.values()):
        left, right = rows.alias("l"), ids.select(*keys).alias("r")
        same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in keys]
        removed = left.join(right, same, "left_semi").withColumn("failed", F.col("failed") + (1 << k))
        rows = stored(removed.union(left.join(right, same, "left_anti")), "split")
    return rows


def _steps(n: int) -> list[tuple[int, int]]:
    """Every (set of filters applied before, filter applied next) among ``n`` filters, sets as bits."""
    return [(sum(1 << i for i in some), k) for size in range(n) for some in combinations(range(n), size)
            for k in range(n) if k not in some]


def interactions(documents: DataFrame, failing: Mapping[str, DataFrame], keys: Sequence[str] = ("doc_id",),
                 part_col: str = "lang", label_cols: Sequence[str] = ()) -> DataFrame:
    """One row per part, filter order and step: what the step's filter does after the filters before it.

    ``failing`` holds a table of ``keys`` per filter, in any row order and with repeats; ``label_cols`` are boolean
    columns of ``documents``.  Counts are rows: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the
    filter, removed earlier), ``unique_fails`` (fails no other filter), ``<label>_lost`` (removed and labelled) and
    ``shapley`` (removals by this filter summed over all orders).  Filters are named by one letter or
    more; orders join the names.  There are n! orders, so n should stay below 8.

    Null parts count as ''.  Null keys equal null keys.  Repeated documents count each time.  No documents give no rows.
    """
    names = list(failing)
    counted = [F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(c) for c in label_cols]]
    slim = documents.select(*keys, F.coalesce(part_col, F.lit("")).alias("part"), *label_cols)
    rows = split_by_failures(slim, failing, keys).groupBy("part", "failed").agg(*counted)

    steps = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(k).alias("next")) for before, k in _steps(len(names))])
    each = rows.select("*", F.inline(steps))
    fails = F.expr("failed & shiftleft(1, next)") != 0
    met_before = F.expr("failed & before") != 0

    def total(condition: Column, of: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).alias(name)

    done = each.groupBy("part", "before", "next").agg(
        total(~met_before & ~fails, "rows", "kept"), total(~met_before & fails, "rows", "removed"),
        total(met_before & fails, "rows", "redundant"),
        total(F.col("failed") == F.expr("shiftleft(1, next)"), "rows", "unique_fails"),
        *[total(~met_before & fails, c, f"{c}_lost") for c in label_cols])

    orders = documents.sparkSession.createDataFrame(
        [("".join(names[k] for k in order), i + 1, sum(1 << k for k in order[:i]), order[i])
         for order in permutations(range(len(names))) for i in range(len(names))],
        "filter_order string, step int, before int, next int")
    audit = stored(done.join(F.broadcast(orders), ["before", "next"]), "audit")
    shapley = audit.groupBy("part", "next").agg(F.sum("removed").alias("shapley"))
    return audit.join(shapley, ["part", "next"]).select(
        "part", "filter_order", "step", *COUNTS, *[f"{c}_lost" for c in label_cols], "shapley")


def quality_conditions(text: Column, words: Column) -> dict[str, Column]:
    """Filters on one text: too short, repetitive, shouting, odd signs."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def document_filter_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """How five quality filters interact over all documents, by language."""
    documents = read_table(spark, input_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", F.md5(text).alias("text_key"), text.alias("text"),
                            F.filter(F.split(F.translate(text, "\t\n\x0b\f\r", "     "), " "), lambda w: w != "").alias("words"))
    keys = ["doc_id", "text_key"]
    failing = failing_ids(read, quality_conditions(F.col("text"), F.col("words")), keys)
    marks = read_table(spark, input_dir, "labels").groupBy("doc_id").agg(
        (F.max(F.col("quality") == 1)).alias("good"), (F.max(F.col("toxic") == 1)).alias("toxic"))
    slim = stored(documents.select("doc_id", F.md5(text).alias("text_key"), "lang").join(marks, "doc_id", "left"), "audited")
    failing["E"] = earlier_copies(slim.select(*keys), "text_key", "doc_id")
    return interactions(slim, failing, keys, "lang", ["good", "toxic"])
