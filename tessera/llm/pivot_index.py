"""Find near-duplicate embeddings with a pivot-permutation index.

Every vector is described by its nearest reference points (pivots) in order.  Similar vectors see
nearly the same pivots, so inverted lists from pivots to vectors retrieve the candidates: two vectors
of a list that share enough pivots are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import components, stored
from tessera.sources.tables import read_table

#: Rows of a list that one task compares with as many others.
BLOCK = 1000


def _unit(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors of length one as rows, filled up with zeros to ``dimensions``."""
    out = np.zeros((len(vectors), dimensions))
    for row, v in zip(out, vectors):
        v = np.asarray(v, float)
        row[:len(v)] = v / np.abs(v).max()  # first to a safe range, so that squares stay finite
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def linked_block(left: pd.DataFrame, right: pd.DataFrame | None, pivot: int, pivots: int, shared: int,
                 least: float, dimensions: int) -> pd.DataFrame:
    """Links between two blocks of one inverted list (or within one): ``id, n, group`` per linked vector.

    A pair that shares several pivots is compared in the list of the first of them only.
    ``group`` is the smallest id connected within the block.
    """
    within, right = right is None, left if right is None else right
    seen = []
    for side in (left, right):
        m = np.zeros((len(side), pivots), np.float32)
        np.put_along_axis(m, np.stack(side["near"]).astype(int), 1, 1)
        seen.append(m)
    a, b = left["id"].to_numpy(), right["id"].to_numpy()
    close = (seen[0] @ seen[1].T >= shared) & (seen[0][:, :pivot] @ seen[1][:, :pivot].T == 0)
    close &= _unit(left["v"], dimensions) @ _unit(right["v"], dimensions).T >= least
    close &= a[:, None] != b[None, :]
    ga, gb = a.copy(), b.copy()
    top = np.iinfo(np.int64).max
    while True:  # the smallest id spreads along the links
        na = np.minimum(ga, np.where(close, gb[None, :], top).min(axis=1, initial=top))
        nb = np.minimum(gb, np.where(close, na[:, None], top).min(axis=0, initial=top))
        if (na == ga).all() and (nb == gb).all():
            break
        ga, gb = na, nb
    found = pd.DataFrame({"id": a, "n": close.sum(axis=1), "group": ga})
    if not within:
        found = pd.concat([found, pd.DataFrame({"id": b, "n": close.sum(axis=0), "group": gb})])
    return found[found["n"] > 0]


def near_vectors(vectors: DataFrame, least: float = 0.93, pivots: int = 128, nearest: int = 10,
                 shared: int = 2, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row of ``vectors``.

    Two vectors of the same label and length link when their cosine is at least ``least`` and they share
    ``shared`` of their ``nearest`` pivots.  Null labels and vectors that are null, empty, zero or hold null or
    non-finite values link with nothing.  ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the row that has it.  Ids are whole numbers; other columns are left out.
    """
    v = F.col(vector_col).cast("array<double>")
    good = F.col(label_col).isNotNull() & F.coalesce(F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                                                     & F.exists(v, lambda x: x != 0), F.lit(False))
    usable = vectors.where(good).select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                                        v.alias("v"), F.size(v).alias("dim"))
    rows, dimensions = usable.agg(F.count(F.lit(1)), F.max("dim")).first()
    everyone = vectors.select(F.col(id_col).cast("long").alias("id"))
    if not rows:
        return everyone.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    chance = F.pmod(F.xxhash64("id", F.lit("pivot")), F.lit(1 << 40)) / float(1 << 40)
    points = _unit(usable.where(chance <= 8.0 * pivots / rows).orderBy(chance, "id").limit(pivots)
                   .select("v").toPandas()["v"], dimensions)
    if not len(points):
        points = _unit(usable.orderBy("id").limit(1).toPandas()["v"], dimensions)
    pivots, nearest = len(points), min(nearest, len(points))
    shared = min(shared, nearest)

    @F.pandas_udf("array<int>")
    def near(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.argsort(-(_unit(vectors, dimensions) @ points.T), axis=1, kind="stable")
                              [:, :nearest].astype(np.int32)))
    index = stored(usable.withColumn("near", near("v")), "pivot-index")

    # Long lists are cut into blocks of bounded size, and each pair of blocks is one group.
    lists = index.select("id", "label", "dim", "v", "near", F.explode("near").alias("pivot"))
    sizes = (lists.groupBy("label", "dim", "pivot").count()
             .select("label", "dim", "pivot", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = lists.join(sizes, ["label", "dim", "pivot"]).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = own.select("*", other.alias("other")).select(
        "id", "label", "dim", "v", "near", "pivot", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = (int(block[c].iloc[0]) for c in ("pivot", "low", "high"))
        left = block[block["own"] == low]
        return linked_block(left, None if low == high else block[block["own"] == high], pivot, pivots, shared, least, dimensions)
    found = stored(met.groupBy("label", "dim", "pivot", "low", "high").applyInPandas(compare, "id long, n long, group long"), "pivot-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("id").alias("a"), F.col("group").alias("b"))).toDF("id", "component")
    return (everyone.join(counts, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of the same label."""
    return near_vectors(read_table(spark, input_dir, "embeddings"))
