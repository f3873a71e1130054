"""Interleave sources in proportion to target weights by proportionate-fair scheduling.

Every source's documents are cut into blocks of equal size.  With weight ``w`` (all weights add up to 1)
the k-th block of a source may not be placed before slot ``k / w`` and must be placed by
``(k + 1) / w``; giving each slot to the released block with the earliest deadline keeps
every source within less than one block of its share at all times.  The driver plans one row for
each block, and placing a document is a lookup of its block.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.common import BROADCAST_ROWS, running_total, sized, stored
from tessera.sources.tables import read_table

#: Pieces into which each source is cut so that separate tasks can measure it.
CELLS = 256


def schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Slots for the first ``blocks[i]`` blocks of each source i: (i, k, release, deadline, slot).

    Windows are computed in whole numbers from the exact weights, so no error adds up.  Slots of a source
    without further blocks stay empty.
    """
    exact = [Fraction(w) for w in weights]
    unit = math.lcm(*(w.denominator for w in exact))
    parts = [int(w * unit) for w in exact]
    whole = sum(parts)
    ready = [(-(-whole // parts[i]), i, 0, 0) for i, n in enumerate(blocks) if n]
    heapq.heapify(ready)
    waiting, slot = [], 0
    while ready or waiting:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, i, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * whole // parts[i]), i, k, release))
        deadline, i, k, release = heapq.heappop(ready)
        yield i, k, release, deadline, slot
        slot += 1
        if k + 1 < blocks[i]:
            heapq.heappush(waiting, ((k + 1) * whole // parts[i], i, k + 1))


def _plan(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """:func:`schedule` as ``source, block, release, deadline, slot, place``; ``place`` counts the
    blocks before it and has no gaps."""
    names = list(weights)
    fields = ["number", "block", "release", "deadline", "slot"]
    slots = np.fromiter(schedule(list(weights.values()), [blocks.get(s, 0) for s in names]),
                        np.dtype([(f, np.int64) for f in fields]))
    table = pa.table({"source": pa.array(names, pa.string()).take(pa.array(slots["number"])),
                      **{f: np.ascontiguousarray(slots[f]) for f in fields[1:]}, "place": np.arange(len(slots))})
    return spark.createDataFrame(table)


def _placed(documents: DataFrame, weights: Mapping[str, float], block_bytes: int, id_col: str,
            text_col: str, source_col: str, seed: int) -> DataFrame:
    """The columns of :func:`mix` and the ``place`` of the block among all blocks."""
    weights = weights or {"": 1.0}
    if min(weights.values()) <= 0:
        raise ValueError("give every source a weight above zero")
    mixed = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = stored(documents.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("size"),
        mixed.alias("order"), F.pmod(F.shiftright(mixed, 40), F.lit(CELLS)).alias("cell")), "mix-rows")
    blocks = {r["source"]: r["bytes"] // block_bytes + 1
              for r in rows.groupBy("source").agg(F.sum("size").alias("bytes")).collect()}
    if unknown := sorted(blocks.keys() - weights.keys()):
        raise ValueError(f"no weight for source {unknown[0]}")
    plan = sized(stored(_plan(documents.sparkSession, weights, blocks), "mix-plan"))
    rows = running_total(rows, ["source"], "cell", ["order", "id"], F.col("size"), "offset",
                         few=len(blocks) * CELLS <= BROADCAST_ROWS)
    return (rows.withColumn("block", F.floor(F.col("offset") / block_bytes)).join(plan, ["source", "block"])
            .select(F.col("id").alias(id_col), "source", "size", "block", "release", "deadline", "slot",
                    "offset", "place"))


def mix(documents: DataFrame, weights: Mapping[str, float], block_bytes: int = 1 << 20,
        id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", seed: int = 0) -> DataFrame:
    """Place every document in an order that mixes the sources to ``weights``.

    Returns ``id_col, source, size, block, release, deadline, slot, offset``: reading by
    ``slot, offset`` gives the mixture.  ``slot`` is the place of the document's block and
    ``offset`` the bytes before it in its source.  A null source counts as '', a null text as
    empty; repeated rows are all placed.  Within a source the order is a seeded shuffle.
    Once a source is used up its slots stay empty and the others keep their proportions.
    Every source of the table needs a weight above zero; a row of any other source raises an error.
    """
    return _placed(documents, weights, block_bytes, id_col, text_col, source_col, seed).drop("place")


def tempered_weights(documents: DataFrame, power: float = 0.7, text_col: str = "text",
                     source_col: str = "source") -> dict[str, float]:
    """Weights that grow with a source's bytes to ``power``, so that large sources don't drown small ones."""
    sizes = (documents.groupBy(F.coalesce(F.col(source_col), F.lit("")).alias("source"))
             .agg(F.sum(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).alias("bytes")).collect())
    return {r["source"]: float(r["bytes"]) ** power for r in sizes}


def in_mixed_order(documents: DataFrame, weights: Mapping[str, float], block_bytes: int = 1 << 20,
                   id_col: str = "doc_id", place_col: str | None = None) -> DataFrame:
    """The rows of ``documents``, unchanged, sorted into the mixture.

    ``place_col`` names a column to add: how many blocks come before the row's own.  It keeps the order
    where later steps shuffle the rows."""
    places = (_placed(documents, weights, block_bytes, id_col, "text", "source", 0)
              .groupBy(F.col(id_col).alias("__id"))
              .agg(F.min(F.struct("place", "offset")).alias("__place")))
    return (documents.join(places, F.col(id_col).eqNullSafe(F.col("__id")))
            .orderBy("__place").select(*[documents[c] for c in documents.columns],
                                       *([F.col("__place.place").alias(place_col)] if place_col else [])))


def document_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents placed in a mixture of their sources, with blocks of 64 KB."""
    documents = read_table(spark, input_dir, "documents")
    return mix(documents, tempered_weights(documents), block_bytes=1 << 16)
