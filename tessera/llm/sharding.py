"""Cut a corpus into shards of nearly equal size with sampled splitters.

Keys are sampled in proportion to the size of their documents, quantiles of the sample
become range boundaries, and each record goes to the range of its key.  The exact size of
every range is then measured: ranges that came out too full are subdivided, and running sizes
over the ranges give each record its place, from which its shard follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import interval_of, running_total, stored
from tessera.sources.tables import read_table

#: Low bits of a key that come from the document where a text has too many copies for one range: they
#: lie side by side and can still be split.  Other copies have equal keys.
COPY_BITS = 20


def shard(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
          overhead: int = 8, ranges_per_shard: int = 32, samples_per_range: int = 40) -> DataFrame:
    """Give each row a shard from 0 to ``shards - 1`` and a gap-free slot in it.

    Returns ``id_col, size, text_crc32, shard, slot``, one row per input row; other columns
    are left out.  A row's size is its text's UTF-8 bytes plus ``overhead``; a null text counts
    as empty.  Shard sizes differ by about one document.  Copies of a text share a shard unless together they
    are larger than the largest document and than 1/``ranges_per_shard`` of a shard, so that keeping them
    together would make shards uneven.  Repeated rows are kept; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    low = (1 << COPY_BITS) - 1
    rows = stored(documents.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.shiftright(F.xxhash64(text), COPY_BITS).alias("same"),
        F.xxhash64(text).bitwiseAND(F.lit(~low)).bitwiseOR(
            F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(low))).alias("key")), "shard-rows")
    total, largest = (x or 0 for x in rows.agg(F.sum("size"), F.max("size")).first())
    ranges = shards * ranges_per_shard
    target = max(1, total // ranges)
    # At most one text for each range can be this large, so the table is broadcast.
    heavy = rows.groupBy("same").agg(F.sum("size").alias("all")).where(F.col("all") > max(target, largest))
    rows = (rows.join(F.broadcast(heavy.select("same", F.lit(True).alias("heavy"))), "same", "left")
            .withColumn("key", F.when(F.col("heavy"), F.col("key")).otherwise(F.col("key").bitwiseAND(F.lit(~low)))))

    # A row is drawn with a chance of size * rate, decided by a hash of its own values.
    chance = F.pmod(F.xxhash64("id", "key", F.lit("draw")), F.lit(1 << 40)) / float(1 << 40)
    drawn = [r[0] for r in rows.where(chance < F.col("size") * (ranges * samples_per_range / max(1, total)))
             .select("key").orderBy("key").collect()]
    bounds = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []

    ranged = rows.withColumn("range", interval_of(F.col("key"), bounds))
    parts = (ranged.groupBy("range").agg(F.sum("size").alias("bytes"))
             .select("range", F.ceil(F.col("bytes") / (2.0 * target)).alias("parts")))
    cells = ranged.join(F.broadcast(parts), "range").withColumn(
        "cell", F.struct("range", F.when(F.col("parts") > 1, F.pmod(
            F.xxhash64("same", F.shiftright("key", COPY_BITS // 2)), F.col("parts"))).otherwise(0).alias("part")))
    placed = running_total(cells, [], "cell", ["key", "id"], F.col("size"), "at")

    # Copies go where the middle of their group lies, unless they are too many; all other rows where their own does.
    copies = Window.partitionBy("cell", "same")
    group = F.sum("size").over(copies)
    middle = F.when(F.col("heavy").isNull(), F.min("at").over(copies) + group / 2).otherwise(
        F.col("at") + F.col("size") / 2)
    placed = stored(placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(
        middle * shards / float(max(1, total)))).cast("int")), "shard-places")
    return (running_total(placed, ["shard"], "cell", ["key", "id"], F.lit(1), "slot")
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard",
                    F.col("slot").cast("long").alias("slot")))


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    placed = shard(read_table(spark, input_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
