"""SimHash fingerprints of documents and searches among them within a Hamming radius.

Every term of a text votes with its hash: for each bit position +1 if the hash has the bit set
and -1 if not, once per occurrence, so frequent terms weigh more.  The signs of the sums
are the fingerprint, and texts that share most of their terms get fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

#: Two 64-bit hashes with different seeds make one fingerprint.
WORDS_OF_64 = 2
BITS = 64 * WORDS_OF_64
#: Two counters of 32 bits fit in one long: bits i and i + 32 are counted together.
PAIR = (1 << 32) | 1


def _signs(seed: int) -> Column:
    """The 64 signs of one hash, from its summed pair counters and the number of votes."""
    bits = []
    for i in range(32):
        both = F.col(f"v{seed}_{i}")
        for shift, ones in ((i, both.bitwiseAND(F.lit(0xFFFFFFFF))), (i + 32, F.shiftrightunsigned(both, 32))):
            weight = 1 << shift if shift < 63 else -(1 << 63)
            bits.append(F.when(ones * 2 > F.col("votes"), F.lit(weight)).otherwise(F.lit(0)))
    while len(bits) > 1:  # a balanced tree keeps the expression shallow
        bits = [bits[k].bitwiseOR(bits[k + 1]) for k in range(0, len(bits), 2)]
    return bits[0].cast("long")


def simhash(documents: DataFrame, text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Replace ``text_col`` by ``print0, print1``: the two halves of a 128-bit fingerprint.

    Terms are runs of ``shingle`` lower-cased words (shorter at the end of a text).  Equal
    texts get equal fingerprints; a null or blank text has no terms and gets all zeros.  One row
    per input row, repeated rows included.  All other columns are kept; they travel with every term,
    so keep them few and short.  A column called ``print0`` or ``print1`` is replaced.
    """
    keep = [c for c in documents.columns if c not in (text_col, "print0", "print1")]
    words = F.split(F.trim(F.lower(F.coalesce(F.col(text_col), F.lit("")))), r"\s+")
    terms = (documents.select(F.monotonically_increasing_id().alias("__row"),
                              *keep, words.alias("__words"))
             .select("__row", *keep, F.explode(F.arrays_zip(
                 *[F.slice("__words", k + 1, F.size("__words")).alias(f"w{k}") for k in range(shingle)]))
                 .alias("t")))
    said = F.col("t.w0") != ""
    hashes = terms.select("__row", *keep, said.cast("long").alias("__said"), *[
        F.when(said, F.xxhash64(F.lit(seed), *[F.col(f"t.w{k}") for k in range(shingle)]))
        .otherwise(0).alias(f"h{seed}") for seed in range(WORDS_OF_64)])
    votes = [F.sum(F.shiftrightunsigned(f"h{seed}", i).bitwiseAND(F.lit(PAIR))).alias(f"v{seed}_{i}")
             for seed in range(WORDS_OF_64) for i in range(32)]
    # Kept columns are part of the key: then all sums are fixed-width and rows are hashed, not sorted.
    return (hashes.groupBy("__row", *keep).agg(F.sum("__said").alias("votes"), *votes)
            .select(*keep, _signs(0).alias("print0"), _signs(1).alias("print1")))


def as_hex(first: str = "print0", second: str = "print1") -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(first), 16, "0"), F.lpad(F.hex(second), 16, "0")))


def distance(a: str, b: str) -> Column:
    """Bits in which the fingerprints under column prefixes ``a`` and ``b`` differ."""
    return sum(F.bit_count(F.col(f"{a}{k}").bitwiseXOR(F.col(f"{b}{k}"))) for k in range(WORDS_OF_64))


def likeness(a: str, b: str) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def _tables(radius: int, agreeing: int) -> list[list[int]]:
    """Bit masks, one per block table: two prints within ``radius`` agree on at least one."""
    blocks = radius + agreeing
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    return [[((sum(some) >> (64 * k)) + (1 << 63)) % (1 << 64) - (1 << 63) for k in range(WORDS_OF_64)]
            for some in combinations(masks, agreeing)]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 6, agreeing: int = 2) -> DataFrame:
    """All pairs of a query print and a stored print that differ in at most ``radius`` bits.

    Both tables hold ``print0, print1``; give each fingerprint once, so that copies of a
    text cost nothing.  Returns ``q0, q1, print0, print1, distance``.  Prints are cut into
    ``radius + agreeing`` blocks.  Any two within the radius agree on ``agreeing`` blocks at
    least, so one table per choice of that many blocks, keyed by their bits, finds every pair.
    """
    keys = F.array(*[F.xxhash64(F.lit(n), *[F.col(f"print{k}").bitwiseAND(F.lit(mask[k])) for k in range(WORDS_OF_64)])
                     for n, mask in enumerate(_tables(radius, agreeing))])
    asked = queries.select(F.col("print0").alias("q0"), F.col("print1").alias("q1"), F.explode(keys).alias("key"))
    found = prints.select("print0", "print1", F.explode(keys).alias("key"))
    return (asked.join(found, "key").withColumn("distance", distance("q", "print"))
            .where(F.col("distance") <= radius).drop("key").distinct())
