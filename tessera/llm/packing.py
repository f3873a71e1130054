"""Pack tokenized documents into training sequences by cutting-stock column generation.

Documents are tokenized and cut into pieces no longer than a sequence.  A histogram of piece lengths
then stands for the corpus: a linear program over patterns (how many pieces of each length share a
sequence) is solved by column generation, where a knapsack dynamic program finds the pattern that
helps most.  The rounded patterns are handed out to the pieces by their rank within a length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.llm.common import remembered, running_total, sized, stored
from tessera.sources.tables import read_table

#: Id that ends every document.
END_ID = 2
#: Different words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_500_000
#: Pieces into which the pieces of one length are dealt for ranking.
CELLS = 32


class WordIds:
    """Token ids of a text, put together from remembered ids of its words.

    White space always ends a token in these vocabularies, so a text's ids are those of its
    words in a row.  New words are encoded many at a time, with a marker between them.
    """

    MARK = "\x01"

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # The same vocabulary without the cleaning that bare lower-case words don't need.
        self.bare = Tokenizer.from_str(tokenizer_json)
        self.bare.normalizer = None
        self.bare.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.mark = self.tokenizer.encode(self.MARK, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {"": b""}

    def _one(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Encode new words.  Most are a Latin word in some case with a full stop or comma behind it, which
        gets a token of its own, so it is enough to encode the bare lower-case word once."""
        parts = {}
        for w in words:
            bare = w[:-1] if w[-1] in ".," else w
            low = bare.lower()
            if low.isalpha() and max(low) < "\u0180":
                parts[w] = (low, w[len(bare):])
        self._encode({x for pair in parts.values() for x in pair if x not in self.known}, self.bare)
        known = self.known
        known.update((w, known[low] + known[stop]) for w, (low, stop) in parts.items())
        self._encode(words - parts.keys(), self.tokenizer)

    def _encode(self, words: set[str], tokenizer) -> None:
        plain = [w for w in words if self.MARK not in w] if len(self.mark) == 1 else []
        for i in range(0, len(plain), 2000):
            some = plain[i:i + 2000]
            ids = np.array(tokenizer.encode(f" {self.MARK} ".join(some), add_special_tokens=False).ids, "<u4")
            cuts = np.flatnonzero(ids == self.mark[0])
            if len(cuts) != len(some) - 1:  # a word holds the marker's id in another spelling
                continue
            data, starts, ends = ids.tobytes(), [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), 4 * len(ids)]
            self.known.update((w, data[a:b]) for w, a, b in zip(some, starts, ends))
        self.known.update((w, self._one(w)) for w in words if w not in self.known)

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """Little-endian 32-bit ids of each text."""
        for text in texts:
            words = text.replace("\n", " ").split(" ")
            new = set(words).difference(self.known)
            if new:
                if len(self.known) > REMEMBERED:
                    self.known, new = {"": b""}, set(words) - {""}
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


def word_ids(tokenizer_json: str) -> WordIds:
    """One memory for all tasks of this kind that a worker process runs in a row."""
    return remembered(("word ids", tokenizer_json), lambda: WordIds(tokenizer_json))


def tokenized_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096,
                     id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Pieces of each document's ids: ``id_col, start, length, ids_crc32, doc_tokens`` and the columns ``keep``.

    A document longer than ``capacity`` gives full pieces and one remainder.  Ids are those of the
    text followed by the end id, so a null or empty text gives one piece of one id.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches):
        encode = word_ids(vocabulary.value)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"], encode([t or "" for t in batch["text"]])):
                ids += END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                rows += [(key, at, min(capacity, n - at), zlib.crc32(ids[4 * at:4 * (at + capacity)]), n)
                         for at in range(0, n, capacity)]
            made = pd.DataFrame(rows, columns=["id", "start", "length", "ids_crc32", "doc_tokens"])
            for name in keep:  # every document's first piece starts at 0
                made[name] = batch[name].to_numpy()[(made["start"] == 0).cumsum() - 1]
            yield made

    kind = documents.schema[id_col].dataType.simpleString()
    kept = "".join(f", `{name}` {documents.schema[name].dataType.simpleString()}" for name in keep)
    return (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *keep)
            .mapInPandas(pieces, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long{kept}")
            .withColumnRenamed("id", id_col))


def best_pattern(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Knapsack: how many of each size fill ``room`` at the highest value."""
    best, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for w in range(1, room + 1):
        n = np.searchsorted(sizes, w, side="right")
        best[w] = best[w - 1]
        if n:
            worth = best[w - sizes[:n]] + values[:n]
            k = int(worth.argmax())
            if worth[k] > best[w] + 1e-12:
                best[w], taken[w] = worth[k], k
    pattern, w = np.zeros(len(sizes)), room
    while w > 0:
        if taken[w] < 0:
            w -= 1
        else:
            pattern[taken[w]] += 1
            w -= sizes[taken[w]]
    return best[room], pattern


def cutting_plan(counts: dict[int, int], room: int, gap: float = 3e-3,
                 steps: int = 3000) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: how many}`` and how often to use each, covering ``counts`` exactly.

    The linear program starts from patterns of one size each and takes in the best new pattern until
    it is within ``gap`` of the least possible number of sequences.  Whole uses are kept, and
    what the rounding leaves over is filled largest first.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n > 0))
    if not len(sizes):
        return []
    need = np.array([counts[int(s)] for s in sizes], float)
    columns = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(columns))
    least = float(sizes @ need) / room
    for _ in range(steps):
        used = inverse @ need
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, room)
        least = max(least, used.sum() / max(value, 1.0))
        if used.sum() <= least * (1 + gap) or value <= 1 + 1e-9:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        columns[:, out] = pattern
        pivot = inverse[out] / step[out]
        inverse -= np.outer(step, pivot)
        inverse[out] = pivot
    plan, left = [], need.astype(int)
    for pattern, times in zip(columns.T.astype(int), np.floor(inverse @ need + 1e-9).astype(int)):
        have = pattern > 0
        times = min(times, int((left[have] // pattern[have]).min())) if have.any() else 0
        if times > 0:
            plan.append((pattern, times))
            left = left - times * pattern
    while left.any():
        pattern, free = np.zeros(len(sizes), int), room
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], free // sizes[k])
            free -= pattern[k] * sizes[k]
        have = pattern > 0
        times = int((left[have] // pattern[have]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return [({int(sizes[k]): int(p[k]) for k in np.flatnonzero(p)}, int(t)) for p, t in plan]


def turns(counts: Mapping[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Which ranks of each size go where: (size, from rank, to rank, how many a sequence, first sequence)."""
    rows, first = [], 0
    at = dict.fromkeys(counts, 0)
    for pattern, times in cutting_plan(counts, room):
        for size, n in pattern.items():
            rows.append((size, at[size], at[size] + n * times, n, first))
            at[size] += n * times
        first += times
    return rows


def _stretch_turns(counts: DataFrame, room: int) -> DataFrame:
    """:func:`turns` of every stretch in ``counts(stretch, units, count)``, each planned by a task.

    A stretch's first sequence follows the last one of the stretch before."""
    def plan(stretch: pd.DataFrame) -> pd.DataFrame:
        rows = turns(dict(zip(stretch["units"].tolist(), stretch["count"].tolist())), room)
        made = pd.DataFrame(rows, columns=["units", "low", "high", "each", "first"])
        return made.assign(stretch=stretch["stretch"].iloc[0])

    counts = stored(counts, "stretch-sizes")
    n = max(1, counts.select("stretch").distinct().count())
    plans = stored(counts.repartition(n, "stretch").groupBy("stretch").applyInPandas(
        plan, "units int, low long, high long, each long, first long, stretch long"), "stretch-turns")
    used = sorted(plans.groupBy("stretch").agg(F.max(F.expr("first + (high - low) div each"))).collect())
    starts = zip([r[0] for r in used], accumulate((r[1] for r in used), initial=0))
    before = plans.sparkSession.createDataFrame(list(starts), "stretch long, before long")
    return sized(plans.join(F.broadcast(before), "stretch").withColumn("first", F.col("first") + F.col("before")).drop("before"))


def pack(pieces: DataFrame, capacity: int = 4096, unit: int = 16, id_col: str = "doc_id",
         stretch_col: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Lengths are planned in steps of ``unit`` tokens.  Offsets run without gaps from 0 in each sequence.
    ``stretch_col`` numbers consecutive stretches of the corpus: a sequence then holds pieces of one
    stretch only, and sequences are numbered in the order of the stretches.
    """
    spark = pieces.sparkSession
    measured = pieces.withColumn("units", F.ceil(F.col("length") / unit).cast("int"))
    if stretch_col is None:
        keys = ["units"]
        counts = {r["units"]: r["count"] for r in measured.groupBy("units").count().collect()}
        plan = F.broadcast(spark.createDataFrame(turns(counts, capacity // unit),
                                                 "units int, low long, high long, each long, first long"))
    else:
        keys = [stretch_col, "units"]
        counts = measured.groupBy(F.col(stretch_col).cast("long").alias("stretch"), "units").count()
        plan = _stretch_turns(counts, capacity // unit).withColumnRenamed("stretch", stretch_col)
    ranked = running_total(measured.withColumn("cell", F.pmod(F.xxhash64(id_col, "start"), F.lit(CELLS))),
                           keys, "cell", [id_col, "start"], F.lit(1), "rank", few=stretch_col is None)
    placed = (ranked.join(plan, keys).where("rank >= low and rank < high")
              .withColumn("sequence_id", F.col("first") + F.floor((F.col("rank") - F.col("low")) / F.col("each"))))
    earlier = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), id_col, "start", "rank")
               .rowsBetween(Window.unboundedPreceding, -1))
    return placed.select(*pieces.columns, "sequence_id",
                         F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096,
                   id_col: str = "doc_id", stretch_col: str | None = None) -> DataFrame:
    """Tokenize and pack; the vocabulary defaults to the word-level one in ``TOKENIZER_DIR``."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    keep = [] if stretch_col is None else [stretch_col]
    pieces = stored(tokenized_pieces(documents, path, capacity, id_col, keep=keep), "pieces")
    return pack(pieces, capacity, id_col=id_col, stretch_col=stretch_col).drop(*keep)


def packed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, input_dir, "documents"))
