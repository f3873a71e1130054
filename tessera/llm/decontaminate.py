"""Find passages of test sets in a corpus by a Wu-Manber search for many word runs at once.

Every run of ``window`` consecutive words of a test item is a string to look for.  A shift table over
pairs of words says how far the search may jump when it meets a pair, so most positions of a text are
never looked at.  Where it says 0, the pair ends some test string: its bucket lists those strings by
their first words too, and a word by word comparison decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

#: Bytes that end a word become spaces and A-Z become a-z; digits, a-z and everything beyond ASCII stay.
LETTERS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
FOUND = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("words", pa.int64())]))),
                   ("items", pa.list_(pa.string()))])
FOUND_DDL = "struct<n_words:bigint,spans:array<struct<first:bigint,words:bigint>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    """The lower-case words of a UTF-8 text."""
    return (text or b"").translate(LETTERS).split()


class TestString(NamedTuple):
    words: list[bytes]
    items: Sequence[str]


class Tables:
    """Shift table and buckets of test strings that all have ``length`` words."""

    def __init__(self, length: int, strings: Iterable[TestString]):
        self.length, self.block = length, min(2, length)
        self.furthest = length - self.block + 1
        self.shifts: dict[tuple, int] = {}
        self.buckets: dict[tuple, dict[tuple, list[TestString]]] = defaultdict(lambda: defaultdict(list))
        for string in strings:
            for end in range(self.block, length + 1):
                pair = tuple(string.words[end - self.block:end])
                self.shifts[pair] = min(self.shifts.get(pair, self.furthest), length - end)
            self.buckets[pair][tuple(string.words[:self.block])].append(string)

    def search(self, words: list[bytes]) -> Iterable[tuple[int, TestString]]:
        """Every occurrence as (first word, test string), from left to right."""
        at = self.length
        while at <= len(words):
            pair = tuple(words[at - self.block:at])
            shift = self.shifts.get(pair, self.furthest)
            if not shift:
                first = at - self.length
                for string in self.buckets[pair].get(tuple(words[first:first + self.block]), ()):
                    if words[first:at] == string.words:
                        yield first, string
            at += shift or 1


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping or touching (first, end) spans as one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _search_column(text: Column, found: Column, strings: dict[str, Sequence[str]]) -> Column:
    """What ``text`` holds of ``strings`` (test string: its items), added to what was ``found`` earlier."""
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        by_length = defaultdict(list)
        for string, items in strings.items():
            words = string.encode().split(b" ")
            by_length[len(words)].append(TestString(words, items))
        tables = [Tables(length, some) for length, some in by_length.items()]
        rows = []
        for text, known in zip(texts.cast(pa.binary()), earlier.to_pylist()):
            words = words_of(text.as_py())
            spans = [(s["first"], s["first"] + s["words"]) for s in known["spans"]] if known else []
            items = set(known["items"]) if known else set()
            for table in tables:
                for first, string in table.search(words):
                    spans.append((first, first + table.length))
                    items.update(string.items)
            rows.append({"n_words": len(words), "items": sorted(items),
                         "spans": [{"first": a, "words": b - a} for a, b in joined(spans)]})
        return pa.array(rows, FOUND)
    return F.arrow_udf(search, FOUND_DDL)(text, found)


def test_strings(benchmark: DataFrame, window: int, item_col: str, text_col: str) -> DataFrame:
    """Distinct word runs of ``benchmark`` as ``string`` with the ``items`` that hold each."""
    def runs(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py())
            size = min(window, len(words))
            out.append([b" ".join(words[i:i + size]).decode() for i in range(len(words) - size + 1)] if size else [])
        return pa.array(out, pa.list_(pa.string()))
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"),
                            F.explode(F.arrow_udf(runs, "array<string>")(text_col)).alias("string"))
    return rows.groupBy("string").agg(F.collect_set("item").alias("items"))


def mark_test_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", strings_at_once: int = 500_000) -> DataFrame:
    """``documents`` with the struct ``test_passages``: ``n_words``, the ``spans`` of words that lie in an
    occurrence of a test string, and the ``items`` whose strings occur, as sorted text.

    An item with fewer than ``window`` words is one string; one without words is never found.  Null texts have no
    words.  An item without an id still marks words but is not named.  Repeated rows are marked alike, and texts of
    any length are searched whole.  An input column called ``test_passages`` is replaced.  An empty
    benchmark marks nothing.

    Workers hold at most about ``strings_at_once`` test strings.  Larger test sets are dealt by a hash
    and searched in as many passes over the corpus.
    """
    spark = documents.sparkSession
    strings = stored(test_strings(benchmark, window, item_col, item_text_col), "test-strings")
    passes = max(1, -(-strings.count() // strings_at_once))
    out = documents.withColumn("test_passages", F.lit(None).cast(FOUND_DDL))
    for k in range(passes):
        part = strings.where(F.pmod(F.xxhash64("string"), F.lit(passes)) == k).collect()
        if k:
            out = stored(out, "searched")
        out = out.withColumn("test_passages", _search_column(
            F.col(text_col), F.col("test_passages"), {r["string"]: r["items"] for r in part}))
    return out


def contaminated_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How much of each document repeats ten or more consecutive words of a benchmark item."""
    marked = mark_test_passages(read_table(spark, input_dir, "documents").select("doc_id", "text"),
                                read_table(spark, input_dir, "benchmark"))
    found = marked.select("doc_id", "test_passages.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
