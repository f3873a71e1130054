"""Group spelling variants: words that differ by one letter, found by walking a trie held in a table.

Of two words one edit apart, either the first or the last half of one stands unchanged in the other.  Each word is
therefore walked twice, forwards and backwards, from the trie node of its unchanged half.  States
(word, position, node, edits) are joined with the trie's edges level by level; a state that has used one edit at the
word's end has reached a neighbour.  Lost letters and replacements by a later letter are walked,
their mirror images follow.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import stored

#: Words with more letters are compared by hashes of themselves with one letter left out.
LONGEST_WALK = 32
#: Modulus and base of those hashes.
PRIME, BASE = (1 << 61) - 1, 1_000_003


def word_runs(documents: DataFrame, letters: str = r"A-Za-zÀ-ÿ", least: int = 7, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Every maximal run of at least ``least`` ``letters`` as ``(id_col, word)``, with A-Z in lower case.

    Null and empty texts have no runs.
    """
    low = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select(id_col, F.explode(F.regexp_extract_all(low, F.lit(f"[{letters}]{{{least},}}"), 0)).alias("word"))


def counted_words(words: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Distinct words of ``words(word)`` with their count ``n``; short and rare ones are left out."""
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def trie_edges(searched: DataFrame) -> DataFrame:
    """Distinct trie edges ``(node, letter, child)`` below the middle of the ``searched`` letters.

    A node is named by the letters that lead to it.  A word's end is an edge without a letter."""
    depth = F.explode(F.expr("sequence(int((length(word) + 1) div 2), length(word))")).alias("depth")
    return searched.select("word", depth).selectExpr(
        "substring(word, 1, depth) node", "substring(word, depth + 1, 1) letter", "substring(word, 1, depth + 1) child").distinct()


def walk(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near)`` one edit apart, each in one direction, for words of 2 to ``LONGEST_WALK`` letters."""
    # A mark in front keeps the forward and the backward words apart in one trie.
    searched = stored(words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word"))))
                                   .alias("word")), "searched-words")
    edges = stored(trie_edges(searched), "trie-edges")
    longest = searched.agg(F.max(F.length("word"))).first()[0] or 0
    states = searched.selectExpr("word", "int((length(word) + 1) div 2) position",
                                 "substring(word, 1, int((length(word) + 1) div 2)) node", "0 edits")
    replaced, lost = "edits = 0 and here <> '' and letter > here", "edits = 0 and here not in ('', after) and letter = after"
    moves = F.array_compact(F.array(*[
        F.when(F.expr(allowed), F.expr(f"struct(position + {letters} position, {edits} edits)"))
        for allowed, letters, edits in (("letter = here", 1, "edits"), (replaced, 1, "1"), (lost, 2, "1"))]))
    reached = []
    for _ in range(longest - longest // 2 + 1):
        ahead = states.where("position <= length(word)").selectExpr(
            "*", "substring(word, position + 1, 1) here", "substring(word, position + 2, 1) after")
        steps = ahead.join(edges, "node").where(f"letter = here or {replaced} or {lost}")
        states = stored(steps.select("word", F.col("child").alias("node"), F.inline(moves)), "trie-states")
        reached.append(states.where("edits = 1 and position > length(word)").select("word", F.col("node").alias("near")))
    out = reached[0]
    for more in reached[1:]:
        out = out.union(more)

    def plain(c: str) -> Column:
        letters = F.expr(f"substring({c}, 2)")
        return F.when(F.col(c).startswith(">"), letters).otherwise(F.reverse(letters)).alias(c)
    return out.select(plain("word"), plain("near"))


def left_out(word: str) -> list[int]:
    """Hashes of a word as it is and with each of its letters left out."""
    before, power = [0], [1]
    for letter in word:
        before.append((before[-1] * BASE + ord(letter)) % PRIME)
        power.append(power[-1] * BASE % PRIME)
    whole, n = before[-1], len(word)
    return [whole, *{(before[i] * power[n - 1 - i] + whole - before[i + 1] * power[n - 1 - i]) % PRIME for i in range(n)}]


def long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``(word, near)`` one edit apart among few, very long words."""
    @F.pandas_udf("array<long>")
    def hashes(some: pd.Series) -> pd.Series:
        return some.map(left_out)
    words = stored(words.select(F.sha2("word", 256).alias("key"), "word", hashes("word").alias("hashes")), "long-words")
    each = words.select("key", F.explode("hashes").alias("hash"))
    pairs = each.toDF("a", "hash").join(each.toDF("b", "hash"), "hash").where("a < b").select("a", "b").distinct()
    full = pairs.join(words.select(F.col("key").alias("a"), "word"), "a").join(
        words.select(F.col("key").alias("b"), F.col("word").alias("near")), "b")
    return full.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near)`` of ``words`` that differ by one inserted, deleted or replaced code point, both ways round."""
    one_way = walk(words.where(F.length("word") <= LONGEST_WALK).select("word")).union(
        long_neighbours(words.where(F.length("word") >= LONGEST_WALK).select("word")))
    return one_way.union(one_way.select("near", "word")).distinct()


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """For each of ``words(word, n)``, distinct and not null: its likely right spelling.

    ``form`` is the most frequent near word (ties: the smallest) if it has at least ``ratio`` (above 1) times the
    word's ``n``, else null; ``form_n`` is its count and ``n_near`` the number of near words.  ``root`` follows
    forms to the last, and is the word itself without a form.  No words give no rows.
    """
    words = stored(words.select("word", "n"), "words")
    best = neighbours(words).join(words.toDF("near", "near_n"), "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    keeps = -F.col("best.less") >= ratio * F.col("n")
    out = stored(words.join(best, "word", "left").select(
        "word", F.when(keeps, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(keeps, -F.col("best.less")).alias("form_n")), "forms")
    # Counts grow with every step, so a chain of forms is short; each pass doubles the steps taken.
    ahead = out.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        ahead = stored(ahead.join(ahead.toDF("root", "__further"), "root", "left").select(
            "word", F.coalesce("__further", "root").alias("root"), F.col("__further").isNotNull().alias("moved")), "roots")
        moved = not ahead.where("moved").isEmpty()
        ahead = ahead.drop("moved")
    return out.join(ahead, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
