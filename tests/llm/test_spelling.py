"""Spelling variants against a comparison of all pairs of words."""

import random
import string

from tessera.llm import spelling


def distance_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def test_neighbours_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choice("abß") for _ in range(draw.randint(7, 9))) for _ in range(300)}
    # Made-up long words at the border of the walk and beyond it, and runs of one letter.
    long = ["".join(draw.choice(string.ascii_lowercase) for _ in range(spelling.LONGEST_WALK)), "q" * 5000]
    words |= {*long, long[0][:-1], long[0] + "x", "y" + long[0] + "x", long[0][:20] + "é" + long[0][21:], "q" * 5001, "q" * 5003}
    got = {tuple(r) for r in spelling.neighbours(spark.createDataFrame([(w,) for w in words], "word string")).collect()}
    assert got == {(a, b) for a in words for b in words if distance_one(a, b)}


def test_forms_follow_the_most_frequent_near_word(spark):
    rows = [("example", 1000), ("exmple", 1), ("exampel", 3), ("exampe", 20), ("exampxe", 2), ("examples", 1000),
            ("examplez", 100), ("lonely!", 5)]
    by = {r["word"]: r for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert len(by) == len(rows)
    assert by["exampe"]["form"] == "example" and by["exampe"]["form_n"] == 1000
    assert by["exampel"]["form"] is None and by["exampel"]["root"] == "exampel" and by["exampel"]["n_near"] == 1
    assert by["exampxe"]["form"] == "example"
    assert by["examples"]["form"] is None and by["examplez"]["form"] == "example"  # tie of 1000: the smaller word
    assert by["lonely!"]["n_near"] == 0 and by["lonely!"]["form_n"] is None


def test_words_of_null_empty_and_long_texts(spark):
    texts = [(1, None, 0), (2, "", 0), (3, "Straße ABCDEFGH abcdefgh short", 0), (4, "Ab" * 200_000, 0)]
    runs = spelling.word_runs(spark.createDataFrame(texts, "doc_id long, text string, word int"))
    counts = {r["word"]: r["n"] for r in spelling.counted_words(runs, least_count=1).collect()}
    assert counts == {"abcdefgh": 2, "ab" * 200_000: 1}
    assert spelling.spelling_forms(spelling.counted_words(runs.limit(0))).count() == 0
