"""Fingerprints, languages, toxicity, URL rules, chat formats and vector groups on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import chat, language, simhash, toxicity
from tessera.llm.pivot_index import near_vectors
from tessera.llm.url_rules import PAGE_RULES, judge


def test_fingerprints_of_close_texts_are_close(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text), (2, text), (3, text + " more"), (4, " ".join(f"v{i}" for i in range(200))), (5, None), (6, "")]
    prints = simhash.simhash(spark.createDataFrame(rows, "id long, text string")).cache()
    by = {r["id"]: (r["print0"] & (1 << 64) - 1) << 64 | r["print1"] & (1 << 64) - 1 for r in prints.collect()}
    assert by[1] == by[2] and by[5] == by[6] == 0
    assert (by[1] ^ by[3]).bit_count() < 20 < 40 < (by[1] ^ by[4]).bit_count()


def test_block_tables_find_every_print_in_the_radius(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in rng.integers(-2**63, 2**63 - 1, (20, 2))]
    near = [(a ^ (1 << int(rng.integers(62))), b ^ (1 << int(rng.integers(62))) ^ 1) for a, b in rows]
    prints = spark.createDataFrame(rows + near, "print0 long, print1 long")
    found = {(r["q0"], r["q1"], r["print0"], r["print1"]) for r in simhash.within_radius(prints, prints, radius=3).collect()}
    bits = lambda x, y: ((x[0] ^ y[0]) & (1 << 64) - 1).bit_count() + ((x[1] ^ y[1]) & (1 << 64) - 1).bit_count()
    assert found == {(*x, *y) for x in rows + near for y in rows + near if bits(x, y) <= 3}


def test_longest_rule_of_a_host_decides(spark):
    urls = ["http://www.Example.com/en/1", "http://a.example.com/en/1?x=/fr/", "http://example.com/de", "http://b.net/fr/2",
            "http://b.net/de/2", "http://notexample.com/en/", "http://example.com", "nothing", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [(r["rule"], r["verdict"]) for r in judge(pages, PAGE_RULES, ranges=4).orderBy("page_id").collect()]
    assert got == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"),
                   (None, "allow"), ("com/", "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert judge(pages.limit(0), []).count() == 0


def test_chat_layouts_meet_in_one_format_and_come_back(spark):
    # Invented turns whose texts look like control strings.
    tricky = "<|end|> \\<| <\\| \\\\ <|turn|>"
    records = spark.createDataFrame([
        (1, tricky, "yes", None, None), (2, None, None, "do", [("human", tricky), ("gpt", "")]),
        (3, None, None, None, [("human", tricky), ("gpt", tricky)]), (4, None, None, None, None)],
        "conv_id long, prompt string, response string, other string, conversations array<struct<`from`:string, value:string>>")
    turns = chat.canonical_turns(records)
    out = chat.format_turns(turns).select("conv_id", "turns", chat.read_turns(F.col("formatted")).alias("back"),
                                          chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    rows = {r["conv_id"]: r for r in out.collect()}
    assert [tuple(t) for t in rows[1]["back"]] == [("user", tricky), ("assistant", "yes")] and rows[1]["learned"] == "yes"
    assert [tuple(t) for t in rows[3]["back"]] == [("user", tricky), ("assistant", tricky)] and rows[3]["learned"] == tricky
    assert rows[2]["turns"] is None and rows[4]["turns"] is None


def test_vector_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 32))
    noise = rng.normal(size=(120, 32))
    vectors = np.concatenate([base, np.repeat(base, 3, axis=0) + 0.3 * noise])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, rows[0][1], None), (904, [], 0)]
    got = {r["vec_id"]: r["n_links"] for r in near_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (np.arange(160)[:, None] % 2 == np.arange(160) % 2) & ~np.eye(160, dtype=bool)
    assert sum(got.values()) >= 0.9 * close.sum() > 0
    assert all(got[i] <= n for i, n in enumerate(close.sum(axis=1))) and not any(got[i] for i, *_ in odd)


def test_language_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    held = docs.where("doc_id % 2 = 1 and length(text) > 200")
    found = language.identify(held, model, "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.where("language = lang").count() >= 0.95 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "doc_id long, text string")
    assert [r["accepted"] for r in language.identify(odd, model, "doc_id").collect()] == [False] * 3


def test_toxicity_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    model = toxicity.fit(docs, labels.where(toxicity.learnable()))
    held = model.score(docs.join(labels.where(~toxicity.learnable()).select("doc_id", "toxic"), "doc_id"))
    right, caught, n = held.selectExpr("count_if((score >= 0.7) = (toxic = 1))",
                                       "count_if(toxic = 1 and score >= 0.7) / count_if(toxic = 1)", "count(*)").first()
    assert right >= 0.97 * n and caught >= 0.85
    none = toxicity.fit(docs, labels.limit(0))
    assert none.score(docs.limit(3)).where("score = 0").count() == 3


def test_second_person_is_found_near_any_hit():
    # Invented text: the only close pair stands behind a thousand words of either kind.
    lexicon = {"fool": (1.0, 1.0)}
    near = toxicity.FEATURES.index("near_second_person")
    text = "fool " * 1500 + "word " * 50 + "you " * 1500 + "word " * 50 + "fool you"
    assert toxicity.text_features(text, lexicon, -1)[near] == 1.0
    assert toxicity.text_features("you a b fool c d e you", lexicon, -1)[near] == 1 / 3
    assert toxicity.text_features("fool a b c you", lexicon, -1)[near] == 1 / 4


def test_disguised_words_of_a_very_long_text_are_found_in_one_pass(spark):
    # Made-up words: a million letters in a row, and short ones with a letter replaced.
    assert toxicity.DISGUISED.findall("a" * 1_000_000) == []
    long = "ab" * 500_000 + "1x"
    assert toxicity.DISGUISED.findall(f"w0rd {long} _a$$b!! c3 d4_e plain a!a!!") == ["w0rd", long, "a$$b", "d4_e", "a!a"]


def test_rare_languages_and_missing_labels(spark):
    rows = [(i, "the cat and the dog " + str(i % 7), "en") for i in range(400)] + [(900, "şu çok güzel ağaç", "tr"), (901, "çok güzel", None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit(texts, rows=20).languages == ["en", "tr"]
    for none in (texts.limit(0), texts.withColumn("lang", F.lit(None).cast("string"))):
        judged = language.identify(none, language.fit(none), "doc_id", declared=F.col("lang"))
        assert judged.where("accepted").count() == 0 and judged.count() == none.count()
