"""Filter interactions and test-set searches against plain versions on small made-up rows."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from tessera.llm.decontaminate import mark_test_passages
from tessera.llm.filter_audit import earlier_copies, failing_ids, interactions


def test_every_order_equals_its_filters_applied_one_by_one(spark):
    draw = random.Random(2)
    names = "PQR"
    rows = [(i // 2 if i < 20 else i, draw.choice(["x", "y", None]), draw.random() < 0.4,
             "".join(n for n in names if draw.random() < 0.4)) for i in range(80)]
    rows += [(None, "x", None, "P")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, good boolean, fails string")
    failing = failing_ids(docs, {n: F.col("fails").contains(n) for n in names}, ["doc_id", "fails"])
    got = {(r["part"], r["filter_order"], r["step"]): r
           for r in interactions(docs, failing, ["doc_id", "fails"], label_cols=["good"]).collect()}
    assert len(got) == 3 * 6 * 3
    removed_in_all = {}
    for part in ("x", "y", ""):
        for order in permutations(names):
            left = [r for r in rows if (r[1] or "") == part]
            everything = left
            for i, name in enumerate(order):
                gone = [r for r in left if name in r[3]]
                left = [r for r in left if name not in r[3]]
                row = got[part, "".join(order), i + 1]
                assert (row["kept"], row["removed"], row["good_lost"]) == (len(left), len(gone), sum(bool(r[2]) for r in gone))
                assert row["redundant"] == sum(name in r[3] for r in everything) - len(gone)
                assert row["unique_fails"] == sum(r[3] == name for r in everything)
                removed_in_all[part, name] = removed_in_all.get((part, name), 0) + len(gone)
    assert all(r["shapley"] == removed_in_all[r["part"], r["filter_order"][r["step"] - 1]] for r in got.values())
    assert interactions(docs.limit(0), failing, ["doc_id", "fails"], label_cols=["good"]).count() == 0


def test_a_copy_fails_only_after_a_smaller_id(spark):
    rows = spark.createDataFrame([(3, "a"), (1, "a"), (1, "a"), (2, "b"), (None, "a")], "doc_id long, k string")
    assert [tuple(r) for r in earlier_copies(rows, "k", "doc_id").collect()] == [(3, "a")]


def test_marked_words_equal_a_comparison_at_every_position(spark):
    draw = random.Random(4)
    text = lambda n: draw.choice(" -\né ".split(" ") + [" "]).join(draw.choice(["Ab", "b", "c1", "É", "ß"]) for _ in range(n))
    docs = [(i, text(draw.randint(0, 60)), "z") for i in range(60)] + [(60, None, "z"), (61, "", "z"), (62, "x " * 300_000 + "q w e r", "z")]
    items = [(i, text(draw.randint(0, 9))) for i in range(25)] + [(25, "Q w, e"), (26, None), (26, "no such words here"), (None, "w E r")]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bench = spark.createDataFrame(items, "item_id long, text string")
    documents = spark.createDataFrame(docs, "doc_id long, text string, test_passages string")
    for at_once in (1000, 20):
        got = {r["doc_id"]: r["test_passages"] for r in mark_test_passages(documents, bench, 4, strings_at_once=at_once).collect()}
        for i, t, _ in docs:
            w, hit, found = words(t), set(), set()
            for item, test in items:
                tw = words(test)
                size = min(4, len(tw))
                for run in {tuple(tw[k:k + size]) for k in range(len(tw) - size + 1)} if size else ():
                    for at in range(len(w) - size + 1) if i != 62 else range(300_000, len(w) - size + 1):
                        if tuple(w[at:at + size]) == run:
                            hit.update(range(at, at + size))
                            found |= {str(item)} if item is not None else set()
            assert got[i]["n_words"] == len(w) and got[i]["items"] == sorted(found)
            assert sorted(x for s in got[i]["spans"] for x in range(s["first"], s["first"] + s["words"])) == sorted(hit)
    assert all(not r["test_passages"]["spans"] for r in mark_test_passages(documents, bench.limit(0), 4).collect())
