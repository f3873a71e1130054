"""Sharding, mixing and packing: every row gets exactly one place, and sizes come out as promised."""

import os
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
from tessera.llm import mixing, packing
from tessera.llm.sharding import shard

SCHEMA = "doc_id long, text string, source string, size string"


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts: a third are copies of one text, and one row is repeated.
    rows = [(i, "copy " * 20 if i % 3 == 0 else f"text {i} " * (i % 37), "big" if i % 3 else None, "x") for i in range(600)]
    rows += [(600, None, "small", None), (601, "", "small", None), (1, "text 1 ", "big", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_their_slots_have_no_gaps(docs):
    placed = shard(docs, 5).collect()
    assert Counter(r["doc_id"] for r in placed) == Counter(r["doc_id"] for r in docs.collect())
    by = defaultdict(list)
    for r in placed:
        by[r["shard"]].append(r)
    sizes = [sum(r["size"] for r in rows) for rows in by.values()]
    assert len(by) == 5 and max(sizes) - min(sizes) < 0.1 * max(sizes)
    assert all(sorted(r["slot"] for r in rows) == list(range(len(rows))) for rows in by.values())
    assert shard(docs.limit(0), 5).count() == 0


def test_copies_share_a_shard_unless_there_are_too_many(spark):
    # Invented texts: pairs of copies, and one text with so many copies that they fill several shards.
    rows = [(i, f"pair {i // 2} " * (1 + i // 2 % 50)) for i in range(4000)] + [(9000 + i, "many " * 30) for i in range(6000)]
    placed = shard(spark.createDataFrame(rows, "doc_id long, text string"), 12).collect()
    shards, sizes = defaultdict(set), Counter()
    text = dict(rows)
    for r in placed:
        shards[text[r["doc_id"]]].add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert len(shards.pop("many " * 30)) > 3 and all(len(s) == 1 for s in shards.values())
    assert max(sizes.values()) - min(sizes.values()) < 1500


def test_no_source_is_a_block_from_its_weight():
    few = {"a": 5, "b": 2.5, "c": 0.01}
    skewed = {"hot": 0.2029, **{f"s{i}": 0.7971 / 19 for i in range(19)}}
    for weights, slots in ((few, 2000), (skewed, 20_000)):
        shares = np.array(list(weights.values())) / sum(weights.values())
        seen = np.zeros(len(shares))
        for at, (i, k, release, deadline, slot) in enumerate(islice(mixing.schedule(list(weights.values()), [slots] * len(shares)), slots)):
            assert slot == at and release <= slot < deadline and k == seen[i]
            seen[i] += 1
            assert np.abs(seen - shares * (slot + 1)).max() < 1


def test_many_sources_keep_their_weights(spark):
    # Invented texts: one large source among 12,000 of one document each.
    rows = [(i, "x" * 100, "hot") for i in range(2000)] + [(2000 + i, "x" * 50, f"host{i}") for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = {f"host{i}": 1.0 for i in range(12_000)} | {"hot": 4000.0}
    placed = mixing.mix(docs, weights, block_bytes=100).collect()
    hot = [r["slot"] for r in placed if r["source"] == "hot"]
    assert len(placed) == 14_000 and len(hot) == 2000
    assert all(abs(sum(s < end for s in hot) - end / 4) < 1 for end in (100, 1000, 5000))


def test_mixture_places_every_row(docs):
    placed = mixing.mix(docs, {"": 1, "big": 2, "small": 1}, block_bytes=500).collect()
    assert len(placed) == docs.count()
    assert len({(r["slot"], r["source"], r["block"]) for r in placed}) == len({r["slot"] for r in placed})
    assert mixing.in_mixed_order(docs, {"": 1, "big": 2, "small": 1}).count() == docs.count()
    with pytest.raises(Exception, match="no weight for source"):
        mixing.mix(docs, {"big": 1}).collect()


def test_patterns_cover_every_piece_within_the_room():
    counts = {1: 40, 7: 31, 50: 9, 64: 2, 33: 12}
    covered = Counter()
    for pattern, times in packing.cutting_plan(counts, 64):
        assert sum(size * n for size, n in pattern.items()) <= 64
        covered.update({size: n * times for size, n in pattern.items()})
    assert covered == counts and packing.cutting_plan({}, 64) == []


def test_packed_pieces_hold_all_ids_once(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select("doc_id", "text").distinct()
    tokenizer = Tokenizer.from_file(path)
    lengths = {r["doc_id"]: len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in texts.collect()}
    rows = packing.pack_documents(texts, path, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for held, ends in ((pieces, lengths), (sequences, None)):
        for key, parts in held.items():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at == ends[key] if ends else at <= 64
    assert pieces.keys() == lengths.keys()


def test_remembered_ids_equal_the_tokenizers():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = packing.WordIds(file.read())
    # Invented texts with marks, signs and letters that change their length in lower case.
    for text in ("Abc, abc. ABC", "İx, ΑΣ. a,b. 'S. don't.", "<|endoftext|> x<|endoftext|>", "ok... !!,", " \t x\n\n",
                 "\x01 a\x01b", "ÅB. ﬁ. ŉ, 12. 3,", ""):
        ids = np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert next(encode([text])) == ids
