import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import near_duplicates
from ledgerwatch.llm.near_duplicates import CommonBlocks, band_blocks, most_different, similar_groups, sketch_blocks, sketch_documents, without_near_duplicates
from tests.llm import odd

LOWER = {c: c + 32 for c in range(65, 91)}


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def brute_force(rows, n, percent):
    """Compare all pairs and merge what is similar."""
    sets = [(doc, shingle_set(text, n)) for doc, text in rows]
    root = {doc: doc for doc, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if s and t and 100 * len(s & t) >= percent * len(s | t):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(s), find(doc)) for doc, s in sets}


def edited_copies(seed):
    """Made-up texts with copies that differ in more and more words."""
    draw = random.Random(seed)
    word = lambda: draw.choice("abcdefghij") + str(draw.randrange(300))
    texts = []
    for size in (1, 2, 3, 4, 5, 9, 10, 11, 20, 31, 32, 33, 60, 130, 400, 900):
        base = [word() for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 14):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = word()
            texts.append(" ".join(copy[draw.randrange(3) :] if draw.random() < 0.3 else copy))
    draw.shuffle(texts)
    return texts


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_match_a_comparison_of_all_pairs(spark, n, percent):
    texts = [*edited_copies(n), None, "", " \t\r\n", " ", "One TWO", "one\x0btwo", "ÉTÉ", "été", "x " * 5000, "x " * 9000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r[0]: (r[1], r[2]) for r in similar_groups(docs, n, percent).collect()}
    assert got == brute_force(list(enumerate(texts)), n, percent)


def test_sample_documents(spark):
    docs = odd.sample(spark, "documents")
    rows = [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]
    assert {r[0]: (r[1], r[2]) for r in similar_groups(docs, 4, 85).collect()} == brute_force(rows, 4, 85)


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_PART_SHINGLES", 300)
    texts = edited_copies(11)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r[0]: (r[1], r[2]) for r in similar_groups(docs, 4, 85).collect()} == brute_force(list(enumerate(texts)), 4, 85)


def test_similar_sets_share_a_block():
    draw = np.random.default_rng(5)
    for size in [*range(5, 80), 127, 128, 150, 151, 1000, 5000]:
        for _ in range(20):
            base = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
            drop = draw.integers(0, near_duplicates.most_different(len(base), 85) + 1)
            other = np.unique(np.concatenate([draw.permutation(base)[drop // 2 :], draw.integers(0, 1 << 64, drop - drop // 2, np.uint64)]))
            shared = len(np.intersect1d(base, other))
            if len(base) != shared or len(other) != shared:
                if 100 * shared >= 85 * (len(base) + len(other) - shared):
                    assert len(np.intersect1d(near_duplicates.sketch_blocks(base, 85), near_duplicates.sketch_blocks(other, 85)))


def test_filter_keeps_one_row_of_each_group(spark):
    copy = " ".join(map(str, range(50)))
    docs = odd.documents(spark, [copy, copy + " end", None, "", "", "other text", copy])
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect() if r["doc_id"] is not None) == [0, 2, 3, 4, 5]
    assert left.filter("doc_id is null").count() == 1
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_ids_do_not_hide_other_texts(spark):
    copy = " ".join(map(str, range(50)))
    rows = [(7, "one text"), (7, "quite another text"), (7, "one text"), (7, copy), (3, copy + " end"), (3, None), (3, None), (None, copy)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("k"))
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, left.select("doc_id", "text").collect())) == sorted(
        map(str, spark.createDataFrame([rows[0], rows[1], rows[4], rows[5], rows[7]], "doc_id long, text string").collect())
    )


def test_small_sets_meet_only_if_similar():
    """Random sets of 6 to 11 shingles share no key; a set shares one with itself less a shingle."""
    draw = np.random.default_rng(8)
    seen = {}
    for n in range(20_000):
        grams = np.unique(draw.integers(0, 1 << 63, 6 + n % 6, np.int64).view(np.uint64))
        keys = set(sketch_blocks(grams, 85).tolist())
        assert not any(k in seen for k in keys)
        seen.update(dict.fromkeys(keys, n))
        if n % 50 == 0 and len(grams) > 6:
            assert keys & set(sketch_blocks(np.delete(grams, n % len(grams)), 85).tolist())
    for percent in (80, 85, 90):
        for size in range(4, 60):
            grams = np.unique(draw.integers(0, 1 << 63, size, np.int64).view(np.uint64))
            if most_different(size - 1, percent) >= 1:
                assert set(sketch_blocks(grams, percent).tolist()) & set(sketch_blocks(grams[1:], percent).tolist())


def test_texts_that_quote_one_passage_share_no_block(spark):
    """Made-up texts, each with the same passage, are not even candidates for each other."""
    draw = random.Random(3)
    passage = " ".join(f"quoted{i}" for i in range(45))
    rows = [(i, " ".join(f"w{draw.randrange(10**9)}" for _ in range(100)) + " " + passage) for i in range(600)]
    blocks = sketch_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).select(F.explode("blocks").alias("block"))
    assert blocks.groupBy("block").count().filter("count > 1").count() == 0


def test_similar_sets_share_a_block_whatever_is_common():
    draw = np.random.default_rng(6)
    for size in [*range(12, 80, 5), 127, 128, 150, 1000]:
        for _ in range(20):
            base = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
            drop = most_different(len(base), 80)
            other = np.delete(base, draw.permutation(len(base))[: len(base) // 5])
            assert drop >= len(base) - len(other)
            keys = np.unique(np.concatenate([k for s in (base, other) for k, _ in band_blocks(s, 80)] or [np.empty(0, np.int64)]))
            keys = keys[draw.random(len(keys)) < 0.6]
            common = CommonBlocks(keys, draw.integers(2, 50, len(keys)))
            assert len(np.intersect1d(sketch_blocks(base, 80, common), sketch_blocks(other, 80, common)))
