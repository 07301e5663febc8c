import re

import pytest

from ledgerwatch.llm.decontaminate import contamination, without_benchmark_passages
from tests.llm import odd

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items, window=10):
    """Look for every window at every place of every text."""
    grams = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            grams.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(g) for g in grams}:
            for i in range(len(w) - size + 1):
                if (g := tuple(w[i : i + size])) in grams:
                    hit.update(range(i, i + size))
                    found |= grams[g]
        out.append((len(w), len(hit), sorted(found)))
    return out


ITEMS = [(1, "One two three four five six seven eight nine ten eleven twelve"), (2, "Ünï code!"), (30, None), (4, "... ---"), (3, "five SIX seven eight nine ten eleven twelve 13 14"), (1, "rare-phrase here")]


def test_matches_a_brute_force_search(spark):
    texts = [
        None,
        "",
        "!!!",
        "one two three four five six seven eight nine ten",
        "start, one two three four five six seven eight nine ten eleven twelve 13 14 end",
        "ünï code ünï code and Ünï  code. rare phrase here",
        "ÜNÏ code",  # only A-Z change case
        "one two three four five six seven eight nine",
        "one two one two three four five six seven eight nine ten one two three four five six seven eight nine ten",
        "filler " * 3000 + "rare phrase here",
    ]
    docs = odd.documents(spark, texts)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = sorted(((r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(docs, items).collect()), key=str)
    assert got == sorted(brute_force([*texts, texts[-1], "a row without an id"], ITEMS), key=str)


def test_matches_brute_force_on_sample_documents(spark):
    docs, items = odd.sample(spark, "documents"), odd.sample(spark, "benchmark")
    rows = docs.select("doc_id", "text").collect()
    expected = brute_force([r["text"] for r in rows], [tuple(r) for r in items.select("item_id", "text").collect()])
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in contamination(docs, items).collect()}
    assert got == {r["doc_id"]: e for r, e in zip(rows, expected)}
    assert any(e[1] for e in expected)


def test_nothing_needs_a_broadcast(spark, monkeypatch):
    """The same search with every join shuffled."""
    monkeypatch.setattr("ledgerwatch.llm.common.BROADCAST_ROWS", -1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        test_matches_a_brute_force_search(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_shuffled_words_match_in_proximity_only(spark):
    docs = odd.documents(spark, ["ten nine eight seven six five four three two one"])
    items = spark.createDataFrame([(7, "one two three four five six seven eight nine ten")], "item_id long, text string")
    rows = contamination(docs, items).filter("doc_id = 0").collect()
    assert {(r["n_hit"], tuple(r["item_ids"]), tuple(r["near_item_ids"])) for r in rows} == {(0, (), ("7",))}


@pytest.mark.parametrize("texts", [[], ["clean words only", "one two three four five six seven eight nine ten"]])
def test_filter_keeps_clean_rows_and_columns(spark, texts):
    docs = odd.documents(spark, texts)
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    left = without_benchmark_passages(docs, items)
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == (["a row without an id", "clean words only"] if texts else [])
