import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm.sharding import document_shards_job, jump_shard, shard_rows
from tests.llm import odd


def test_adding_a_shard_moves_rows_only_into_it(spark):
    counts = (1, 2, 3, 8, 9, 10, 100, 101)
    rows = spark.range(20_000).select("id", *[jump_shard(F.col("id"), n).alias(f"s{n}") for n in counts]).collect()
    for n in counts:
        sizes = Counter(r[f"s{n}"] for r in rows)
        assert set(sizes) == set(range(n))
        assert max(sizes.values()) < 1.6 * len(rows) / n
    for n in (1, 2, 8, 9, 100):
        assert all(r[f"s{n + 1}"] in (r[f"s{n}"], n) for r in rows)


def test_slots_are_gapless_with_null_and_repeated_keys(spark):
    docs = odd.documents(spark, [None, "", "a", "b", "a"]).withColumn("slot", F.lit("clashing name"))
    docs = docs.union(docs)
    placed = shard_rows(docs, "doc_id", 3)
    assert placed.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    slots, shard_of = defaultdict(list), defaultdict(set)
    for r in placed.collect():
        slots[r["shard"]].append(r["slot"])
        shard_of[r["doc_id"]].add(r["shard"])
    assert sum(map(len, slots.values())) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shard_of.values())
    assert shard_rows(docs.limit(0), "doc_id", 3).count() == 0


def test_refuses_no_shards():
    with pytest.raises(ValueError):
        jump_shard(None, 0)


def test_every_document_has_a_place(spark):
    rows = document_shards_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(r["size"] for r in rows) == sorted(len(t.encode()) + 1 for t in odd.sample_texts(spark))
