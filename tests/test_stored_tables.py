"""Jobs that change stored tables, over feeds that Spark wrote as folders of part files."""

import os

import pytest

from pyspark.sql import functions as F

from ledgerwatch.plans import ingest, jobs
from ledgerwatch.sources import tables
from ledgerwatch.sources.tables import TableStore
from ledgerwatch.streaming import jobs as streaming
from tests.compare import bag


@pytest.fixture(scope="module")
def part_files(spark, tmp_path_factory):
    """The odd rows again, each feed a folder of two part files."""
    source, target = os.path.join(os.environ["TEST_DATA_DIR"], "odd"), str(tmp_path_factory.mktemp("parts"))
    for table in ("bank_transactions", "bank_users", "txn_state_updates"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(2).write.parquet(f"{target}/{table}.parquet")
    return target


def test_streams_read_part_files(spark, part_files):
    clean = bag(jobs.ingest_transactions_job(spark, part_files).collect())
    assert clean and bag(streaming.stream_ingest_transactions_job(spark, part_files).collect()) == clean
    assert bag(streaming.incremental_transaction_ingest_job(spark, part_files).collect()) == clean


@pytest.mark.parametrize("job", [jobs.apply_state_updates_job, streaming.stream_apply_state_updates_job])
def test_updates_change_the_stored_transactions(spark, part_files, job):
    clean = jobs.ingest_transactions_job(spark, part_files)
    updates = spark.read.parquet(f"{part_files}/txn_state_updates.parquet")
    expected = bag(ingest.apply_state_updates(clean, ingest.latest_transaction_state(updates)).collect())
    assert expected != bag(clean.collect())
    job(spark, part_files)
    store = TableStore.for_input(spark, part_files)
    assert bag(store.read(jobs.TRANSACTIONS_TABLE).collect()) == expected
    unmatched = jobs.UNMATCHED_UPDATES_TABLE if job is jobs.apply_state_updates_job else streaming.STREAM_UNMATCHED
    known = {r[0] for r in clean.select("transaction_id").collect()}
    kept = store.read(unmatched)
    assert kept.columns == updates.columns
    assert {r["update_id"] for r in kept.collect()} == {r["update_id"] for r in updates.collect() if r["transaction_id"] not in known}


def test_a_batch_rewrites_only_the_days_it_changes(spark, tmp_path):
    """Made-up days: one is rewritten, the files of the others stay."""
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(40).select("id", F.timestamp_seconds(F.col("id") * 43_200).alias("at"))
    store.replace("days", rows, by_day="at")
    before = set(store._stored("days").inputFiles())
    store.rewrite_days("days", store.read("days", {3}).withColumn("id", -F.col("id")), "at")
    gone = before - set(store._stored("days").inputFiles())
    assert gone and all(f"{tables.DAY}=3/" in path for path in gone)
    assert sorted(r["id"] for r in store.read("days").collect()) == sorted([-6, -7, *(i for i in range(40) if i not in (6, 7))])


def test_commits_are_summed_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_SUMMED_COMMITS", 3)
    store = TableStore(spark, str(tmp_path))
    for n in range(10):
        store.append("log", spark.range(n, n + 1), batch_id=n)
    assert sorted(r["id"] for r in store.read("log").collect()) == list(range(10))
    assert store._state("log").commits < 3
    assert store.has_batch("log", 0) and store.has_batch("log", 9) and not store.has_batch("log", 10)
    store.replace("log", spark.range(2))
    assert store.read("log").count() == 2 and store.has_batch("log", 9)
