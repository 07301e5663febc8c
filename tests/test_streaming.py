"""Streaming jobs over a feed that arrives in several files, stopped and resumed between them."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerwatch.plans import jobs
from ledgerwatch.streaming import jobs as streaming
from tests.compare import diff, spark_rows

STATIC_TABLES = ("bank_users", "mcc_codes", "country_codes")


def _split_feed(source: str, target: str, table: str, parts: int) -> list[str]:
    """Write ``table`` of ``source`` as ``parts`` files in arrival order; returns their paths."""
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    size = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"{table}_{i:03d}.parquet")
        pq.write_table(rows.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture()
def arriving_feed(folder_odd):
    """A delivery folder whose transaction files are published one by one."""
    staging = tempfile.mkdtemp(prefix="feed-staging-")
    live = tempfile.mkdtemp(prefix="feed-live-")
    for table in STATIC_TABLES:
        shutil.copy(os.path.join(folder_odd, f"{table}.parquet"), live)
    files = _split_feed(folder_odd, staging, "bank_transactions", 3)
    for table in ("txn_state_updates", "fraud_reports"):
        for path in _split_feed(folder_odd, staging, table, 2):
            shutil.copy(path, live)

    def publish(index: int) -> None:
        shutil.copy(files[index], live)

    return live, publish


def test_rerun_without_new_files_changes_nothing(spark, arriving_feed):
    live, publish = arriving_feed
    for i in range(3):
        publish(i)
    first = spark_rows(streaming.stream_ingest_transactions_job(spark, live))
    again = spark_rows(streaming.stream_ingest_transactions_job(spark, live))
    assert diff(first, again) is None
    assert sum(first[1].values()) == jobs.ingest_transactions_job(spark, live).count()


def test_new_store_root_starts_streams_from_the_first_file(spark, arriving_feed):
    """A checkpoint belongs to the store it was written with: pointing the session at a new
    store root must not resume the old store's progress and leave the new store empty."""
    live, publish = arriving_feed
    for i in range(3):
        publish(i)
    first = spark_rows(streaming.stream_ingest_transactions_job(spark, live))
    key = "spark.ledgerwatch.store.root"
    old_root = spark.conf.get(key)
    spark.conf.set(key, tempfile.mkdtemp(prefix="second-store-"))
    try:
        again = spark_rows(streaming.stream_ingest_transactions_job(spark, live))
    finally:
        spark.conf.set(key, old_root)
    assert diff(first, again) is None
