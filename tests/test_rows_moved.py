"""Jobs over all transactions read and shuffle them as few times as they can."""

import pytest
from pyspark.sql import functions as F

from ledgerwatch.plans import backtest, returns
from ledgerwatch.plans.ingest import ingest_transactions
from ledgerwatch.sources.schemas import TRANSACTION_SCHEMA

ROWS = 60


@pytest.fixture
def counted(spark):
    """Made-up transactions of three users, and a counter of how often one of them was read."""
    reads = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    made = {
        "transaction_id": F.col("id"),
        "user_id": F.col("id") % 3,
        "amount_usd": F.col("id") % 7 + 0.5,
        "transactions_type": F.lit("ATM"),
        "transactions_state": F.lit("DECLINED"),
        "created_date": F.timestamp_seconds(F.col("id") * 864_000 + 1_600_000_000),
    }
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in TRANSACTION_SCHEMA]
    rows = spark.range(ROWS).select(*columns)
    return rows.mapInArrow(count, rows.schema), reads


@pytest.fixture
def messages(spark):
    return spark.range(ROWS).selectExpr("id transaction_id", "id % 5 card_id", "id % 4 terminal_id", "id % 6 device_id")


def verdicts(spark):
    return spark.range(0, ROWS, 2).selectExpr(
        "id transaction_id", "timestamp_seconds(id * 864000 + 1600000001) valid_from", "cast(null as timestamp) valid_to", "int(id % 4 = 0) fraud_flag"
    )


def test_known_frauds_read_the_clean_rows_once(spark, counted, messages):
    rows, reads = counted
    found = returns.known_fraud_features(rows, rows.sparkSession.createDataFrame(rows.collect(), rows.schema), messages, verdicts(spark))
    before = reads.value
    got = {r["transaction_id"]: (r["user_frauds"], r["card_frauds"], r["terminal_frauds"]) for r in found.collect()}
    assert reads.value - before == 0 and before == 2 * ROWS
    frauds = range(0, ROWS, 4)
    assert got == {i: tuple(sum(f < i and f % n == i % n for f in frauds) for n in (3, 5, 4)) for i in range(ROWS)}


def test_backtest_reads_the_clean_rows_once(spark, counted):
    rows, reads = counted
    users = spark.createDataFrame([], "user_id long, country string, plan string, birth_year int, created_date timestamp, user_settings_crypto_unlocked int")
    history = verdicts(spark)
    found = backtest.fraud_model_backtest(rows, users, history.filter("false"), history.select("transaction_id", "fraud_flag"))
    assert found.agg(F.sum("test_rows")).first()[0] == ROWS // 2
    assert reads.value == ROWS


def test_clean_rows_join_by_id_without_another_shuffle(spark, counted, messages):
    clean = ingest_transactions(counted[0])[0]
    plan = clean.join(messages.hint("merge"), "transaction_id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
