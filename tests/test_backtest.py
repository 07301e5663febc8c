"""The quarterly rehearsal of the fraud model."""

import datetime as dt

from ledgerwatch.plans import ingest
from ledgerwatch.plans.backtest import BACKTEST_ROWS_SQL, fraud_model_backtest
from ledgerwatch.plans.verdicts import fraud_label_history
from ledgerwatch.sources.schemas import TRANSACTION_SCHEMA, USER_SCHEMA
from ledgerwatch.sources.tables import RawTables
from tests.compare import diff, duck_rows, duckdb_over, spark_rows


def test_rows_match_reference_sql(spark, folder_odd):
    raw = RawTables(spark, folder_odd)
    clean = ingest.ingest_transactions(raw.transactions())[0]
    history = fraud_label_history(raw.fraud_reports(), raw.report_reviews())
    got = fraud_model_backtest(clean, raw.users(), history, ingest.resolved_fraud_labels(raw.fraud_reports()), rounds=1)
    problem = diff(spark_rows(got.drop("test_auc")), duck_rows(duckdb_over(folder_odd), BACKTEST_ROWS_SQL))
    assert problem is None, problem
    assert all((r["test_auc"] is None) == (r["train_rows"] == 0) for r in got.collect())


def test_learns_only_from_verdicts_known_at_the_time(spark):
    """Made-up payments: large ones are fraud. Until June every verdict said the opposite."""
    at = lambda month, i: dt.datetime(2024, month, 1) + dt.timedelta(hours=i)
    rows = [
        (1000 * month + i, i % 9, "CARD_PAYMENT", "EUR", 10.0 + 90 * (i % 2), "COMPLETED", None, None, None, None, "OUTBOUND", at(month, i))
        for month in (2, 5, 8)
        for i in range(80)
    ]
    june, reported = dt.datetime(2024, 6, 1), dt.timedelta(days=5)
    periods = [(r[0], r[-1] + reported, june, int(r[4] < 50)) for r in rows if r[-1] < dt.datetime(2024, 5, 20)]
    periods += [(r[0], max(june, r[-1] + reported), None, int(r[4] > 50)) for r in rows]
    history = spark.createDataFrame(periods, "transaction_id long, valid_from timestamp, valid_to timestamp, fraud_flag int")
    labels = spark.createDataFrame([(r[0], int(r[4] > 50)) for r in rows], "transaction_id long, fraud_flag int")
    clean, nobody = spark.createDataFrame(rows, TRANSACTION_SCHEMA), spark.createDataFrame([], USER_SCHEMA)
    got = [tuple(r) for r in fraud_model_backtest(clean, nobody, history, labels, rounds=2).orderBy("quarter").collect()]
    day = lambda month: dt.date(2024, month, 1)
    assert got == [(day(1), 0, 80, 40, None), (day(4), 80, 80, 40, 0.0), (day(7), 160, 80, 40, 1.0)]
    assert fraud_model_backtest(clean.limit(0), nobody, history, labels).count() == 0
