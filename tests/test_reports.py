"""Reports and checks whose expected values are worked out by hand or by brute force."""

import os
from collections import defaultdict

import pytest

from ledgerwatch.plans import enrich, jobs, screening
from ledgerwatch.sources.schemas import TRANSACTION_SCHEMA, SchemaMismatch, conform
from ledgerwatch.sources.tables import TableStore
from tests.compare import bag


def test_preview_shows_input_rows(spark, folder_odd):
    source = spark.read.parquet(f"{folder_odd}/bank_transactions.parquet")
    shown, everything = bag(jobs.preview_transactions_job(spark, folder_odd).collect()), bag(source.collect())
    assert sum(shown.values()) == 1000
    assert all(n <= everything[row] for row, n in shown.items())
    assert enrich.preview_transactions(source.limit(3)).count() == 3


def test_approximate_users_are_close(spark, folder_odd):
    keys = ("transactions_type", "ea_merchant_country", "country")
    exact = {tuple(r[k] for k in keys): r for r in jobs.declined_summary_job(spark, folder_odd).collect()}
    rows = jobs.approx_declined_summary_job(spark, folder_odd).collect()
    assert len(rows) == len(exact)
    for r in rows:
        users = next(v for v in exact[tuple(r[k] for k in keys)] if isinstance(v, int))
        assert abs(r["approx_users"] - users) <= max(1, 0.05 * users)


def test_approximate_quantiles_are_within_the_rank_error(spark, folder_odd):
    amounts = defaultdict(list)
    for r in spark.read.parquet(f"{folder_odd}/bank_transactions.parquet").filter("amount_usd is not null").collect():
        amounts[r["transactions_type"]].append(r["amount_usd"])
    rows = jobs.approx_amount_quantiles_job(spark, folder_odd).collect()
    assert {r["transactions_type"]: r["n"] for r in rows} == {t: len(a) for t, a in amounts.items()}
    for r in rows:
        ordered = sorted(amounts[r["transactions_type"]])
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"]), (0.999, r["p999"])):
            below, upto = sum(a < got for a in ordered), sum(a <= got for a in ordered)
            assert below - 2 <= q * len(ordered) <= upto + 2


def test_batch_run_reports_what_it_stored(spark, folder_odd, tmp_path):
    counts = dict(jobs.screening_batch_run_job(spark, folder_odd).collect())
    store = TableStore.for_input(spark, folder_odd)
    tables = {"enriched": jobs.ENRICHED_TABLE, "fraud_detection": jobs.FRAUD_DETECTION_TABLE, "cross_border_counts": jobs.CROSS_BORDER_TABLE, "suspicious_detection": jobs.SUSPICIOUS_TABLE}
    assert counts == {name: store.read(table).count() for name, table in tables.items()}
    assert counts["enriched"] == counts["fraud_detection"] > 0
    for table in ("bank_transactions", "bank_users"):
        spark.read.parquet(f"{folder_odd}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert set(dict(jobs.screening_batch_run_job(spark, str(tmp_path)).collect()).values()) == {0}


def test_precision_and_recall_by_hand(spark):
    names = list(screening.RULES)
    flags = [(1, 1, 0, 1), (2, 1, 0, 0), (3, 0, 0, 1), (4, 1, 0, 1)]  # id, three classifiers
    verdicts = spark.createDataFrame(flags, "transaction_id long, " + ", ".join(f"is_fraud_{n} int" for n in names))
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (9, 1)], "transaction_id long, fraud_flag int")
    got = {r["classifier"]: tuple(r)[1:] for r in screening.rule_performance_vs_labels(verdicts, labels).collect()}
    assert got == {names[0]: (3, 2, 1, 0.5, 0.5), names[1]: (3, 0, 0, None, 0.0), names[2]: (3, 2, 2, 1.0, 1.0)}


def test_rows_without_id_go_to_quarantine(spark, folder_odd):
    clean = jobs.ingest_transactions_job(spark, folder_odd)
    aside = TableStore.for_input(spark, folder_odd).read(jobs.QUARANTINE_TABLE)
    raw = spark.read.parquet(os.path.join(folder_odd, "bank_transactions.parquet"))
    lost = raw.filter("transaction_id is null")
    assert clean.filter("transaction_id is null").count() == 0
    assert lost.count() > 0 and set(bag(aside.select(lost.columns).collect())) == set(bag(lost.collect()))


def test_wrong_schema_is_refused(spark):
    with pytest.raises(SchemaMismatch, match="missing .*user_id.*mistyped transaction_id"):
        conform(spark.createDataFrame([("1",)], "transaction_id string"), TRANSACTION_SCHEMA)
