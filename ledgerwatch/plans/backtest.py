"""How the fraud model would have done if it had been retrained every quarter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import utc_date
from ledgerwatch.operators.fraud_model import area_under_roc, fraud_pipeline, model_features, with_probability
from ledgerwatch.plans import ingest
from ledgerwatch.plans.ingest import RESOLVED_FRAUD_LABELS_SQL
from ledgerwatch.plans.verdicts import FRAUD_LABEL_HISTORY_SQL, fraud_label_history
from ledgerwatch.sources.scratch import store
from ledgerwatch.sources.tables import RawTables

#: What the counts over a user's other transactions read.
COUNTED_COLUMNS = {"transaction_id", "user_id", "created_date", "transactions_type", "transactions_state", "ea_merchant_country"}


def fraud_model_backtest(clean: DataFrame, users: DataFrame, history: DataFrame, labels: DataFrame, rounds: int = 20) -> DataFrame:
    """For each quarter, train on the verdicts known at its start and test on its transactions.

    ``history`` tells which verdict was known when, ``labels`` what finally proved right. Each
    quarter with reviewed transactions gives one row. The area under the ROC curve is NULL if
    the training or the test rows are all fraud or all clean. Features are computed and stored
    once, for users with a reviewed transaction; each fit then only filters them. Their other
    transactions only count in these features, so the columns that no count reads are left out.
    """
    history, labels = store(history, "verdicts"), store(labels, "labels")
    ids = history.select("transaction_id").unionByName(labels.select("transaction_id")).distinct().withColumn("reviewed", F.lit(True))
    kept = [F.col(c) if c in COUNTED_COLUMNS else F.when(F.col("reviewed"), F.col(c)).alias(c) for c in clean.columns]
    clean = store(clean.join(ids, "transaction_id", "left").select(*kept, "reviewed"), "marked-transactions")
    owners = clean.filter("reviewed").select(F.col("user_id").alias("owner")).distinct()
    theirs = store(clean.join(owners, F.col("user_id").eqNullSafe(F.col("owner")), "left_semi"), "reviewed-users")
    rows = model_features(theirs, users).filter("reviewed").drop("reviewed")
    rows = store(rows.withColumn("quarter", F.trunc(utc_date("created_date"), "quarter")), "reviewed-features")
    label = F.col("fraud_flag").cast("double").alias("label")
    known = store(rows.join(history.select("transaction_id", "valid_from", "valid_to", label), "transaction_id"), "known-verdicts")
    final = store(rows.join(labels.select("transaction_id", label), "transaction_id"), "final-verdicts")

    results = []
    for quarter, tested, frauds in sorted(final.groupBy("quarter").agg(F.count("*"), F.count_if(F.col("label") == 1)).collect()):
        start = F.lit(dt.datetime(quarter.year, quarter.month, 1, tzinfo=dt.timezone.utc))
        train = known.filter((F.col("created_date") < start) & (F.col("valid_from") <= start) & (F.col("valid_to").isNull() | (F.col("valid_to") > start)))
        trained = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        area = None
        if len(trained) == 2:
            model = fraud_pipeline(rounds=rounds).fit(train)
            if 0 < frauds < tested:
                area = area_under_roc(with_probability(model, final.filter(F.col("quarter") == F.lit(quarter))))
        results.append((quarter, sum(trained.values()), tested, frauds, area))
    return clean.sparkSession.createDataFrame(results, "quarter date, train_rows bigint, test_rows bigint, test_frauds bigint, test_auc double")


def fraud_model_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    clean = ingest.ingest_transactions(raw.transactions())[0]
    history = fraud_label_history(raw.fraud_reports(), raw.report_reviews())
    return fraud_model_backtest(clean, raw.users(), history, ingest.resolved_fraud_labels(raw.fraud_reports()))


#: The rows that each quarter's model is trained and tested on, without its quality.
BACKTEST_ROWS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL),
q AS (
  SELECT date_trunc('quarter', c.created_date AT TIME ZONE 'UTC') AS quarter, count(*) AS test_rows, count(*) FILTER (WHERE fraud_flag = 1) AS test_frauds
  FROM c JOIN ({RESOLVED_FRAUD_LABELS_SQL}) l ON l.transaction_id = c.transaction_id GROUP BY 1)
SELECT CAST(quarter AS DATE) AS quarter,
  (SELECT count(*) FROM c JOIN ({FRAUD_LABEL_HISTORY_SQL}) h ON h.transaction_id = c.transaction_id
   WHERE c.created_date < quarter AT TIME ZONE 'UTC' AND h.valid_from <= quarter AT TIME ZONE 'UTC'
     AND (h.valid_to IS NULL OR h.valid_to > quarter AT TIME ZONE 'UTC')) AS train_rows, test_rows, test_frauds
FROM q
"""
