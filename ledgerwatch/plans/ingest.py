"""Loading the raw feeds: clean tables, quarantine, data-quality counts and state settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import decimal_sum
from ledgerwatch.sources.schemas import TRANSACTION_COLUMNS, USER_COLUMNS

TRANSACTION_TYPES = (
    "CARD_PAYMENT",
    "TRANSFER",
    "TOPUP",
    "ATM",
    "EXCHANGE",
    "FEE",
    "WIRE_TRANSFER",
    "REFUND",
    "CASHBACK",
)
TRANSACTION_STATES = ("COMPLETED", "DECLINED", "PENDING", "REVERTED", "FAILED")


def ingest_transactions(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean, quarantine).

    clean: distinct rows (all 12 columns, NULLs equal) with a transaction_id; values are kept
    exactly as delivered, and every version of an id is kept for the state merge to settle.
    They are dealt out by that id, so that a join by it need not shuffle them again.
    quarantine: every row without a transaction_id, repeats kept.
    """
    tx = transactions.select(*TRANSACTION_COLUMNS)
    clean = tx.filter(F.col("transaction_id").isNotNull()).repartition("transaction_id").distinct()
    quarantine = tx.filter(F.col("transaction_id").isNull())
    return clean, quarantine


def ingest_users(users: DataFrame) -> DataFrame:
    """Distinct user rows; conflicting versions of one user_id are all kept."""
    return users.select(*USER_COLUMNS).distinct()


def _all_columns(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def transaction_quality_checks(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Rows failing each of ten data-quality checks; every check is always reported."""
    tx = transactions.select(*TRANSACTION_COLUMNS)
    known_ids = users.select(F.col("user_id").alias("_known_user")).distinct()
    flagged = tx.join(known_ids, tx["user_id"] == known_ids["_known_user"], "left")
    merchant = F.col("ea_merchant_country")
    counts = flagged.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_transaction_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("user_id").isNotNull() & F.col("_known_user").isNull()).alias("unknown_user"),
        F.count_if(F.col("amount_usd").isNull()).alias("null_amount"),
        F.count_if(F.col("amount_usd") < 0).alias("negative_amount"),
        F.count_if(
            F.coalesce(~F.col("transactions_type").isin(*TRANSACTION_TYPES), F.lit(True))
        ).alias("unknown_type"),
        F.count_if(
            F.coalesce(~F.col("transactions_state").isin(*TRANSACTION_STATES), F.lit(True))
        ).alias("unknown_state"),
        F.count_if(merchant.isNotNull() & ~merchant.rlike(r"^[A-Z]{3}\z")).alias("bad_merchant_country"),
    )
    distinct_rows = tx.distinct().agg(F.count("*")).scalar()
    conflicting = (
        tx.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("n"), F.count_distinct(_all_columns(tx)).alias("versions"))
        .agg(F.coalesce(F.sum(F.when(F.col("versions") > 1, F.col("n"))), F.lit(0)))
        .scalar()
    )
    merged = counts.withColumns(
        {"repeated_row": F.col("rows") - distinct_rows, "conflicting_id": conflicting}
    )
    checks = [
        "null_transaction_id",
        "repeated_row",
        "conflicting_id",
        "null_user_id",
        "unknown_user",
        "null_amount",
        "negative_amount",
        "unknown_type",
        "unknown_state",
        "bad_merchant_country",
    ]
    stacked = merged.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("check_name"), F.col(name).cast("long").alias("failing_rows"))
                    for name in checks
                ]
            )
        ).alias("c")
    )
    return stacked.select("c.check_name", "c.failing_rows")


def orphan_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Transaction rows (repeats kept) whose user_id is NULL or names no known user."""
    tx = transactions.select(*TRANSACTION_COLUMNS)
    known = users.select("user_id").distinct()
    orphans = tx.join(known, on="user_id", how="left_anti")
    return orphans.select(
        *TRANSACTION_COLUMNS,
        F.when(F.col("user_id").isNull(), F.lit("null_user")).otherwise(F.lit("unknown_user")).alias("reason"),
    )


def user_duplicates_report(users: DataFrame) -> DataFrame:
    """Users exported more than once: copies (rows) and versions (distinct rows)."""
    u = users.select(*USER_COLUMNS)
    return (
        u.groupBy("user_id")
        .agg(F.count("*").alias("copies"), F.count_distinct(_all_columns(u)).alias("versions"))
        .filter(F.col("copies") > 1)
        .select(
            "user_id",
            F.col("copies").cast("long"),
            F.col("versions").cast("long"),
            (F.col("versions") > 1).alias("conflicting"),
        )
    )


def latest_transaction_state(updates: DataFrame) -> DataFrame:
    """One settled state per transaction: the update with the greatest updated_at, then
    received_at, then update_id wins, whatever order the messages arrived in. Re-delivered
    copies (same update_id) count once."""
    winner = F.max(F.struct("updated_at", "received_at", "update_id", "transactions_state"))
    return (
        updates.groupBy("transaction_id")
        .agg(winner.alias("w"), F.count_distinct("update_id").alias("update_count"))
        .select(
            "transaction_id",
            F.col("w.transactions_state").alias("transactions_state"),
            F.col("w.updated_at").alias("updated_at"),
            F.col("update_count").cast("long"),
        )
    )


def unmatched_state_updates(clean: DataFrame, updates: DataFrame) -> DataFrame:
    """The update messages, each once and whole, that name no stored transaction."""
    known = clean.select("transaction_id").distinct()
    return updates.distinct().join(known, on="transaction_id", how="left_anti").select(*updates.columns)


def apply_state_updates(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Give each clean transaction its settled state.

    Rows are neither added nor removed. Re-applying the same settled states changes nothing.
    """
    settled = latest.select("transaction_id", F.col("transactions_state").alias("_settled"), F.lit(True).alias("_hit"))
    merged = clean.join(settled, on="transaction_id", how="left")
    return merged.select(
        *[
            F.when(F.col("_hit"), F.col("_settled")).otherwise(F.col("transactions_state")).alias(c)
            if c == "transactions_state"
            else F.col(c)
            for c in TRANSACTION_COLUMNS
        ]
    )


def state_transition_counts(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows and amount per (delivered state, settled state); rows without updates keep their state."""
    settled = latest.select("transaction_id", F.col("transactions_state").alias("_settled"), F.lit(True).alias("_hit"))
    paired = clean.join(settled, on="transaction_id", how="left").select(
        F.col("transactions_state").alias("from_state"),
        F.when(F.col("_hit"), F.col("_settled")).otherwise(F.col("transactions_state")).alias("to_state"),
        "amount_usd",
    )
    return paired.groupBy("from_state", "to_state").agg(
        F.count("*").alias("rows"), decimal_sum("amount_usd").alias("amount")
    )


def state_update_lag(updates: DataFrame) -> DataFrame:
    """Per source: updates, late ones (over an hour), the largest lag, and out-of-order arrivals."""
    distinct = updates.dropDuplicates(["update_id"])
    lag = (F.unix_micros("received_at") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)
    arrived_before = (
        Window.partitionBy("transaction_id")
        .orderBy(F.unix_micros("received_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    marked = distinct.withColumns(
        {
            "_lag": lag,
            "_latest_before": F.max("updated_at").over(arrived_before),
        }
    )
    return marked.groupBy("source").agg(
        F.count("*").alias("updates"),
        F.count_if(F.col("_lag") > 3600).alias("late_updates"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_latest_before") > F.col("updated_at")).alias("out_of_order"),
    )


def resolved_fraud_labels(reports: DataFrame) -> DataFrame:
    """One verdict per transaction: the latest report's flag, fraud winning ties at that time."""
    latest = F.max(F.struct("reported_at", "fraud_flag"))
    return reports.groupBy("transaction_id").agg(
        latest.alias("w"),
        F.count_distinct("report_id").alias("report_count"),
        F.min("fraud_flag").alias("_lo"),
        F.max("fraud_flag").alias("_hi"),
    ).select(
        "transaction_id",
        F.col("w.fraud_flag").cast("int").alias("fraud_flag"),
        F.col("w.reported_at").alias("reported_at"),
        F.col("report_count").cast("long"),
        (F.col("_lo") != F.col("_hi")).alias("changed"),
    )


def report_latency(reports: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per channel: reports, mean and largest delay (hours) from transaction to report, fraud verdicts."""
    distinct = reports.dropDuplicates(["report_id"])
    first_seen = (
        transactions.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min("created_date").alias("_created"))
    )
    lag = (F.unix_micros("reported_at") - F.unix_micros("_created")) / F.lit(3_600_000_000.0)
    joined = distinct.join(first_seen, on="transaction_id", how="inner").withColumn("_lag", lag)
    return joined.groupBy("channel").agg(
        F.count("*").alias("reports"),
        F.avg("_lag").alias("mean_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
        F.count_if(F.col("fraud_flag") == 1).alias("fraud_reports"),
    )


# --- Reference SQL (DuckDB, over the raw tables registered under their names) -----------

INGEST_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL"

INGEST_USERS_SQL = "SELECT DISTINCT * FROM bank_users"

ORPHAN_TRANSACTIONS_SQL = """
SELECT t.*, CASE WHEN t.user_id IS NULL THEN 'null_user' ELSE 'unknown_user' END AS reason
FROM bank_transactions t
WHERE t.user_id IS NULL OR t.user_id NOT IN (SELECT user_id FROM bank_users)
"""

USER_DUPLICATES_REPORT_SQL = """
SELECT user_id, count(*) AS copies, count(DISTINCT u) AS versions, count(DISTINCT u) > 1 AS conflicting
FROM (SELECT user_id, bank_users AS u FROM bank_users) x
GROUP BY user_id HAVING count(*) > 1
"""

LATEST_TRANSACTION_STATE_SQL = """
SELECT transaction_id,
       arg_max(transactions_state, (updated_at, received_at, update_id)) AS transactions_state,
       max(updated_at) AS updated_at, count(DISTINCT update_id) AS update_count
FROM txn_state_updates GROUP BY transaction_id
"""

APPLY_STATE_UPDATES_SQL = f"""
WITH latest AS ({LATEST_TRANSACTION_STATE_SQL}), clean AS ({INGEST_TRANSACTIONS_SQL})
SELECT c.transaction_id, c.user_id, c.transactions_type, c.transactions_currency, c.amount_usd,
       CASE WHEN l.transaction_id IS NOT NULL THEN l.transactions_state ELSE c.transactions_state END
         AS transactions_state,
       c.ea_cardholderpresence, c.ea_merchant_mcc, c.ea_merchant_city, c.ea_merchant_country, c.direction,
       c.created_date
FROM clean c LEFT JOIN latest l ON c.transaction_id = l.transaction_id
"""

STATE_TRANSITION_COUNTS_SQL = f"""
WITH latest AS ({LATEST_TRANSACTION_STATE_SQL}), clean AS ({INGEST_TRANSACTIONS_SQL})
SELECT c.transactions_state AS from_state,
       CASE WHEN l.transaction_id IS NOT NULL THEN l.transactions_state ELSE c.transactions_state END AS to_state,
       count(*) AS rows, sum(c.amount_usd) AS amount
FROM clean c LEFT JOIN latest l ON c.transaction_id = l.transaction_id
GROUP BY 1, 2
"""

STATE_UPDATE_LAG_SQL = """
WITH u AS (SELECT DISTINCT * FROM txn_state_updates),
m AS (
  SELECT u.*, (epoch_us(received_at) - epoch_us(updated_at)) / 1000000.0 AS lag,
         max(updated_at) OVER (PARTITION BY transaction_id ORDER BY epoch_us(received_at)
                               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM u
)
SELECT source, count(*) AS updates, count(*) FILTER (WHERE lag > 3600) AS late_updates,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE latest_before > updated_at) AS out_of_order
FROM m GROUP BY source
"""

RESOLVED_FRAUD_LABELS_SQL = """
SELECT transaction_id, CAST(arg_max(fraud_flag, (reported_at, fraud_flag)) AS INTEGER) AS fraud_flag,
       max(reported_at) AS reported_at, count(DISTINCT report_id) AS report_count,
       min(fraud_flag) <> max(fraud_flag) AS changed
FROM fraud_reports GROUP BY transaction_id
"""

REPORT_LATENCY_SQL = """
WITH r AS (SELECT DISTINCT * FROM fraud_reports),
t AS (SELECT transaction_id, min(created_date) AS created FROM bank_transactions
      WHERE transaction_id IS NOT NULL GROUP BY 1),
j AS (SELECT r.*, (epoch_us(r.reported_at) - epoch_us(t.created)) / 3600000000.0 AS lag
      FROM r JOIN t ON r.transaction_id = t.transaction_id)
SELECT channel, count(*) AS reports, avg(lag) AS mean_lag_hours, max(lag) AS max_lag_hours,
       count(*) FILTER (WHERE fraud_flag = 1) AS fraud_reports
FROM j GROUP BY channel
"""

TRANSACTION_QUALITY_CHECKS_SQL = """
WITH t AS (SELECT * FROM bank_transactions),
ids AS (SELECT transaction_id, count(*) AS n, count(DISTINCT t) AS versions FROM t
        WHERE transaction_id IS NOT NULL GROUP BY 1),
known AS (SELECT DISTINCT user_id FROM bank_users)
SELECT 'null_transaction_id' AS check_name, count(*) FILTER (WHERE transaction_id IS NULL) AS failing_rows FROM t
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM t) - (SELECT count(*) FROM (SELECT DISTINCT * FROM t) d)
UNION ALL SELECT 'conflicting_id', coalesce((SELECT sum(n) FROM ids WHERE versions > 1), 0)
UNION ALL SELECT 'null_user_id', count(*) FILTER (WHERE user_id IS NULL) FROM t
UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM known)) FROM t
UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE amount_usd IS NULL) FROM t
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE amount_usd < 0) FROM t
UNION ALL SELECT 'unknown_type', count(*) FILTER (WHERE transactions_type IS NULL OR transactions_type NOT IN
  ('CARD_PAYMENT', 'TRANSFER', 'TOPUP', 'ATM', 'EXCHANGE', 'FEE', 'WIRE_TRANSFER', 'REFUND', 'CASHBACK')) FROM t
UNION ALL SELECT 'unknown_state', count(*) FILTER (WHERE transactions_state IS NULL OR transactions_state NOT IN
  ('COMPLETED', 'DECLINED', 'PENDING', 'REVERTED', 'FAILED')) FROM t
UNION ALL SELECT 'bad_merchant_country', count(*) FILTER (WHERE ea_merchant_country IS NOT NULL AND
  NOT regexp_full_match(ea_merchant_country, '[A-Z]{3}')) FROM t
"""
