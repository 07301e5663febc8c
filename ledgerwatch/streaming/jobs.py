"""Structured Streaming versions of the ingest, enrichment, alerting and upsert jobs.

Sources are file streams over a delivery folder (new Parquet files are new data); each
job keeps its progress in a checkpoint under the session's checkpoint folder and writes
its output through idempotent micro-batch writers, so a stopped job resumes where it
left off without losing or repeating rows. ``run_*`` functions start a query and return
it; the ``*_job`` functions run a query over everything available and return the
stored result.

Late data: transactions can arrive months after they happened, and every result here
counts them at their own time. Jobs whose answer for a row depends on other rows of the
same user (trailing counts, the previous transaction) keep the user's history in a
stored table and recompute from it, in each micro-batch, the users and days that the batch
can change, with the same skew-safe operators as the batch jobs; the newest result wins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerwatch.functions.columns import AMOUNT_DECIMAL, utc_date
from ledgerwatch.operators.rules import static_rules
from ledgerwatch.operators.timeline import Trailing, user_timeline
from ledgerwatch.plans import enrich, ingest, sequences
from ledgerwatch.plans.card_testing import card_testing_alerts
from ledgerwatch.plans.jobs import TRANSACTIONS_TABLE, stored_transactions
from ledgerwatch.sources.schemas import (
    ENRICHED_COLUMNS,
    FRAUD_REPORT_SCHEMA,
    STATE_UPDATE_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
)
from ledgerwatch.sources.tables import RawTables, TableStore, checkpoint_base, input_namespace, table_files
from ledgerwatch.streaming.sinks import BATCH, append_once, days_of, latest_per_key, new_rows_only, of_days, replace_once, utc_day_number

FEEDS = {
    "transactions": (table_files("bank_transactions"), TRANSACTION_SCHEMA),
    "users": (table_files("bank_users"), USER_SCHEMA),
    "state_updates": (table_files("txn_state_updates"), STATE_UPDATE_SCHEMA),
    "fraud_reports": (table_files("fraud_reports"), FRAUD_REPORT_SCHEMA),
}


def feed_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream of one raw feed, read with its declared schema in file order.

    A feed is single files or folders of part files, as Spark writes them."""
    pattern, schema = FEEDS[feed]
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{pattern}")
    )


def checkpoint_for(spark: SparkSession, folder: str, job: str) -> str:
    """Checkpoint of ``job`` over the feeds in ``folder``, writing to that folder's store.

    It is keyed by the store's location as well as the input, so the progress a checkpoint
    records always belongs to the tables written with it: a store under another root starts
    its streams from the first file instead of resuming another store's progress."""
    store_root = TableStore.for_input(spark, folder).root
    return f"{checkpoint_base(spark)}/ledgerwatch/{input_namespace(store_root)}/{job}"


def _start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- ingest --------------------------------------------------------------------------

STREAM_TRANSACTIONS = "stream_transactions"
INCREMENTAL_TRANSACTIONS = "incremental_transactions"


def run_ingest_transactions(
    spark: SparkSession,
    folder: str,
    store: TableStore,
    checkpoint: str,
    available_now: bool = True,
    table: str = STREAM_TRANSACTIONS,
) -> StreamingQuery:
    """Append each micro-batch's new distinct rows to the clean ``table`` (an insert-only
    merge, so late re-deliveries are dropped) and its rows without an id to the quarantine.
    Copies have the same time, so a batch is compared only with stored rows of its own days."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, f"{table}_quarantine", batch.filter(F.col("transaction_id").isNull()), batch_id)
        if store.has_batch(table, batch_id):
            return
        stored = of_days(store.read(table), days_of(batch)) if store.exists(table) else None
        fresh = new_rows_only(batch.filter(F.col("transaction_id").isNotNull()), stored, TRANSACTION_COLUMNS)
        store.append(table, fresh.repartitionByRange("created_date").sortWithinPartitions("created_date"), batch_id)

    return _start(feed_stream(spark, folder, "transactions"), handle, checkpoint, available_now)


def stream_ingest_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore.for_input(spark, folder)
    _finish(run_ingest_transactions(spark, folder, store, checkpoint_for(spark, folder, "ingest")))
    return store.read(STREAM_TRANSACTIONS).select(*TRANSACTION_COLUMNS)


def incremental_transaction_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the files that arrived since the last run, one file per batch, and stop.

    The same exactly-once pipeline as the continuous ingest, triggered to process what is
    available: progress is recorded in the checkpoint after each batch, and a run stopped
    inside a batch replays that batch without writing it twice.
    """
    store = TableStore.for_input(spark, folder)
    checkpoint = checkpoint_for(spark, folder, "incremental_ingest")
    _finish(run_ingest_transactions(spark, folder, store, checkpoint, table=INCREMENTAL_TRANSACTIONS))
    return store.read(INCREMENTAL_TRANSACTIONS).select(*TRANSACTION_COLUMNS)


# --- enrichment and row-level rules ---------------------------------------------------

STREAM_ENRICHED = "stream_enriched"
STREAM_STATIC_FLAGS = "stream_static_rule_flags"


def enriched_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming transactions joined to the (unchanging during the run) users table."""
    users = RawTables(spark, folder).users()
    return enrich.enrich_transactions(feed_stream(spark, folder, "transactions"), users)


def stream_enrich_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore.for_input(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, STREAM_ENRICHED, batch, batch_id)

    _finish(_start(enriched_stream(spark, folder), handle, checkpoint_for(spark, folder, "enrich"), True))
    return store.read(STREAM_ENRICHED).select(*ENRICHED_COLUMNS)


def row_rule_flags(enriched: DataFrame) -> DataFrame:
    """Rules A1, A3 and A4 need only the row and its user, so they flag a row on arrival."""
    rules = {r.rule_id: r for r in static_rules()}
    flags = {name: rules[name.upper()].column() for name in ("a1", "a3", "a4")}
    return enriched.select("transaction_id", "user_id", "created_date", *[c.alias(n) for n, c in flags.items()]).filter(
        F.col("a1") | F.col("a3") | F.col("a4")
    )


def stream_static_rule_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore.for_input(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, STREAM_STATIC_FLAGS, batch, batch_id)

    flagged = row_rule_flags(enriched_stream(spark, folder))
    _finish(_start(flagged, handle, checkpoint_for(spark, folder, "static_flags"), True))
    return store.read(STREAM_STATIC_FLAGS)


# --- windowed aggregates --------------------------------------------------------------

STREAM_HOURLY = "stream_hourly_state_counts"
STREAM_DAILY_DECLINED = "stream_daily_declined_totals"


def stream_hourly_state_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and amount per UTC hour and state. The state store holds one entry per (hour,
    state), a number bounded by the covered time span, so no watermark is needed and rows
    arriving months late still update their own hour."""
    store = TableStore.for_input(spark, folder)
    counts = (
        feed_stream(spark, folder, "transactions")
        .groupBy(F.window("created_date", "1 hour").alias("w"), "transactions_state")
        .agg(F.count("*").alias("rows"), F.sum(F.col("amount_usd").cast(AMOUNT_DECIMAL)).alias("amount"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transactions_state",
            "rows",
            F.col("amount").cast("double").alias("amount"),
        )
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        replace_once(store, STREAM_HOURLY, batch, batch_id)

    _finish(_start(counts, handle, checkpoint_for(spark, folder, "hourly"), True, output_mode="complete"))
    return store.read(STREAM_HOURLY)


def stream_daily_declined_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running declined totals per (user, UTC day). Each micro-batch emits the updated
    groups; they are appended with their batch id and the newest value per group is read."""
    store = TableStore.for_input(spark, folder)
    totals = (
        feed_stream(spark, folder, "transactions")
        .filter((F.col("transactions_state") == "DECLINED") & F.col("user_id").isNotNull())
        .groupBy("user_id", utc_date("created_date").alias("day"))
        .agg(F.count("*").alias("declined_rows"), F.sum(F.col("amount_usd").cast(AMOUNT_DECIMAL)).alias("declined_amount"))
        .select("user_id", "day", "declined_rows", F.col("declined_amount").cast("double").alias("declined_amount"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, STREAM_DAILY_DECLINED, batch.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)

    _finish(_start(totals, handle, checkpoint_for(spark, folder, "daily_declined"), True, output_mode="update"))
    return latest_per_key(store.read(STREAM_DAILY_DECLINED), ["user_id", "day"])


# --- per-user history jobs -----------------------------------------------------------


def _user_key(df: DataFrame) -> DataFrame:
    return df.withColumns({"_un": F.col("user_id").isNull(), "_uk": F.coalesce(F.col("user_id"), F.lit(0).cast("long"))})


def _recompute_touched(
    store: TableStore,
    prefix: str,
    batch: DataFrame,
    batch_id: int,
    compute: Callable[[DataFrame], DataFrame],
    horizon_days: int | None,
) -> None:
    """Add the batch to the history, recompute what it can change and log the recomputation;
    each step is applied once per batch id.

    A row can change results up to ``horizon_days`` later, which in turn look that far back.
    So the users of the batch are recomputed for these days only, from twice the horizon of
    history. Without a horizon they are recomputed from their whole history.
    """
    history_name, out_name, touch_name = f"{prefix}_history", f"{prefix}_output", f"{prefix}_touched"
    append_once(store, history_name, batch.sortWithinPartitions("created_date"), batch_id)
    day = F.lit(0).cast("long") if horizon_days is None else utc_day_number("created_date")
    later = F.explode(F.sequence(F.lit(0), F.lit(horizon_days or 0)))
    touched = (
        _user_key(batch).select("_un", "_uk", day.alias("_from"), later.alias("_later"))
        .select("_un", "_uk", (F.col("_from") + F.col("_later")).alias("_day"))
        .distinct()
    )
    if not store.has_batch(out_name, batch_id):
        history = store.read(history_name)
        if horizon_days is not None:
            reach = range(-horizon_days, horizon_days + 1)
            history = of_days(history, {d + k for d in days_of(batch) for k in reach})
        history = _user_key(history).join(touched.select("_un", "_uk").distinct(), on=["_un", "_uk"], how="left_semi")
        result = _user_key(compute(history.drop("_un", "_uk"))).withColumn("_day", day)
        result = result.join(touched, on=["_un", "_uk", "_day"], how="left_semi")
        store.append(out_name, result.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)
    append_once(store, touch_name, touched.withColumn(BATCH, F.lit(batch_id).cast("long")), batch_id)


def _read_recomputed(store: TableStore, prefix: str) -> DataFrame:
    """The newest recomputation of each user and day."""
    out_name, touch_name = f"{prefix}_output", f"{prefix}_touched"
    if not store.exists(out_name):
        raise FileNotFoundError(f"no output for {prefix}")
    latest = store.read(touch_name).groupBy("_un", "_uk", "_day").agg(F.max(BATCH).alias(BATCH))
    return store.read(out_name).join(latest, on=["_un", "_uk", "_day", BATCH], how="inner").drop("_un", "_uk", "_day", BATCH)


def _run_history_job(
    spark: SparkSession,
    folder: str,
    prefix: str,
    stream: DataFrame,
    compute: Callable[[DataFrame], DataFrame],
    horizon_days: int | None = None,
) -> DataFrame:
    store = TableStore.for_input(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _recompute_touched(store, prefix, batch, batch_id, compute, horizon_days)

    _finish(_start(stream, handle, checkpoint_for(spark, folder, prefix), True))
    return _read_recomputed(store, prefix)


def decline_velocity_alerts(enriched: DataFrame, threshold: int = 25, seconds: int = 432_000) -> DataFrame:
    declined = (F.col("transactions_state") == "DECLINED") & (F.col("amount_usd") > 10)
    counted = user_timeline(
        enriched.select("transaction_id", "user_id", "created_date", "transactions_state", "amount_usd"),
        trailing=[Trailing("declined_txn_5d", seconds, declined)],
    )
    return counted.filter(F.col("declined_txn_5d") >= threshold).select(
        "transaction_id", "user_id", "created_date", "declined_txn_5d"
    )


def atm_velocity_alerts(transactions: DataFrame, threshold: int = 8, seconds: int = 259_200) -> DataFrame:
    atm = F.col("transactions_type") == "ATM"
    counted = user_timeline(
        transactions.select("transaction_id", "user_id", "created_date", "transactions_type", "amount_usd"),
        trailing=[Trailing("atm_txn_3d", seconds, atm & (F.col("amount_usd") > 10))],
    )
    return counted.filter(atm & (F.col("atm_txn_3d") >= threshold)).select(
        "transaction_id", "user_id", "created_date", "atm_txn_3d"
    )


def stream_decline_velocity_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    narrow = enriched_stream(spark, folder).select(
        "transaction_id", "user_id", "created_date", "transactions_state", "amount_usd"
    )
    return _run_history_job(spark, folder, "stream_decline_alerts", narrow, decline_velocity_alerts, horizon_days=5)


def stream_atm_velocity_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    narrow = feed_stream(spark, folder, "transactions").select(
        "transaction_id", "user_id", "created_date", "transactions_type", "amount_usd"
    )
    return _run_history_job(spark, folder, "stream_atm_alerts", narrow, atm_velocity_alerts, horizon_days=3)


def stream_success_after_decline_job(spark: SparkSession, folder: str) -> DataFrame:
    narrow = feed_stream(spark, folder, "transactions").select(
        "transaction_id", "user_id", "created_date", "transactions_state", "amount_usd"
    )
    return _run_history_job(spark, folder, "stream_success_after_decline", narrow, sequences.success_after_decline)


def stream_card_testing_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for larger payments that follow several tiny ones of the same card within a day.

    The history is kept per card: its id takes the place of the user's. A late tiny payment
    raises the counts of, or new alerts for, the payments that followed it.
    """
    cards = RawTables(spark, folder).card_messages().filter("card_id is not null").select("transaction_id", F.col("card_id").alias("user_id")).distinct()
    payments = feed_stream(spark, folder, "transactions").filter("transactions_type = 'CARD_PAYMENT'").select("transaction_id", "created_date", "amount_usd")

    def alerts(history: DataFrame) -> DataFrame:
        return card_testing_alerts(history.withColumnRenamed("user_id", "card_id")).withColumnRenamed("card_id", "user_id")

    found = _run_history_job(spark, folder, "stream_card_testing_alerts", payments.join(cards, "transaction_id"), alerts, horizon_days=1)
    return found.select("transaction_id", F.col("user_id").alias("card_id"), "created_date", "amount_usd", "small_payments")


# --- state updates and labels ---------------------------------------------------------

STREAM_WINNERS = "stream_state_winners"
STREAM_UNMATCHED = "stream_unmatched_state_updates"


def _winners(updates: DataFrame) -> DataFrame:
    """Per transaction, the update that wins: greatest updated_at, then received_at, then id.
    Taking the greatest is associative, so per-batch winners combine in any order."""
    return updates.groupBy("transaction_id").agg(
        F.max(F.struct("updated_at", "received_at", "update_id", "transactions_state")).alias("w")
    )


def _latest(winners: DataFrame) -> DataFrame:
    latest = winners.groupBy("transaction_id").agg(F.max("w").alias("w"))
    return latest.select("transaction_id", F.col("w.transactions_state").alias("transactions_state"))


def _settle(store: TableStore, updates: DataFrame | None = None) -> None:
    """Bring the stored transactions to the newest states received so far.

    Only days on which one of the ``updates`` changes a transaction are rewritten. A table that
    was ingested anew is not divided by day yet: it is rewritten as a whole, with all updates.
    Repeating this changes nothing.
    """
    winners = store.read(STREAM_WINNERS)
    if updates is None or not store.is_divided(TRANSACTIONS_TABLE):
        settled = ingest.apply_state_updates(store.read(TRANSACTIONS_TABLE), _latest(winners))
        store.replace(TRANSACTIONS_TABLE, settled, by_day="created_date")
        return
    latest = _latest(winners.join(updates.select("transaction_id").distinct(), "transaction_id", "left_semi"))
    named = latest.withColumnRenamed("transactions_state", "_new")
    stored = store.read(TRANSACTIONS_TABLE).select("transaction_id", "transactions_state", "created_date")
    days = days_of(stored.join(named, "transaction_id").filter(~F.col("transactions_state").eqNullSafe(F.col("_new"))))
    if days:
        store.rewrite_days(TRANSACTIONS_TABLE, ingest.apply_state_updates(store.read(TRANSACTIONS_TABLE, days), latest), "created_date")


def stream_apply_state_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the state-update stream into the stored transactions table.

    Each micro-batch logs its winners and gives the transactions it names the greatest winner
    so far, so re-delivered or out-of-order messages never undo a later change. Messages naming no
    stored transaction are kept aside.
    """
    store = TableStore.for_input(spark, folder)
    stored_transactions(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, STREAM_WINNERS, _winners(batch), batch_id)
        append_once(store, STREAM_UNMATCHED, ingest.unmatched_state_updates(store.read(TRANSACTIONS_TABLE), batch), batch_id)
        _settle(store, batch)

    _finish(_start(feed_stream(spark, folder, "state_updates"), handle, checkpoint_for(spark, folder, "apply_updates"), True))
    if not store.is_divided(TRANSACTIONS_TABLE) and store.exists(STREAM_WINNERS):  # ingested anew since the last batch
        _settle(store)
    return store.read(TRANSACTIONS_TABLE)


STREAM_LABELLED = "stream_labelled_reports"


def stream_label_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join the report stream to the transaction stream as either side arrives.

    A stream-stream inner join keeps both sides in its state store, so a report waits for
    a transaction that has not arrived yet and vice versa; no watermark is set because a
    report can come months after its transaction. Re-delivered reports and transaction
    copies are dropped first.
    """
    store = TableStore.for_input(spark, folder)
    reports = feed_stream(spark, folder, "fraud_reports").dropDuplicates(["report_id"]).select(
        "report_id", "transaction_id", "reported_at", "fraud_flag"
    )
    transactions = (
        feed_stream(spark, folder, "transactions")
        .filter(F.col("transaction_id").isNotNull())
        .dropDuplicates(TRANSACTION_COLUMNS)
        .select("transaction_id", "user_id", "transactions_type", "amount_usd", "created_date")
    )
    joined = reports.join(transactions, on="transaction_id", how="inner").select(
        "report_id", "transaction_id", "reported_at", "fraud_flag", "user_id", "transactions_type", "amount_usd", "created_date"
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_once(store, STREAM_LABELLED, batch, batch_id)

    _finish(_start(joined, handle, checkpoint_for(spark, folder, "label_join"), True))
    return store.read(STREAM_LABELLED)


__all__ = [
    "feed_stream",
    "run_ingest_transactions",
    "stream_ingest_transactions_job",
    "incremental_transaction_ingest_job",
    "stream_enrich_transactions_job",
    "stream_static_rule_flags_job",
    "stream_hourly_state_counts_job",
    "stream_daily_declined_totals_job",
    "stream_decline_velocity_alerts_job",
    "stream_atm_velocity_alerts_job",
    "stream_success_after_decline_job",
    "stream_card_testing_alerts_job",
    "stream_apply_state_updates_job",
    "stream_label_join_job",
    "decline_velocity_alerts",
    "atm_velocity_alerts",
    "row_rule_flags",
]


# --- Reference SQL (DuckDB, over the raw tables registered under their names) -----------

HOURLY_STATE_COUNTS_SQL = """
SELECT date_trunc('hour', created_date) AS window_start,
       date_trunc('hour', created_date) + INTERVAL 1 HOUR AS window_end,
       transactions_state, count(*) AS rows, sum(amount_usd) AS amount
FROM bank_transactions GROUP BY 1, 2, 3
"""

DAILY_DECLINED_TOTALS_SQL = """
SELECT user_id, CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS declined_rows,
       sum(amount_usd) AS declined_amount
FROM bank_transactions WHERE transactions_state = 'DECLINED' AND user_id IS NOT NULL
GROUP BY 1, 2
"""

ATM_VELOCITY_ALERTS_SQL = """
SELECT transaction_id, user_id, created_date, atm_txn_3d FROM (
  SELECT *, count(*) FILTER (WHERE transactions_type = 'ATM' AND amount_usd > 10)
              OVER (PARTITION BY user_id ORDER BY epoch_us(created_date) // 1000000
                    RANGE BETWEEN 259200 PRECEDING AND CURRENT ROW) AS atm_txn_3d
  FROM bank_transactions
) a WHERE transactions_type = 'ATM' AND atm_txn_3d >= 8
"""

DECLINE_VELOCITY_ALERTS_SQL = """
SELECT transaction_id, user_id, created_date, declined_txn_5d FROM (
  SELECT t.*, count(*) FILTER (WHERE transactions_state = 'DECLINED' AND amount_usd > 10)
              OVER (PARTITION BY t.user_id ORDER BY epoch_us(created_date) // 1000000
                    RANGE BETWEEN 432000 PRECEDING AND CURRENT ROW) AS declined_txn_5d
  FROM bank_transactions t LEFT JOIN (SELECT user_id AS u FROM bank_users) u ON t.user_id = u.u
) a WHERE declined_txn_5d >= 25
"""

STATIC_RULE_FLAGS_SQL = """
SELECT * FROM (
  SELECT t.transaction_id, t.user_id, t.created_date,
    coalesce(ea_merchant_mcc IS NULL AND transactions_type NOT IN ('TRANSFER', 'TOPUP', 'EXCHANGE', 'FEE')
             AND amount_usd > 50, false) AS a1,
    coalesce(ea_merchant_country IS NOT NULL AND u.country <> left(ea_merchant_country, 2)
             AND transactions_type IN ('CARD_PAYMENT', 'ATM') AND amount_usd > 50, false) AS a3,
    coalesce(coalesce(ea_cardholderpresence, 'FALSE') = 'FALSE' AND direction = 'OUTBOUND' AND amount_usd > 50
             AND ea_merchant_mcc IN (4829, 5967, 7273, 7995, 6051, 4111, 4814, 5962), false) AS a4
  FROM bank_transactions t LEFT JOIN bank_users u ON t.user_id = u.user_id
) f WHERE a1 OR a3 OR a4
"""

LABEL_JOIN_SQL = """
WITH r AS (SELECT DISTINCT report_id, transaction_id, reported_at, fraud_flag FROM fraud_reports),
t AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL)
SELECT r.report_id, r.transaction_id, r.reported_at, r.fraud_flag, t.user_id, t.transactions_type, t.amount_usd,
       t.created_date
FROM r JOIN t ON r.transaction_id = t.transaction_id
"""
