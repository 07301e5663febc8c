"""Batch jobs over one delivery folder of raw tables.

Each job takes a SparkSession and the folder holding ``bank_transactions.parquet``,
``bank_users.parquet`` and the other raw tables, and returns its result as a DataFrame.
Jobs that store tables write them to the ``TableStore`` kept for that folder (under the
session's store root, see ``ledgerwatch.sources.tables.store_base``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.plans import analysis, enrich, ingest, models, screening, sequences
from ledgerwatch.sources.tables import RawTables, TableStore

ENRICHED_TABLE = "enriched"
HISTORY_TABLE = "enriched_histories"
FRAUD_DETECTION_TABLE = "fraud_detection"
SUSPICIOUS_TABLE = "suspicious_detection"
CROSS_BORDER_TABLE = "cross_border_counts"
TRANSACTIONS_TABLE = "transactions"
QUARANTINE_TABLE = "transactions_quarantine"
USERS_TABLE = "users"
UNMATCHED_UPDATES_TABLE = "unmatched_state_updates"


def _raw(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return enrich.enrich_transactions(raw.transactions(), raw.users())


def _histories(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows for jobs that read a user's history, which pass over them more than once.

    Transactions are joined to their users once and stored; later jobs read the stored rows. They
    are stored anew when a raw file has changed since.
    """
    store, raw = TableStore.for_input(spark, folder), _raw(spark, folder)
    written = store.written_at(HISTORY_TABLE)
    if written is None or written <= max(raw.changed_at("bank_transactions"), raw.changed_at("bank_users")):
        return store.replace(HISTORY_TABLE, _enriched(spark, folder))
    return store.read(HISTORY_TABLE)


def of_reviewed_users(spark: SparkSession, folder: str, rows: DataFrame, labels: DataFrame) -> DataFrame:
    """All ``rows`` of users who have a reviewed transaction, which is all that its features depend on."""
    reviewed = _raw(spark, folder).transactions().join(labels.select("transaction_id"), "transaction_id", "left_semi")
    users = reviewed.select(F.col("user_id").alias("_user")).distinct()
    return rows.join(users, F.col("user_id").eqNullSafe(F.col("_user")), "left_semi")


def reviewed_histories(spark: SparkSession, folder: str, labels: DataFrame) -> DataFrame:
    """Enriched rows of all users who have a reviewed transaction."""
    return of_reviewed_users(spark, folder, _histories(spark, folder), labels)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_transactions(_raw(spark, folder).transactions())[0]


# --- loading -------------------------------------------------------------------------


def preview_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.preview_transactions(_raw(spark, folder).transactions())


def ingest_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean transactions table and its quarantine; return the clean rows."""
    store = TableStore.for_input(spark, folder)
    clean, quarantine = ingest.ingest_transactions(_raw(spark, folder).transactions())
    store.replace(QUARANTINE_TABLE, quarantine)
    return store.replace(TRANSACTIONS_TABLE, clean)


def ingest_users_job(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore.for_input(spark, folder)
    return store.replace(USERS_TABLE, ingest.ingest_users(_raw(spark, folder).users()))


def transaction_quality_checks_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return ingest.transaction_quality_checks(raw.transactions(), raw.users())


def orphan_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return ingest.orphan_transactions(raw.transactions(), raw.users())


def user_duplicates_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.user_duplicates_report(_raw(spark, folder).users())


def latest_transaction_state_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.latest_transaction_state(_raw(spark, folder).state_updates())


def stored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The stored clean transactions, ingested first if they never were."""
    store = TableStore.for_input(spark, folder)
    return store.read(TRANSACTIONS_TABLE) if store.exists(TRANSACTIONS_TABLE) else ingest_transactions_job(spark, folder)


def apply_state_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert settled states into the stored transactions table; keep messages that match nothing."""
    store, stored = TableStore.for_input(spark, folder), stored_transactions(spark, folder)
    updates = _raw(spark, folder).state_updates()
    store.replace(UNMATCHED_UPDATES_TABLE, ingest.unmatched_state_updates(stored, updates))
    return store.replace(TRANSACTIONS_TABLE, ingest.apply_state_updates(stored, ingest.latest_transaction_state(updates)))


def state_transition_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return ingest.state_transition_counts(_clean(spark, folder), ingest.latest_transaction_state(raw.state_updates()))


def state_update_lag_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.state_update_lag(_raw(spark, folder).state_updates())


def resolved_fraud_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.resolved_fraud_labels(_raw(spark, folder).fraud_reports())


def report_latency_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return ingest.report_latency(raw.fraud_reports(), raw.transactions())


# --- enrichment and reports ----------------------------------------------------------


def enrich_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the enriched table under its fixed name (a rerun replaces it) and return it."""
    store = TableStore.for_input(spark, folder)
    return store.replace(ENRICHED_TABLE, _enriched(spark, folder))


def read_enriched_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the stored enriched table, storing it first if it was never stored."""
    store = TableStore.for_input(spark, folder)
    if not store.exists(ENRICHED_TABLE):
        enrich_transactions_job(spark, folder)
    return store.read(ENRICHED_TABLE)


def duplicate_transaction_ids_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.duplicate_transaction_ids(_enriched(spark, folder))


def declined_remote_mismatches_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return enrich.declined_remote_mismatches(raw.transactions(), raw.users())


def daily_declined_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return enrich.daily_declined_spikes(raw.transactions(), raw.users())


def declined_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.declined_summary(_enriched(spark, folder))


def approx_declined_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.approx_declined_summary(_enriched(spark, folder))


def high_decline_ratio_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.high_decline_ratio_users(_raw(spark, folder).transactions())


def user_age_at_registration_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.with_user_age(_enriched(spark, folder))


def missing_mcc_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.missing_mcc_profile(_enriched(spark, folder))


def cross_border_iso_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.cross_border_iso_counts(_enriched(spark, folder), _raw(spark, folder).country_codes())


def declined_by_merchant_category_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return enrich.declined_by_merchant_category(raw.transactions(), raw.mcc_codes())


def top_declined_merchant_cities_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.top_declined_merchant_cities(_raw(spark, folder).transactions())


def approx_amount_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.approx_amount_quantiles(_raw(spark, folder).transactions())


# --- sequences -----------------------------------------------------------------------


def success_after_decline_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.success_after_decline(_raw(spark, folder).transactions())


def decline_streaks_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.decline_streaks(_raw(spark, folder).transactions())


def decline_streak_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.decline_streak_runs(_raw(spark, folder).transactions())


def rolling_row_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.rolling_row_count(_histories(spark, folder))


def frequency_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.frequency_features(_clean(spark, folder))


def location_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return sequences.location_features(_histories(spark, folder))


# --- screening -----------------------------------------------------------------------


def classify_static_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored fraud_detection table with the static classification."""
    store = TableStore.for_input(spark, folder)
    return store.replace(FRAUD_DETECTION_TABLE, screening.classify_static(_histories(spark, folder)))


def classify_velocity_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.classify_velocity(_histories(spark, folder))


def classify_adaptive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored suspicious_detection table with the adaptive classification."""
    store = TableStore.for_input(spark, folder)
    return store.replace(SUSPICIOUS_TABLE, screening.classify_adaptive(_histories(spark, folder)))


def cross_border_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-border counts over the stored fraud_detection table (classifying first if absent)."""
    store = TableStore.for_input(spark, folder)
    if not store.exists(FRAUD_DETECTION_TABLE):
        classify_static_job(spark, folder)
    return enrich.cross_border_counts(store.read(FRAUD_DETECTION_TABLE))


def static_rule_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.rule_hits(_histories(spark, folder), "static")


def velocity_rule_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.rule_hits(_histories(spark, folder), "velocity")


def adaptive_rule_hits_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.rule_hits(_histories(spark, folder), "adaptive")


def trailing_activity_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.trailing_activity_features(_histories(spark, folder))


def user_baselines_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.user_baselines(_histories(spark, folder))


def user_velocity_percentiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.user_velocity_percentiles(_histories(spark, folder))


def transaction_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.transaction_verdicts(_histories(spark, folder))


def rule_coverage_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.rule_coverage_counts(_histories(spark, folder))


def classifier_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.classifier_agreement(screening.transaction_verdicts(_histories(spark, folder)))


def daily_fraud_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.daily_fraud_kpis(_histories(spark, folder))


def user_risk_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    return screening.user_risk_summary(raw.transactions(), raw.users(), _histories(spark, folder))


def merchant_country_risk_job(spark: SparkSession, folder: str) -> DataFrame:
    return screening.merchant_country_risk(screening.classify_adaptive(_histories(spark, folder)))


def rule_performance_vs_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = ingest.resolved_fraud_labels(_raw(spark, folder).fraud_reports())
    return screening.rule_performance_vs_labels(screening.transaction_verdicts(reviewed_histories(spark, folder, labels)), labels)


def rule_threshold_sweep_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = ingest.resolved_fraud_labels(_raw(spark, folder).fraud_reports())
    return screening.rule_threshold_sweep(reviewed_histories(spark, folder, labels), labels)


def screening_batch_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stored chain: enriched -> fraud_detection -> cross_border_counts, and
    enriched -> suspicious_detection; each step reads the stored output of the step before.
    Inputs are checked against their declared schemas before anything is written."""
    raw = _raw(spark, folder)
    tx, users = raw.transactions(), raw.users()
    store = TableStore.for_input(spark, folder)
    enriched = store.replace(ENRICHED_TABLE, enrich.enrich_transactions(tx, users))
    detection = store.replace(FRAUD_DETECTION_TABLE, screening.classify_static(enriched))
    report = store.replace(CROSS_BORDER_TABLE, enrich.cross_border_counts(detection))
    suspicious = store.replace(SUSPICIOUS_TABLE, screening.classify_adaptive(enriched))
    rows = [
        ("enriched", enriched.count()),
        ("fraud_detection", detection.count()),
        ("cross_border_counts", report.count()),
        ("suspicious_detection", suspicious.count()),
    ]
    return spark.createDataFrame(rows, "output string, row_count bigint")


# --- analyses ------------------------------------------------------------------------


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    labels = ingest.resolved_fraud_labels(raw.fraud_reports())
    # under one percent of rows are reviewed, so they are picked before copies are removed
    reviewed = raw.transactions().join(labels.select("transaction_id"), "transaction_id", "left_semi")
    return analysis.labelled_rows(ingest.ingest_transactions(reviewed)[0], labels)


def amount_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.amount_anomalies(_clean(spark, folder))


def unusual_locations_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.unusual_locations(_clean(spark, folder))


def fraud_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fraud_profile(_labelled(spark, folder))


def user_fraud_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.user_fraud_profile(_labelled(spark, folder), _raw(spark, folder).users())


def feature_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.feature_correlations(_labelled(spark, folder))


def categorical_association_job(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.categorical_association(_labelled(spark, folder))


# --- models --------------------------------------------------------------------------


def isolation_forest_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.isolation_forest_scores(stored_transactions(spark, folder))


def local_outlier_factor_job(spark: SparkSession, folder: str) -> DataFrame:
    return models.amount_lof(_clean(spark, folder))


def fraud_model_training_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    labels = ingest.resolved_fraud_labels(raw.fraud_reports())
    rows = of_reviewed_users(spark, folder, raw.transactions(), labels)
    return models.train_fraud_model(ingest.ingest_transactions(rows)[0], raw.users(), labels, TableStore.for_input(spark, folder))


def fraud_model_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score with the stored model, training it first if none was stored for this folder."""
    store = TableStore.for_input(spark, folder)
    if not store.exists(models.FRAUD_MODEL):
        fraud_model_training_job(spark, folder).collect()
    return models.score_fraud_model(_clean(spark, folder), _raw(spark, folder).users(), store)
