"""Jobs over the review history of fraud reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import RawTables


def fraud_label_history(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each transaction's fraud verdict over time: one row per period in which it held.

    Joining on ``valid_from <= t AND (valid_to IS NULL OR t < valid_to)`` gives the label
    that was known at time ``t``.
    """
    reported = reports.select("report_id", "transaction_id").distinct()
    verdicts = (
        reports.select("transaction_id", F.col("reported_at").alias("at"), "fraud_flag")
        .unionByName(reviews.join(reported, "report_id").select("transaction_id", F.col("reviewed_at").alias("at"), "fraud_flag"))
        .groupBy("transaction_id", "at")
        .agg(F.max("fraud_flag").alias("fraud_flag"))
    )
    along = Window.partitionBy("transaction_id").orderBy("at")
    changed = ~F.col("fraud_flag").eqNullSafe(F.lag("fraud_flag").over(along))
    return (
        verdicts.withColumn("_new", changed.cast("int"))
        .withColumn("_period", F.sum("_new").over(along))
        .groupBy("transaction_id", "_period")
        .agg(F.min("at").alias("valid_from"), F.first("fraud_flag").alias("fraud_flag"), F.count("*").alias("verdicts"))
        .withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("transaction_id").orderBy("_period")))
        .select("transaction_id", "valid_from", "valid_to", "fraud_flag", "verdicts")
    )


FRAUD_LABEL_HISTORY_SQL = """
WITH v AS (
    SELECT transaction_id, reported_at AS seen, fraud_flag FROM fraud_reports
    UNION ALL SELECT r.transaction_id, w.reviewed_at, w.fraud_flag
    FROM report_reviews w JOIN (SELECT DISTINCT report_id, transaction_id FROM fraud_reports) r USING (report_id)),
d AS (SELECT transaction_id, seen, max(fraud_flag) AS fraud_flag FROM v GROUP BY ALL),
starts AS (
    SELECT *, lag(fraud_flag) OVER (PARTITION BY transaction_id ORDER BY seen) IS DISTINCT FROM fraud_flag AS changed FROM d),
periods AS (
    SELECT transaction_id, seen AS valid_from, fraud_flag, lead(seen) OVER (PARTITION BY transaction_id ORDER BY seen) AS valid_to
    FROM starts WHERE changed)
SELECT p.transaction_id, p.valid_from, p.valid_to, p.fraud_flag, count(*) AS verdicts
FROM periods p JOIN d ON d.transaction_id = p.transaction_id AND d.seen >= p.valid_from AND (p.valid_to IS NULL OR d.seen < p.valid_to)
GROUP BY ALL
"""


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """Cohen's kappa of every pair of reviewers over the reports both have judged."""
    last = (
        reviews.filter("reviewer_id is not null")
        .groupBy("report_id", "reviewer_id")
        .agg(F.max(F.struct("reviewed_at", "fraud_flag"))["fraud_flag"].alias("flag"))
    )
    a, b = (last.select("report_id", F.col("reviewer_id").alias(f"reviewer_{x}"), F.col("flag").alias(x)) for x in "ab")
    n, agreed, fraud_a, fraud_b = (F.col(c).cast("double") for c in ("reports", "agreed", "_a", "_b"))
    by_chance = fraud_a * fraud_b + (n - fraud_a) * (n - fraud_b)
    return (
        a.join(b, "report_id")  # a report has a handful of reviews
        .filter("reviewer_a < reviewer_b")
        .groupBy("reviewer_a", "reviewer_b")
        .agg(F.count("*").alias("reports"), F.count_if(F.col("a") == F.col("b")).alias("agreed"), F.sum("a").alias("_a"), F.sum("b").alias("_b"))
        .select("reviewer_a", "reviewer_b", "reports", "agreed", ((n * agreed - by_chance) / F.nullif(n * n - by_chance, F.lit(0.0))).alias("kappa"))
    )


REVIEWER_AGREEMENT_SQL = """
WITH v AS (
    SELECT report_id, reviewer_id, arg_max(fraud_flag, (reviewed_at, fraud_flag)) AS flag
    FROM report_reviews WHERE reviewer_id IS NOT NULL GROUP BY ALL),
p AS (
    SELECT a.reviewer_id AS reviewer_a, b.reviewer_id AS reviewer_b, count(*) AS reports,
           count(*) FILTER (WHERE a.flag = b.flag) AS agreed, avg(a.flag) AS x, avg(b.flag) AS y
    FROM v a JOIN v b ON a.report_id = b.report_id AND a.reviewer_id < b.reviewer_id GROUP BY ALL)
SELECT reviewer_a, reviewer_b, reports, agreed,
       CASE WHEN x = y AND x IN (0, 1) THEN NULL
            ELSE (agreed / reports - (x * y + (1 - x) * (1 - y))) / (1 - (x * y + (1 - x) * (1 - y))) END AS kappa
FROM p
"""


def fraud_label_history_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return fraud_label_history(raw.fraud_reports(), raw.report_reviews())


def reviewer_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return reviewer_agreement(RawTables(spark, folder).report_reviews())
