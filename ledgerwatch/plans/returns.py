"""Reports on known fraud: the half-yearly return, how fast fraud is reported, which rules find it,
and what was already known about a transaction's user, card and terminal when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import AMOUNT_DECIMAL, MICROS_PER_DAY, utc_date
from ledgerwatch.operators.rules import RULE_INPUT_COLUMNS, screening_features
from ledgerwatch.operators.timeline import WEEK_BUCKET_SECONDS, Running, user_timeline
from ledgerwatch.plans import ingest, jobs
from ledgerwatch.plans.enrich import alpha2_lookup
from ledgerwatch.plans.ingest import APPLY_STATE_UPDATES_SQL, RESOLVED_FRAUD_LABELS_SQL
from ledgerwatch.plans.screening import RULES
from ledgerwatch.plans.verdicts import FRAUD_LABEL_HISTORY_SQL, fraud_label_history
from ledgerwatch.sources.scratch import store
from ledgerwatch.sources.tables import RawTables

_SPLITS = ["transactions_type", "ea_cardholderpresence", "area"]


def _with_totals(rows: DataFrame, keys: list[str], measures: list) -> DataFrame:
    """``rows`` aggregated by ``keys`` and all of ``_SPLITS``, and again for every choice of those summed over."""
    choices = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(_SPLITS) - 1))).alias("_over")
    shown = {c: F.when(F.col("_over").bitwiseAND(1 << i) != 0, F.lit("all")).otherwise(F.col(c)) for i, c in enumerate(_SPLITS)}
    return rows.select("*", choices).withColumns(shown).groupBy(*keys, *_SPLITS).agg(*measures)


def payment_fraud_return(settled: DataFrame, users: DataFrame, country_codes: DataFrame, labels: DataFrame) -> DataFrame:
    """Payments, fraud and fraud rate per half-year by payment type, cardholder presence and area,
    with a row for every total, in which a summed-over column shows 'all'.

    A payment counts once in each row, with its greatest amount there. Nearly all payments have
    one set of values only: they are summed before totals are made of them. Only those with
    several versions are followed one by one into every total.
    """
    home = users.groupBy("user_id").agg(F.min("country").alias("home"))
    half = F.make_date(F.year(utc_date("created_date")), F.when(F.month(utc_date("created_date")) <= 6, 1).otherwise(7), F.lit(1))
    tidy = lambda c: F.coalesce(F.upper(F.trim(c)), F.lit("missing")).alias(c)
    area = F.when(F.col("home").isNull() | F.col("mapped").isNull(), "missing").when(F.col("home") == F.col("mapped"), "domestic").otherwise("cross-border")
    payments = (
        settled.filter("direction = 'OUTBOUND' and transactions_state in ('COMPLETED', 'REVERTED')")
        .withColumn("code", F.upper(F.trim("ea_merchant_country")))
        .join(alpha2_lookup(country_codes), "code", "left")
        .join(home, "user_id", "left")
        .select("transaction_id", half.alias("half_year"), tidy("transactions_type"), tidy("ea_cardholderpresence"), area.alias("area"), F.col("amount_usd").cast(AMOUNT_DECIMAL).alias("amount"))
        .groupBy("transaction_id", "half_year", *_SPLITS)
        .agg(F.max("amount").alias("amount"))
    )
    versions = F.collect_list(F.struct(*_SPLITS, "amount"))  # of one payment: as many as it was delivered in
    frauds = labels.filter("fraud_flag = 1").select("transaction_id", F.lit(1).alias("fraud"))
    per_id = payments.groupBy("transaction_id", "half_year").agg(versions.alias("v")).join(frauds, "transaction_id", "left")
    flat = lambda rows: rows.select("transaction_id", "half_year", "fraud", F.inline("v"))
    several = _with_totals(flat(per_id.filter(F.size("v") > 1)), ["half_year", "transaction_id", "fraud"], [F.max("amount").alias("amount")])
    sums = [
        F.count("*").alias("payments"),
        F.sum("amount").alias("amount"),
        F.count("fraud").alias("fraud_payments"),
        F.sum(F.when(F.col("fraud") == 1, F.col("amount"))).alias("fraud_amount"),
    ]
    names = ["payments", "amount", "fraud_payments", "fraud_amount"]
    single = flat(per_id.filter(F.size("v") == 1)).groupBy("half_year", *_SPLITS).agg(*sums)
    add = [F.sum(c).alias(c) for c in names]
    both = _with_totals(single, ["half_year"], add).unionByName(several.groupBy("half_year", *_SPLITS).agg(*sums)).groupBy("half_year", *_SPLITS).agg(*add)
    amounts = {c: F.coalesce(F.col(c), F.lit(0)).cast("double") for c in ("amount", "fraud_amount")}
    return both.withColumns(amounts).select("half_year", *_SPLITS, *names, F.try_divide("fraud_amount", "amount").alias("fraud_rate"))


def payment_fraud_return_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    clean = ingest.ingest_transactions(raw.transactions())[0]
    settled = ingest.apply_state_updates(clean, ingest.latest_transaction_state(raw.state_updates()))
    return payment_fraud_return(settled, raw.users(), raw.country_codes(), ingest.resolved_fraud_labels(raw.fraud_reports()))


def fraud_report_maturity(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Share of frauds reported by each day after the transaction, allowing for those still to come.

    A Kaplan-Meier estimate: a transaction counts as at risk for as many days as it has been
    observed, so recent ones do not pass for safe.
    """
    made = transactions.filter("transaction_id is not null").groupBy("transaction_id").agg(F.min("created_date").alias("made"))
    known = reports.filter("fraud_flag = 1").groupBy("transaction_id").agg(F.min("reported_at").alias("reported"))
    end = reports.agg(F.max("reported_at").alias("end"))  # one row
    days = F.floor((F.unix_micros(F.coalesce("reported", "end")) - F.unix_micros("made")) / MICROS_PER_DAY)
    spans = (
        made.join(known, "transaction_id", "left")
        .crossJoin(F.broadcast(end))
        .groupBy(F.greatest(days, F.lit(0)).cast("int").alias("day"))
        .agg(F.count("*").alias("n"), F.count("reported").alias("reported"))
    )
    # from here on there is one row per day of the observed time
    later = Window.orderBy(F.desc("day"))
    at_risk = spans.withColumn("at_risk", F.sum("n").over(later)).filter("reported > 0")
    left = F.product(1 - F.col("reported") / F.col("at_risk")).over(Window.orderBy("day"))
    shares = at_risk.withColumn("unreported_share", left)
    return shares.select(
        "day",
        "at_risk",
        "reported",
        "unreported_share",
        ((1 - F.col("unreported_share")) / (1 - F.min("unreported_share").over(Window.partitionBy()))).alias("arrived_share"),
    )


def fraud_report_maturity_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return fraud_report_maturity(raw.transactions(), raw.fraud_reports())


def rule_priority_order(enriched: DataFrame, labels: DataFrame) -> DataFrame:
    """The thirteen rules in the order in which each adds most fraud to what those before it catch.

    Reviewed transactions are counted by which rules catch them. There are at most 2^13 such
    combinations per verdict, whatever the input, and the order is chosen from these counts.
    """
    rules = [rule for of_set in RULES.values() for rule in of_set]
    caught = sum((F.coalesce(rule.column(), F.lit(False)).cast("int") * (1 << i) for i, rule in enumerate(rules)), F.lit(0))
    per_id = screening_features(enriched.select(*RULE_INPUT_COLUMNS)).groupBy("transaction_id").agg(F.bit_or(caught).alias("caught"))
    counts = per_id.join(labels.select("transaction_id", "fraud_flag"), "transaction_id").groupBy("caught", "fraud_flag").count().collect()
    left = {flag: {r["caught"]: r["count"] for r in counts if r["fraud_flag"] == flag} for flag in (0, 1)}
    frauds, found, alarms, rows = sum(left[1].values()), 0, 0, []
    waiting = {rule.rule_id: 1 << i for i, rule in enumerate(rules)}
    while waiting:
        new = {rule: [sum(n for c, n in left[flag].items() if c & bit) for flag in (1, 0)] for rule, bit in waiting.items()}
        rule = min(waiting, key=lambda r: (-new[r][0], new[r][1], r))
        bit, (hits, misses) = waiting.pop(rule), new[rule]
        found, alarms = found + hits, alarms + misses
        left = {flag: {c: n for c, n in by.items() if not c & bit} for flag, by in left.items()}
        rows.append((len(rows) + 1, rule, hits, misses, found / frauds if frauds else None, found / (found + alarms) if found + alarms else None))
    schema = "position int, rule string, new_frauds bigint, new_false_alarms bigint, recall double, precision double"
    return enriched.sparkSession.createDataFrame(rows, schema)


def rule_priority_order_job(spark: SparkSession, folder: str) -> DataFrame:
    labels = ingest.resolved_fraud_labels(RawTables(spark, folder).fraud_reports())
    return rule_priority_order(jobs.reviewed_histories(spark, folder, labels), labels)


def known_fraud_features(clean: DataFrame, transactions: DataFrame, messages: DataFrame, history: DataFrame) -> DataFrame:
    """For each transaction, how many others of its user, card and terminal were known frauds when it was made.

    Every period in which a verdict of fraud held raises the count of its user, card and terminal
    by one at its start and lowers it at its end. A running count over these steps and the
    transactions, balanced over busy users and terminals, gives what was known at any moment.
    The rows are stored after each count, since a timeline reads them twice.
    """
    message = messages.groupBy("transaction_id").agg(F.min(F.struct("card_id", "terminal_id")).alias("m")).select("transaction_id", "m.*")
    periods = store(history.filter("fraud_flag = 1").select("transaction_id", "valid_from", "valid_to"), "fraud-periods")
    own = periods.select(F.col("transaction_id").alias("_id"), "valid_from", "valid_to")
    holds = (F.col("transaction_id") == F.col("_id")) & (F.col("valid_from") <= F.col("created_date")) & (F.col("valid_to").isNull() | (F.col("created_date") < F.col("valid_to")))
    rows = clean.select("transaction_id", "user_id", "created_date").join(message, "transaction_id", "left").join(own, holds, "left")
    rows = rows.select("transaction_id", "user_id", "card_id", "terminal_id", "created_date", F.col("_id").isNotNull().cast("int").alias("_own"))
    for key, links in (("user_id", transactions), ("card_id", messages), ("terminal_id", messages)):
        name = key.replace("_id", "_frauds")
        ends = F.array(F.struct(F.col("valid_from").alias("created_date"), F.lit(1).alias("_step")), F.struct(F.col("valid_to").alias("created_date"), F.lit(-1).alias("_step")))
        steps = links.filter(F.col(key).isNotNull()).select("transaction_id", key).join(periods, "transaction_id").distinct().select(key, F.inline(ends)).filter("created_date is not null")
        rows = store(rows, "known-frauds")
        both = rows.filter(F.col(key).isNotNull()).withColumn("_step", F.lit(0)).unionByName(steps, allowMissingColumns=True)
        # a step has no row of its own and sorts before the transactions of its moment
        counted = user_timeline(
            both,
            user=key,
            order=("created_date", "_own"),
            running=[Running("_up", F.col("_step") == 1), Running("_down", F.col("_step") == -1)],
            bucket_seconds=WEEK_BUCKET_SECONDS,
        )
        known = (F.col("_up") - F.col("_down") - F.col("_own")).cast("long")
        unknown = rows.filter(F.col(key).isNull()).withColumn(name, F.lit(None).cast("long"))
        rows = counted.filter("_step = 0").select(*rows.columns, known.alias(name)).unionByName(unknown)
    return rows.drop("_own").select("transaction_id", "user_id", "card_id", "terminal_id", "created_date", "user_frauds", "card_frauds", "terminal_frauds")


def known_fraud_features_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    clean = ingest.ingest_transactions(raw.transactions())[0]
    return known_fraud_features(clean, raw.transactions(), raw.card_messages(), fraud_label_history(raw.fraud_reports(), raw.report_reviews()))


PAYMENT_FRAUD_RETURN_SQL = f"""
WITH lookup AS (
  SELECT alpha3 AS code, min(alpha2) AS mapped FROM country_codes GROUP BY alpha3
  UNION ALL SELECT alpha2, alpha2 FROM country_codes),
home AS (SELECT user_id, min(country) AS home FROM bank_users GROUP BY user_id),
labels AS ({RESOLVED_FRAUD_LABELS_SQL}),
p AS (
  SELECT t.transaction_id, coalesce(f.fraud_flag, 0) AS fraud, t.amount_usd,
         make_date(year(t.created_date AT TIME ZONE 'UTC'), CASE WHEN month(t.created_date AT TIME ZONE 'UTC') <= 6 THEN 1 ELSE 7 END, 1) AS half_year,
         coalesce(upper(trim(t.transactions_type)), 'missing') AS ty, coalesce(upper(trim(t.ea_cardholderpresence)), 'missing') AS pr,
         CASE WHEN h.home IS NULL OR l.mapped IS NULL THEN 'missing' WHEN h.home = l.mapped THEN 'domestic' ELSE 'cross-border' END AS ar
  FROM ({APPLY_STATE_UPDATES_SQL}) t LEFT JOIN home h ON t.user_id = h.user_id
  LEFT JOIN lookup l ON upper(trim(t.ea_merchant_country)) = l.code LEFT JOIN labels f ON f.transaction_id = t.transaction_id
  WHERE t.direction = 'OUTBOUND' AND t.transactions_state IN ('COMPLETED', 'REVERTED')),
g AS (
  SELECT half_year, transaction_id, fraud, max(amount_usd) AS amount, CASE WHEN grouping(ty) = 1 THEN 'all' ELSE ty END AS ty,
         CASE WHEN grouping(pr) = 1 THEN 'all' ELSE pr END AS pr, CASE WHEN grouping(ar) = 1 THEN 'all' ELSE ar END AS ar
  FROM p GROUP BY half_year, transaction_id, fraud, CUBE (p.ty, p.pr, p.ar))
SELECT half_year, ty AS transactions_type, pr AS ea_cardholderpresence, ar AS area, count(*) AS payments, coalesce(sum(amount), 0) AS amount,
       count(*) FILTER (WHERE fraud = 1) AS fraud_payments, coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) AS fraud_amount,
       coalesce(sum(amount) FILTER (WHERE fraud = 1), 0) / nullif(coalesce(sum(amount), 0), 0) AS fraud_rate
FROM g GROUP BY half_year, ty, pr, ar
"""

FRAUD_REPORT_MATURITY_SQL = """
WITH t AS (SELECT transaction_id, min(created_date) AS made FROM bank_transactions WHERE transaction_id IS NOT NULL GROUP BY 1),
f AS (SELECT transaction_id, min(reported_at) AS reported FROM fraud_reports WHERE fraud_flag = 1 GROUP BY 1),
s AS (
  SELECT greatest(0, CAST(floor((epoch_us(coalesce(reported, (SELECT max(reported_at) FROM fraud_reports))) - epoch_us(made)) / 86400000000.0) AS INTEGER)) AS day,
         reported FROM t LEFT JOIN f USING (transaction_id)),
d AS (SELECT day, count(*) AS n, count(reported) AS reported FROM s GROUP BY day),
r AS (SELECT day, sum(n) OVER (ORDER BY day DESC) AS at_risk, reported FROM d),
k AS (SELECT *, product(1 - reported / at_risk) OVER (ORDER BY day) AS unreported_share FROM r WHERE reported > 0)
SELECT day, CAST(at_risk AS BIGINT) AS at_risk, reported, unreported_share, (1 - unreported_share) / (1 - min(unreported_share) OVER ()) AS arrived_share FROM k
"""

KNOWN_FRAUD_FEATURES_SQL = f"""
WITH h AS (SELECT * FROM ({FRAUD_LABEL_HISTORY_SQL}) WHERE fraud_flag = 1),
m AS (SELECT DISTINCT transaction_id, card_id, terminal_id FROM card_messages),
u AS (SELECT DISTINCT transaction_id, user_id FROM bank_transactions),
t AS (SELECT row_number() OVER () AS i, c.transaction_id, c.user_id, m.card_id, m.terminal_id, c.created_date
      FROM (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL) c LEFT JOIN m USING (transaction_id)),
hits AS (
  SELECT t.i, 'u' AS kind FROM t JOIN u ON u.user_id = t.user_id JOIN h ON h.transaction_id = u.transaction_id
  WHERE h.transaction_id <> t.transaction_id AND h.valid_from <= t.created_date AND (h.valid_to IS NULL OR t.created_date < h.valid_to)
  UNION ALL SELECT t.i, 'c' FROM t JOIN m ON m.card_id = t.card_id JOIN h ON h.transaction_id = m.transaction_id
  WHERE h.transaction_id <> t.transaction_id AND h.valid_from <= t.created_date AND (h.valid_to IS NULL OR t.created_date < h.valid_to)
  UNION ALL SELECT t.i, 't' FROM t JOIN m ON m.terminal_id = t.terminal_id JOIN h ON h.transaction_id = m.transaction_id
  WHERE h.transaction_id <> t.transaction_id AND h.valid_from <= t.created_date AND (h.valid_to IS NULL OR t.created_date < h.valid_to)),
n AS (SELECT i, count(*) FILTER (WHERE kind = 'u') AS u, count(*) FILTER (WHERE kind = 'c') AS c, count(*) FILTER (WHERE kind = 't') AS t FROM hits GROUP BY i)
SELECT t.transaction_id, t.user_id, t.card_id, t.terminal_id, t.created_date, CASE WHEN t.user_id IS NOT NULL THEN coalesce(n.u, 0) END AS user_frauds,
       CASE WHEN t.card_id IS NOT NULL THEN coalesce(n.c, 0) END AS card_frauds, CASE WHEN t.terminal_id IS NOT NULL THEN coalesce(n.t, 0) END AS terminal_frauds
FROM t LEFT JOIN n ON n.i = t.i
"""
