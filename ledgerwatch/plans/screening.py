"""Rule-based screening: the three classifiers, their per-rule hits and the reports on them.

Every job here derives its history features from one ``screening_features`` pass, so a
job that needs all three rule sets still shuffles the enriched rows only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import decimal_sum, exact_mean, is_foreign, utc_date
from ledgerwatch.operators.rules import (
    RULE_INPUT_COLUMNS,
    AdaptiveThresholds,
    StaticThresholds,
    VelocityThresholds,
    adaptive_rules,
    any_flag,
    rule_flags,
    screening_features,
    static_rules,
    velocity_rules,
)
from ledgerwatch.operators.timeline import Trailing, user_timeline
from ledgerwatch.sources.schemas import ENRICHED_COLUMNS

CORE_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount_usd",
    "transactions_type",
    "transactions_state",
    "ea_merchant_country",
    "direction",
    "created_date",
]
ROW_ID = ["transaction_id", "user_id", "created_date"]

RULES = {
    "static": static_rules(),
    "velocity": velocity_rules(),
    "adaptive": adaptive_rules(),
}


def classify_static(enriched: DataFrame, th: StaticThresholds = StaticThresholds()) -> DataFrame:
    """Enriched rows plus is_fraud from rules A1-A5 (missing merchant code, decline with history,
    foreign card use, card-not-present risky merchant, declined transfer burst)."""
    features = screening_features(enriched, sets=("static",), static=th)
    return features.select(*ENRICHED_COLUMNS, any_flag(static_rules(th)).alias("is_fraud"))


def classify_velocity(enriched: DataFrame, th: VelocityThresholds = VelocityThresholds()) -> DataFrame:
    """Trailing counts of meaningful declines, cash withdrawals and foreign use, and is_fraud
    from rules B1-B4."""
    features = screening_features(enriched.select(*RULE_INPUT_COLUMNS), sets=("velocity",), velocity=th)
    return features.select(
        *CORE_COLUMNS,
        F.col("declined_over10_5d").alias("declined_txn_5d"),
        F.col("atm_over10_3d").alias("atm_txn_3d"),
        F.col("cross_border_over10_90d").alias("cross_border_txn_90d"),
        any_flag(velocity_rules(th)).alias("is_fraud"),
    )


def classify_adaptive(enriched: DataFrame, th: AdaptiveThresholds = AdaptiveThresholds()) -> DataFrame:
    """Trailing counts, per-user baselines over the whole history and is_fraud from rules C1-C4."""
    features = screening_features(enriched.select(*RULE_INPUT_COLUMNS), sets=("adaptive",), adaptive=th)
    return features.select(
        *CORE_COLUMNS,
        F.col("declined_5d").alias("declined_txn_5d"),
        F.col("atm_3d").alias("atm_txn_3d"),
        F.col("cross_border_90d").alias("cross_border_txn_90d"),
        "avg_txn_amount",
        "past_declined_count",
        "avg_cross_border_threshold",
        any_flag(adaptive_rules(th)).alias("is_fraud"),
    )


def rule_hits(enriched: DataFrame, rule_set: str) -> DataFrame:
    """One row per enriched row with a boolean per rule of ``rule_set``, so that no rule hides another."""
    features = screening_features(enriched.select(*RULE_INPUT_COLUMNS), sets=(rule_set,))
    return features.select(*ROW_ID, *[c.alias(n) for n, c in rule_flags(features, RULES[rule_set]).items()])


def trailing_activity_features(enriched: DataFrame) -> DataFrame:
    """Every trailing count the rule sets use, once per enriched row."""
    foreign = is_foreign()
    big = F.col("amount_usd") > 10
    declined = F.col("transactions_state") == "DECLINED"
    atm = F.col("transactions_type") == "ATM"
    specs = [
        Trailing("rows_24h", 86_400),
        Trailing("declined_5d", 432_000, declined),
        Trailing("atm_3d", 259_200, atm),
        Trailing("cross_border_90d", 7_776_000, foreign),
        Trailing("declined_over10_5d", 432_000, declined & big),
        Trailing("atm_over10_3d", 259_200, atm & big),
        Trailing("cross_border_over10_90d", 7_776_000, foreign & big),
    ]
    inputs = enriched.select(*ROW_ID, "transactions_state", "transactions_type", "amount_usd",
                             "ea_merchant_country", "country")
    counted = user_timeline(inputs, trailing=specs)
    return counted.select(*ROW_ID, *[s.name for s in specs])


VELOCITY_COUNTS = ("rows_24h", "declined_5d", "atm_3d", "cross_border_90d")


def percentile_label(q: float) -> str:
    """Column suffix of a percentile: 0.5 -> p50, 0.995 -> p99_5."""
    return "p" + f"{q * 100:g}".replace(".", "_")


def user_velocity_percentiles(
    enriched: DataFrame,
    percentiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    counts: tuple[str, ...] = VELOCITY_COUNTS,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per known user: rows, and for each trailing count that a rule compares with one fixed
    limit for everybody, the percentiles of its values over the user's rows.

    A limit can then follow the user (flag a count above the user's own 99th percentile)
    instead of treating a heavy but steady user like a sudden burst. ``percentile_approx``
    keeps a mergeable sketch per group, so a busy user's rows are combined map-side like any
    other aggregate; the rank error is at most 1/``accuracy`` of the user's rows, and a user
    with fewer rows than ``accuracy`` gets exact nearest-rank values.
    """
    features = trailing_activity_features(enriched).filter(F.col("user_id").isNotNull())
    sketches = features.groupBy("user_id").agg(
        F.count("*").alias("rows"),
        *[F.percentile_approx(c, list(percentiles), accuracy).alias(f"_{c}") for c in counts],
    )
    return sketches.select(
        "user_id",
        "rows",
        *[
            F.col(f"_{c}")[i].alias(f"{c}_{percentile_label(q)}")
            for c in counts
            for i, q in enumerate(percentiles)
        ],
    )


def user_baselines(enriched: DataFrame, th: AdaptiveThresholds = AdaptiveThresholds()) -> DataFrame:
    """Per known user: rows, mean amount, declines over the whole history and the
    cross-border threshold (factor times the mean trailing 90-day foreign count)."""
    counted = user_timeline(
        enriched.filter(F.col("user_id").isNotNull()).select(
            "user_id", "created_date", "amount_usd", "transactions_state", "ea_merchant_country", "country"
        ),
        trailing=[Trailing("_cb", th.cross_border_seconds, is_foreign())],
    )
    return counted.groupBy("user_id").agg(
        F.count("*").alias("row_count"),
        exact_mean("amount_usd").alias("avg_txn_amount"),
        F.count_if(F.col("transactions_state") == "DECLINED").alias("past_declined_count"),
        (F.avg("_cb") * F.lit(th.cross_border_factor)).alias("avg_cross_border_threshold"),
    )


def all_verdicts(enriched: DataFrame) -> DataFrame:
    """Enriched rows with all history features and the three is_fraud verdicts (one pass)."""
    features = screening_features(enriched.select(*RULE_INPUT_COLUMNS))
    return features.withColumns(
        {f"is_fraud_{name}": any_flag(rules) for name, rules in RULES.items()}
    )


def transaction_verdicts(enriched: DataFrame) -> DataFrame:
    """Per transaction id: whether each classifier flags any of its rows, and how many do."""
    verdicts = all_verdicts(enriched).filter(F.col("transaction_id").isNotNull())
    per_id = verdicts.groupBy("transaction_id").agg(
        *[F.max(f"is_fraud_{n}").cast("int").alias(f"is_fraud_{n}") for n in RULES]
    )
    return per_id.withColumn(
        "flagged_by", (F.col("is_fraud_static") + F.col("is_fraud_velocity") + F.col("is_fraud_adaptive")).cast("int")
    )


def rule_coverage_counts(enriched: DataFrame) -> DataFrame:
    """For each of the thirteen rules: rows it matches, and rows only it matches in its set."""
    features = screening_features(enriched.select(*RULE_INPUT_COLUMNS))
    flags = {}
    for rules in RULES.values():
        flags.update({r.rule_id: r.column() for r in rules})
    flagged = features.select(*[c.alias(n) for n, c in flags.items()])
    measures = []
    for set_name, rules in RULES.items():
        ids = [r.rule_id for r in rules]
        for rid in ids:
            others = F.lit(False)
            for other in ids:
                if other != rid:
                    others = others | F.col(other)
            measures.append(F.count_if(F.col(rid)).alias(f"{rid}_all"))
            measures.append(F.count_if(F.col(rid) & ~others).alias(f"{rid}_sole"))
    totals = flagged.agg(*measures)
    entries = [
        F.struct(
            F.lit(r.rule_id).alias("rule"),
            F.lit(set_name).alias("classifier"),
            F.col(f"{r.rule_id}_all").cast("long").alias("rows_matching"),
            F.col(f"{r.rule_id}_sole").cast("long").alias("sole_matches"),
        )
        for set_name, rules in RULES.items()
        for r in rules
    ]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def classifier_agreement(verdicts: DataFrame) -> DataFrame:
    """Transaction ids per combination of the three verdicts, and their share of all ids."""
    combinations = verdicts.groupBy("is_fraud_static", "is_fraud_velocity", "is_fraud_adaptive").agg(F.count("*").alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy())  # at most eight rows
    return combinations.withColumn("share", F.col("transactions") / total)


def daily_fraud_kpis(enriched: DataFrame) -> DataFrame:
    """Per UTC day of the transaction: rows, declines, flags per classifier, flagged amount."""
    verdicts = all_verdicts(enriched)
    return verdicts.groupBy(utc_date("created_date").alias("day")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("transactions_state") == "DECLINED").alias("declined"),
        *[F.count_if(F.col(f"is_fraud_{n}") == 1).alias(f"flagged_{n}") for n in RULES],
        F.coalesce(
            decimal_sum(F.when(F.col("is_fraud_adaptive") == 1, F.col("amount_usd"))), F.lit(0.0)
        ).alias("flagged_amount"),
    )


def user_risk_summary(transactions: DataFrame, users: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per known-or-unknown non-NULL user id: activity, declines and rule flags."""
    known_tx = transactions.filter(F.col("user_id").isNotNull())
    activity = known_tx.groupBy("user_id").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("transactions_state") == "DECLINED").alias("declined"),
        F.min("created_date").alias("first_seen"),
        F.max("created_date").alias("last_seen"),
    )
    flags = (
        all_verdicts(enriched)
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *[F.count_if(F.col(f"is_fraud_{n}") == 1).alias(f"flagged_{n}") for n in RULES],
            decimal_sum(F.when(F.col("is_fraud_adaptive") == 1, F.col("amount_usd"))).alias("flagged_amount"),
        )
    )
    known = users.select("user_id").distinct().withColumn("known_user", F.lit(True))
    out = activity.join(flags, on="user_id", how="left").join(known, on="user_id", how="left")
    return out.select(
        "user_id",
        F.col("transactions").cast("long"),
        F.col("declined").cast("long"),
        "first_seen",
        "last_seen",
        *[F.coalesce(F.col(f"flagged_{n}"), F.lit(0)).cast("long").alias(f"flagged_{n}") for n in RULES],
        F.coalesce(F.col("flagged_amount"), F.lit(0.0)).alias("flagged_amount"),
        F.coalesce(F.col("known_user"), F.lit(False)).alias("known_user"),
    )


def merchant_country_risk(adaptive: DataFrame) -> DataFrame:
    """Per raw merchant country: rows, decline rate, adaptive flag rate and distinct users."""
    per_country = adaptive.groupBy("ea_merchant_country").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("transactions_state") == "DECLINED").alias("declined"),
        F.count_if(F.col("is_fraud") == 1).alias("flagged"),
        F.count_distinct("user_id").alias("users"),
    )
    return per_country.select(
        "ea_merchant_country",
        "rows",
        "declined",
        (F.col("declined") / F.col("rows")).alias("decline_rate"),
        "flagged",
        (F.col("flagged") / F.col("rows")).alias("flag_rate"),
        "users",
    )


def rule_performance_vs_labels(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Precision and recall of each classifier against the resolved review verdicts."""
    joined = verdicts.join(labels.select("transaction_id", "fraud_flag"), on="transaction_id", how="inner")
    measures = [F.count("*").alias("labelled"), F.count_if(F.col("fraud_flag") == 1).alias("positives")]
    for n in RULES:
        hit = F.col(f"is_fraud_{n}") == 1
        measures.append(F.count_if(hit).alias(f"{n}_flagged"))
        measures.append(F.count_if(hit & (F.col("fraud_flag") == 1)).alias(f"{n}_tp"))
    totals = joined.agg(*measures)
    entries = [
        F.struct(
            F.lit(n).alias("classifier"),
            F.col("labelled").cast("long").alias("labelled"),
            F.col(f"{n}_flagged").cast("long").alias("flagged"),
            F.col(f"{n}_tp").cast("long").alias("true_positives"),
            F.try_divide(F.col(f"{n}_tp").cast("double"), F.col(f"{n}_flagged")).alias("precision"),
            F.try_divide(F.col(f"{n}_tp").cast("double"), F.col("positives")).alias("recall"),
        )
        for n in RULES
    ]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


# Amount floors tried by the sweep, in US dollars.
DEFAULT_AMOUNT_FLOORS = (0.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0)


def flagged_amounts(enriched: DataFrame) -> DataFrame:
    """Per transaction id and classifier: the largest amount among the id's flagged rows
    (``flag_amount_<classifier>``), NULL when no row with an amount is flagged."""
    verdicts = all_verdicts(enriched).filter(F.col("transaction_id").isNotNull())
    return verdicts.groupBy("transaction_id").agg(
        *[
            F.max(F.when(F.col(f"is_fraud_{n}") == 1, F.col("amount_usd"))).alias(f"flag_amount_{n}")
            for n in RULES
        ]
    )


def amount_floor_sweep(
    flag_amounts: DataFrame, labels: DataFrame, floors: tuple[float, ...] = DEFAULT_AMOUNT_FLOORS
) -> DataFrame:
    """Precision and recall of each classifier against the review verdicts when it also
    requires the amount to exceed a floor, for every floor in ``floors``.

    A labelled transaction counts as flagged at floor T when its ``flag_amount_<classifier>``
    is above T. Labelled rows are first counted per classifier, verdict and floor bin (the
    number of floors below the amount), so what is expanded to every floor is at most
    (classifiers x (floors + 1)) rows, however many labels there are.
    """
    grid = sorted({float(f) for f in floors})
    joined = flag_amounts.join(
        labels.select("transaction_id", "fraud_flag"), on="transaction_id", how="inner"
    )
    per_classifier = joined.select(
        F.col("fraud_flag"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("classifier"), F.col(f"flag_amount_{n}").alias("amount"))
                    for n in RULES
                ]
            )
        ).alias("c"),
    )
    floors_below = sum(
        (F.when(F.col("c.amount") > F.lit(t), F.lit(1)).otherwise(F.lit(0)) for t in grid), F.lit(0)
    )
    bins = per_classifier.groupBy(F.col("c.classifier").alias("classifier"), floors_below.alias("bin")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("fraud_flag") == 1).alias("positives")
    )
    at_floor = bins.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))).alias("floor_index"))
    above = F.col("floor_index") < F.col("bin")
    swept = at_floor.groupBy("classifier", "floor_index").agg(
        F.sum("rows").alias("labelled"),
        F.sum("positives").alias("positives"),
        F.sum(F.when(above, F.col("rows")).otherwise(F.lit(0))).alias("flagged"),
        F.sum(F.when(above, F.col("positives")).otherwise(F.lit(0))).alias("true_positives"),
    )
    floor_values = F.array(*[F.lit(t) for t in grid])
    return swept.select(
        "classifier",
        F.element_at(floor_values, F.col("floor_index") + 1).alias("amount_floor"),
        F.col("labelled").cast("long").alias("labelled"),
        F.col("positives").cast("long").alias("positives"),
        F.col("flagged").cast("long").alias("flagged"),
        F.col("true_positives").cast("long").alias("true_positives"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("true_positives").cast("double"), F.col("positives")).alias("recall"),
    )


def rule_threshold_sweep(
    enriched: DataFrame, labels: DataFrame, floors: tuple[float, ...] = DEFAULT_AMOUNT_FLOORS
) -> DataFrame:
    """Precision and recall of each classifier at each amount floor, against review verdicts."""
    return amount_floor_sweep(flagged_amounts(enriched), labels, floors)


# --- Reference SQL (DuckDB, over the raw tables registered under their names) -----------

_FEATURES_SQL = """
WITH e AS (
  SELECT t.*, u.birth_year, u.country, u.city, u.created_date AS registered_date,
         u.user_settings_crypto_unlocked, u.plan, u.attributes_notifications_marketing_push,
         u.attributes_notifications_marketing_email, u.num_contacts, u.num_referrals, u.num_successful_referrals,
         epoch_us(t.created_date) // 1000000 AS es,
         (t.ea_merchant_country IS NOT NULL AND u.country <> left(t.ea_merchant_country, 2)) AS foreign_row
  FROM bank_transactions t LEFT JOIN bank_users u ON t.user_id = u.user_id
), w AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id ORDER BY created_date NULLS FIRST, transaction_id NULLS FIRST,
                       transactions_state NULLS FIRST) AS seq_position,
    count(*) OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW) AS rows_24h,
    count(*) FILTER (WHERE transactions_state = 'DECLINED')
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 432000 PRECEDING AND CURRENT ROW) AS declined_5d,
    count(*) FILTER (WHERE transactions_type = 'ATM')
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 259200 PRECEDING AND CURRENT ROW) AS atm_3d,
    count(*) FILTER (WHERE foreign_row)
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 7776000 PRECEDING AND CURRENT ROW) AS cross_border_90d,
    count(*) FILTER (WHERE transactions_state = 'DECLINED' AND amount_usd > 10)
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 432000 PRECEDING AND CURRENT ROW) AS declined_over10_5d,
    count(*) FILTER (WHERE transactions_type = 'ATM' AND amount_usd > 10)
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 259200 PRECEDING AND CURRENT ROW) AS atm_over10_3d,
    count(*) FILTER (WHERE foreign_row AND amount_usd > 10)
      OVER (PARTITION BY user_id ORDER BY es RANGE BETWEEN 7776000 PRECEDING AND CURRENT ROW) AS cross_border_over10_90d
  FROM e
), ua AS (
  SELECT user_id, avg(amount_usd) AS avg_txn_amount,
         count(*) FILTER (WHERE transactions_state = 'DECLINED') AS past_declined_count,
         avg(cross_border_90d) * 2.5 AS avg_cross_border_threshold,
         avg(cross_border_over10_90d) AS user_mean_cross_border_over10
  FROM w WHERE user_id IS NOT NULL GROUP BY user_id
), f AS (
  SELECT w.*, ua.avg_txn_amount, ua.past_declined_count, ua.avg_cross_border_threshold,
         ua.user_mean_cross_border_over10
  FROM w LEFT JOIN ua ON w.user_id = ua.user_id
), r AS (
  SELECT f.*,
    coalesce(ea_merchant_mcc IS NULL AND transactions_type NOT IN ('TRANSFER', 'TOPUP', 'EXCHANGE', 'FEE')
             AND amount_usd > 50, false) AS a1,
    coalesce(transactions_state = 'DECLINED' AND seq_position >= 3
             AND transactions_type NOT IN ('TRANSFER', 'TOPUP', 'EXCHANGE') AND amount_usd > 50, false) AS a2,
    coalesce(foreign_row AND transactions_type IN ('CARD_PAYMENT', 'ATM') AND amount_usd > 50, false) AS a3,
    coalesce(coalesce(ea_cardholderpresence, 'FALSE') = 'FALSE' AND direction = 'OUTBOUND' AND amount_usd > 50
             AND ea_merchant_mcc IN (4829, 5967, 7273, 7995, 6051, 4111, 4814, 5962), false) AS a4,
    coalesce(transactions_state = 'DECLINED' AND transactions_type = 'TRANSFER' AND amount_usd > 50
             AND rows_24h >= 2, false) AS a5,
    coalesce(declined_over10_5d >= 25, false) AS b1,
    coalesce(cross_border_over10_90d >= 10 AND cross_border_over10_90d > 2 * user_mean_cross_border_over10, false) AS b2,
    coalesce(transactions_type = 'ATM' AND atm_over10_3d >= 8, false) AS b3,
    coalesce(transactions_type IN ('TRANSFER', 'WIRE_TRANSFER') AND direction = 'OUTBOUND'
             AND amount_usd > 5000, false) AS b4,
    coalesce(declined_5d >= 15 AND amount_usd > 10, false) AS c1,
    coalesce(transactions_type = 'ATM' AND cross_border_90d > avg_cross_border_threshold
             AND amount_usd > 200, false) AS c2,
    coalesce(transactions_type = 'ATM' AND atm_3d >= 5 AND amount_usd > 250, false) AS c3,
    coalesce(transactions_type IN ('TRANSFER', 'WIRE_TRANSFER') AND direction = 'OUTBOUND'
             AND amount_usd > 5 * avg_txn_amount AND amount_usd > 500 AND past_declined_count > 5, false) AS c4
  FROM f
), v AS (
  SELECT r.*,
    CAST(CASE WHEN a1 OR a2 OR a3 OR a4 OR a5 THEN 1 ELSE 0 END AS INTEGER) AS is_fraud_static,
    CAST(CASE WHEN b1 OR b2 OR b3 OR b4 THEN 1 ELSE 0 END AS INTEGER) AS is_fraud_velocity,
    CAST(CASE WHEN c1 OR c2 OR c3 OR c4 THEN 1 ELSE 0 END AS INTEGER) AS is_fraud_adaptive
  FROM r
)
"""

_ENRICHED_LIST = """transaction_id, user_id, transactions_type, transactions_currency, amount_usd,
  transactions_state, ea_cardholderpresence, ea_merchant_mcc, ea_merchant_city, ea_merchant_country,
  direction, created_date, birth_year, country, city, registered_date, user_settings_crypto_unlocked, plan,
  attributes_notifications_marketing_push, attributes_notifications_marketing_email, num_contacts,
  num_referrals, num_successful_referrals"""
_CORE_LIST = """transaction_id, user_id, amount_usd, transactions_type, transactions_state,
  ea_merchant_country, direction, created_date"""

CLASSIFY_STATIC_SQL = _FEATURES_SQL + f"SELECT {_ENRICHED_LIST}, is_fraud_static AS is_fraud FROM v"

CLASSIFY_VELOCITY_SQL = _FEATURES_SQL + f"""
SELECT {_CORE_LIST}, declined_over10_5d AS declined_txn_5d, atm_over10_3d AS atm_txn_3d,
  cross_border_over10_90d AS cross_border_txn_90d, is_fraud_velocity AS is_fraud FROM v"""

CLASSIFY_ADAPTIVE_SQL = _FEATURES_SQL + f"""
SELECT {_CORE_LIST}, declined_5d AS declined_txn_5d, atm_3d AS atm_txn_3d, cross_border_90d AS cross_border_txn_90d,
  avg_txn_amount, past_declined_count, avg_cross_border_threshold, is_fraud_adaptive AS is_fraud FROM v"""

STATIC_RULE_HITS_SQL = _FEATURES_SQL + "SELECT transaction_id, user_id, created_date, a1, a2, a3, a4, a5 FROM v"
VELOCITY_RULE_HITS_SQL = _FEATURES_SQL + "SELECT transaction_id, user_id, created_date, b1, b2, b3, b4 FROM v"
ADAPTIVE_RULE_HITS_SQL = _FEATURES_SQL + "SELECT transaction_id, user_id, created_date, c1, c2, c3, c4 FROM v"

TRAILING_ACTIVITY_FEATURES_SQL = _FEATURES_SQL + """
SELECT transaction_id, user_id, created_date, rows_24h, declined_5d, atm_3d, cross_border_90d,
       declined_over10_5d, atm_over10_3d, cross_border_over10_90d FROM v"""

USER_BASELINES_SQL = _FEATURES_SQL + """
SELECT user_id, count(*) AS row_count, avg(amount_usd) AS avg_txn_amount,
       count(*) FILTER (WHERE transactions_state = 'DECLINED') AS past_declined_count,
       avg(cross_border_90d) * 2.5 AS avg_cross_border_threshold
FROM v WHERE user_id IS NOT NULL GROUP BY user_id"""

TRANSACTION_VERDICTS_SQL = _FEATURES_SQL + """
SELECT transaction_id, max(is_fraud_static) AS is_fraud_static, max(is_fraud_velocity) AS is_fraud_velocity,
       max(is_fraud_adaptive) AS is_fraud_adaptive,
       CAST(max(is_fraud_static) + max(is_fraud_velocity) + max(is_fraud_adaptive) AS INTEGER) AS flagged_by
FROM v WHERE transaction_id IS NOT NULL GROUP BY transaction_id"""

CLASSIFIER_AGREEMENT_SQL = f"""
WITH verdicts AS ({TRANSACTION_VERDICTS_SQL})
SELECT is_fraud_static, is_fraud_velocity, is_fraud_adaptive, count(*) AS transactions,
       count(*) / (SELECT count(*) FROM verdicts) AS share
FROM verdicts GROUP BY 1, 2, 3"""

RULE_COVERAGE_COUNTS_SQL = _FEATURES_SQL + """
SELECT * FROM (
  SELECT 'A1' AS rule, 'static' AS classifier, count(*) FILTER (WHERE a1) AS rows_matching,
         count(*) FILTER (WHERE a1 AND NOT (a2 OR a3 OR a4 OR a5)) AS sole_matches FROM v
  UNION ALL SELECT 'A2', 'static', count(*) FILTER (WHERE a2), count(*) FILTER (WHERE a2 AND NOT (a1 OR a3 OR a4 OR a5)) FROM v
  UNION ALL SELECT 'A3', 'static', count(*) FILTER (WHERE a3), count(*) FILTER (WHERE a3 AND NOT (a1 OR a2 OR a4 OR a5)) FROM v
  UNION ALL SELECT 'A4', 'static', count(*) FILTER (WHERE a4), count(*) FILTER (WHERE a4 AND NOT (a1 OR a2 OR a3 OR a5)) FROM v
  UNION ALL SELECT 'A5', 'static', count(*) FILTER (WHERE a5), count(*) FILTER (WHERE a5 AND NOT (a1 OR a2 OR a3 OR a4)) FROM v
  UNION ALL SELECT 'B1', 'velocity', count(*) FILTER (WHERE b1), count(*) FILTER (WHERE b1 AND NOT (b2 OR b3 OR b4)) FROM v
  UNION ALL SELECT 'B2', 'velocity', count(*) FILTER (WHERE b2), count(*) FILTER (WHERE b2 AND NOT (b1 OR b3 OR b4)) FROM v
  UNION ALL SELECT 'B3', 'velocity', count(*) FILTER (WHERE b3), count(*) FILTER (WHERE b3 AND NOT (b1 OR b2 OR b4)) FROM v
  UNION ALL SELECT 'B4', 'velocity', count(*) FILTER (WHERE b4), count(*) FILTER (WHERE b4 AND NOT (b1 OR b2 OR b3)) FROM v
  UNION ALL SELECT 'C1', 'adaptive', count(*) FILTER (WHERE c1), count(*) FILTER (WHERE c1 AND NOT (c2 OR c3 OR c4)) FROM v
  UNION ALL SELECT 'C2', 'adaptive', count(*) FILTER (WHERE c2), count(*) FILTER (WHERE c2 AND NOT (c1 OR c3 OR c4)) FROM v
  UNION ALL SELECT 'C3', 'adaptive', count(*) FILTER (WHERE c3), count(*) FILTER (WHERE c3 AND NOT (c1 OR c2 OR c4)) FROM v
  UNION ALL SELECT 'C4', 'adaptive', count(*) FILTER (WHERE c4), count(*) FILTER (WHERE c4 AND NOT (c1 OR c2 OR c3)) FROM v
) coverage"""

DAILY_FRAUD_KPIS_SQL = _FEATURES_SQL + """
SELECT CAST(created_date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE transactions_state = 'DECLINED') AS declined,
       count(*) FILTER (WHERE is_fraud_static = 1) AS flagged_static,
       count(*) FILTER (WHERE is_fraud_velocity = 1) AS flagged_velocity,
       count(*) FILTER (WHERE is_fraud_adaptive = 1) AS flagged_adaptive,
       coalesce(sum(amount_usd) FILTER (WHERE is_fraud_adaptive = 1), 0) AS flagged_amount
FROM v GROUP BY 1"""

USER_RISK_SUMMARY_SQL = _FEATURES_SQL + """
, activity AS (
  SELECT user_id, count(*) AS transactions, count(*) FILTER (WHERE transactions_state = 'DECLINED') AS declined,
         min(created_date) AS first_seen, max(created_date) AS last_seen
  FROM bank_transactions WHERE user_id IS NOT NULL GROUP BY user_id
), flags AS (
  SELECT user_id, count(*) FILTER (WHERE is_fraud_static = 1) AS flagged_static,
         count(*) FILTER (WHERE is_fraud_velocity = 1) AS flagged_velocity,
         count(*) FILTER (WHERE is_fraud_adaptive = 1) AS flagged_adaptive,
         coalesce(sum(amount_usd) FILTER (WHERE is_fraud_adaptive = 1), 0) AS flagged_amount
  FROM v WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT a.user_id, a.transactions, a.declined, a.first_seen, a.last_seen,
       coalesce(f.flagged_static, 0) AS flagged_static, coalesce(f.flagged_velocity, 0) AS flagged_velocity,
       coalesce(f.flagged_adaptive, 0) AS flagged_adaptive, coalesce(f.flagged_amount, 0) AS flagged_amount,
       a.user_id IN (SELECT user_id FROM bank_users) AS known_user
FROM activity a LEFT JOIN flags f ON a.user_id = f.user_id"""

MERCHANT_COUNTRY_RISK_SQL = _FEATURES_SQL + """
SELECT ea_merchant_country, count(*) AS rows,
       count(*) FILTER (WHERE transactions_state = 'DECLINED') AS declined,
       count(*) FILTER (WHERE transactions_state = 'DECLINED') / count(*) AS decline_rate,
       count(*) FILTER (WHERE is_fraud_adaptive = 1) AS flagged,
       count(*) FILTER (WHERE is_fraud_adaptive = 1) / count(*) AS flag_rate,
       count(DISTINCT user_id) AS users
FROM v GROUP BY 1"""
