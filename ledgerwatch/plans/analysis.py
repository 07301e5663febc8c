"""Analyses of transaction behaviour: amount and location anomalies, fraud profiles by
attribute, correlations and categorical association with the review verdicts.

Statistics are computed with grouped aggregates (sums of products and contingency
counts), never by collecting rows; every grouping is map-side combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import user_age, utc_hour

FRAUD_DIMENSIONS = (
    "transactions_type",
    "transactions_currency",
    "transactions_state",
    "ea_cardholderpresence",
    "ea_merchant_mcc",
    "ea_merchant_country",
    "direction",
)
USER_DIMENSIONS = ("country", "plan", "user_settings_crypto_unlocked", "age_band")


def amount_anomalies(clean: DataFrame, z: float = 3.0) -> DataFrame:
    """Rows more than ``z`` sample standard deviations above their user's mean amount.

    The user's mean and deviation come from one map-side combined aggregate joined back on
    user_id; adaptive execution splits the join partition of a very busy user.
    """
    known = clean.filter(F.col("user_id").isNotNull())
    stats = known.groupBy("user_id").agg(
        F.avg("amount_usd").alias("user_mean"), F.stddev_samp("amount_usd").alias("user_stddev")
    ).filter(F.col("user_stddev") > 0)
    joined = known.join(stats, on="user_id", how="inner")
    return joined.filter(F.col("amount_usd") > F.col("user_mean") + F.lit(z) * F.col("user_stddev")).select(
        "transaction_id",
        "user_id",
        "created_date",
        "amount_usd",
        "user_mean",
        "user_stddev",
        ((F.col("amount_usd") - F.col("user_mean")) / F.col("user_stddev")).alias("z_score"),
    )


def unusual_locations(clean: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Rows in a merchant country holding at most ``max_share`` of the user's located rows."""
    located = clean.filter(F.col("user_id").isNotNull() & F.col("ea_merchant_country").isNotNull())
    per_country = located.groupBy("user_id", "ea_merchant_country").agg(F.count("*").alias("country_rows"))
    per_user = located.groupBy("user_id").agg(F.count("*").alias("located_rows"))
    shares = per_country.join(per_user, on="user_id", how="inner").withColumn(
        "share", F.col("country_rows") / F.col("located_rows")
    ).filter(F.col("share") <= max_share)
    # Only the rare (user, country) pairs are joined back to the rows.
    return located.join(shares, on=["user_id", "ea_merchant_country"], how="inner").select(
        "transaction_id",
        "user_id",
        "created_date",
        "ea_merchant_country",
        "country_rows",
        "located_rows",
        "share",
    )


def labelled_rows(clean: DataFrame, labels: DataFrame) -> DataFrame:
    """Clean transaction rows whose id has a resolved verdict, carrying its fraud_flag."""
    return clean.join(labels.select("transaction_id", "fraud_flag"), on="transaction_id", how="inner")


def _profile(rows: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """Labelled and fraud rows per (dimension, value), with rate and lift over the overall rate."""
    entries = F.array(
        *[F.struct(F.lit(name).alias("dimension"), expr.cast("string").alias("value")) for name, expr in dimensions.items()]
    )
    long = rows.select(F.col("fraud_flag"), F.explode(entries).alias("d")).select("d.dimension", "d.value", "fraud_flag")
    overall = rows.agg(F.try_divide(F.count_if(F.col("fraud_flag") == 1).cast("double"), F.count("*"))).scalar()
    per_value = long.groupBy("dimension", "value").agg(
        F.count("*").alias("labelled_rows"), F.count_if(F.col("fraud_flag") == 1).alias("fraud_rows")
    )
    rate = F.col("fraud_rows") / F.col("labelled_rows")
    return per_value.select(
        "dimension",
        "value",
        F.col("labelled_rows").cast("long"),
        F.col("fraud_rows").cast("long"),
        rate.alias("fraud_rate"),
        F.when(overall != 0, rate / overall).alias("lift"),
    )


def fraud_profile(labelled: DataFrame, dimensions: Sequence[str] = FRAUD_DIMENSIONS) -> DataFrame:
    """Fraud rate and lift for each raw value of each transaction attribute (NULL is a value)."""
    return _profile(labelled, {d: F.col(d) for d in dimensions})


def user_fraud_profile(labelled: DataFrame, users: DataFrame) -> DataFrame:
    """Fraud rate and lift for each value of the owning user's attributes; rows without a user
    count once with NULL attributes, and a user listed twice counts its rows twice."""
    attributes = users.select(
        "user_id", "country", "plan", "user_settings_crypto_unlocked", "birth_year", F.col("created_date").alias("registered_date")
    )
    joined = labelled.join(attributes, on="user_id", how="left")
    band = (F.floor(user_age() / F.lit(10)) * F.lit(10)).cast("long")
    return _profile(
        joined,
        {
            "country": F.col("country"),
            "plan": F.col("plan"),
            "user_settings_crypto_unlocked": F.col("user_settings_crypto_unlocked"),
            "age_band": band,
        },
    )


def correlation_features(labelled: DataFrame) -> DataFrame:
    presence = F.col("ea_cardholderpresence")
    state = F.col("transactions_state")
    return labelled.select(
        F.col("amount_usd").cast("double").alias("amount_usd"),
        utc_hour("created_date").cast("double").alias("hour"),
        F.when(presence == "TRUE", 1.0).when(presence == "FALSE", 0.0).alias("card_present"),
        F.when(state == "DECLINED", 1.0).when(state.isNotNull(), 0.0).alias("is_declined"),
        F.col("fraud_flag").cast("double").alias("fraud_flag"),
    )


def feature_correlations(labelled: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of numeric features (and the verdict), each pair over
    the rows where both are present, from one aggregate of sums of products."""
    features = correlation_features(labelled)
    names = sorted(features.columns)
    measures = []
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        measures += [
            F.count_if(both).alias(f"{a}|{b}|n"),
            F.var_samp(x).alias(f"{a}|{b}|vx"),
            F.var_samp(y).alias(f"{a}|{b}|vy"),
            F.corr(x, y).alias(f"{a}|{b}|r"),
        ]
    totals = features.agg(*measures)
    entries = []
    for a, b in pairs:
        n = F.col(f"`{a}|{b}|n`")
        defined = (n >= 2) & (F.col(f"`{a}|{b}|vx`") > 0) & (F.col(f"`{a}|{b}|vy`") > 0)
        entries.append(
            F.struct(
                F.lit(a).alias("column_a"),
                F.lit(b).alias("column_b"),
                n.cast("long").alias("pairs"),
                F.when(defined, F.col(f"`{a}|{b}|r`")).alias("correlation"),
            )
        )
    return totals.select(F.explode(F.array(*entries)).alias("c")).select("c.*")


def categorical_association(labelled: DataFrame, dimensions: Sequence[str] = FRAUD_DIMENSIONS) -> DataFrame:
    """Chi-square and Cramér's V between each attribute and the verdict (NULL is a category).

    The contingency table of each attribute is a grouped count; margins and expected counts
    are window sums over that small table, and the statistic is a sum over its cells.
    """
    entries = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category")) for d in dimensions]
    )
    # NULL is a category of its own: it is keyed by a null flag and a NULL-free value.
    cells = (
        labelled.select(F.col("fraud_flag"), F.explode(entries).alias("d"))
        .select(
            "d.dimension",
            F.col("d.category").isNull().alias("null_category"),
            F.coalesce(F.col("d.category"), F.lit("")).alias("category"),
            "fraud_flag",
        )
        .groupBy("dimension", "null_category", "category", "fraud_flag")
        .agg(F.count("*").alias("observed"))
    )
    category = ["dimension", "null_category", "category"]
    rows_per_category = cells.groupBy(*category).agg(F.sum("observed").alias("row_total"))
    rows_per_flag = cells.groupBy("dimension", "fraud_flag").agg(F.sum("observed").alias("col_total"))
    shape = cells.groupBy("dimension").agg(
        F.sum("observed").alias("n"),
        F.count_distinct("null_category", "category").alias("r"),
        F.count_distinct("fraud_flag").alias("c"),
    )
    # chi_square = sum over all cells of (O - E)^2 / E = n * sum(O^2 / (R * C)) - n, and
    # empty cells add nothing to the sum, so only observed cells are needed.
    observed = (
        cells.join(rows_per_category, on=category, how="inner")
        .join(rows_per_flag, on=["dimension", "fraud_flag"], how="inner")
        .groupBy("dimension")
        .agg(F.sum((F.col("observed") / F.col("row_total")) * (F.col("observed") / F.col("col_total"))).alias("_q"))
    )
    stats = observed.join(shape, on="dimension", how="inner").withColumn(
        "chi_square", F.greatest(F.col("n") * F.col("_q") - F.col("n"), F.lit(0.0))
    )
    k = F.least(F.col("r") - 1, F.col("c") - 1)
    return stats.select(
        "dimension",
        F.col("r").cast("long").alias("categories"),
        F.col("n").cast("long").alias("rows"),
        "chi_square",
        ((F.col("r") - 1) * (F.col("c") - 1)).cast("long").alias("degrees_of_freedom"),
        F.when(k > 0, F.sqrt(F.col("chi_square") / (F.col("n") * k))).alias("cramers_v"),
    )


# --- Reference SQL (DuckDB, over the raw tables registered under their names) -----------

_LABELLED_SQL = """
WITH clean AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL),
labels AS (SELECT transaction_id, arg_max(fraud_flag, (reported_at, fraud_flag)) AS fraud_flag
           FROM fraud_reports GROUP BY transaction_id),
labelled AS (SELECT c.*, l.fraud_flag FROM clean c JOIN labels l ON c.transaction_id = l.transaction_id)
"""

AMOUNT_ANOMALIES_SQL = """
WITH clean AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL),
s AS (SELECT user_id, avg(amount_usd) AS user_mean, stddev_samp(amount_usd) AS user_stddev FROM clean GROUP BY 1)
SELECT c.transaction_id, c.user_id, c.created_date, c.amount_usd, s.user_mean, s.user_stddev,
       (c.amount_usd - s.user_mean) / s.user_stddev AS z_score
FROM clean c JOIN s ON c.user_id = s.user_id
WHERE s.user_stddev > 0 AND c.amount_usd > s.user_mean + 3 * s.user_stddev
"""

UNUSUAL_LOCATIONS_SQL = """
WITH located AS (SELECT DISTINCT * FROM bank_transactions
                 WHERE transaction_id IS NOT NULL AND user_id IS NOT NULL AND ea_merchant_country IS NOT NULL),
m AS (SELECT *, count(*) OVER (PARTITION BY user_id, ea_merchant_country) AS country_rows,
             count(*) OVER (PARTITION BY user_id) AS located_rows FROM located)
SELECT transaction_id, user_id, created_date, ea_merchant_country, country_rows, located_rows,
       country_rows / located_rows AS share
FROM m WHERE country_rows / located_rows <= 0.05
"""

FRAUD_PROFILE_SQL = _LABELLED_SQL + """
, long AS (
  SELECT 'transactions_type' AS dimension, transactions_type AS value, fraud_flag FROM labelled
  UNION ALL SELECT 'transactions_currency', transactions_currency, fraud_flag FROM labelled
  UNION ALL SELECT 'transactions_state', transactions_state, fraud_flag FROM labelled
  UNION ALL SELECT 'ea_cardholderpresence', ea_cardholderpresence, fraud_flag FROM labelled
  UNION ALL SELECT 'ea_merchant_mcc', CAST(ea_merchant_mcc AS VARCHAR), fraud_flag FROM labelled
  UNION ALL SELECT 'ea_merchant_country', ea_merchant_country, fraud_flag FROM labelled
  UNION ALL SELECT 'direction', direction, fraud_flag FROM labelled
), overall AS (SELECT count(*) FILTER (WHERE fraud_flag = 1) / count(*) AS rate FROM labelled)
SELECT dimension, value, count(*) AS labelled_rows, count(*) FILTER (WHERE fraud_flag = 1) AS fraud_rows,
       count(*) FILTER (WHERE fraud_flag = 1) / count(*) AS fraud_rate,
       CASE WHEN (SELECT rate FROM overall) <> 0
            THEN count(*) FILTER (WHERE fraud_flag = 1) / count(*) / (SELECT rate FROM overall) END AS lift
FROM long GROUP BY dimension, value
"""

USER_FRAUD_PROFILE_SQL = _LABELLED_SQL + """
, joined AS (
  SELECT l.fraud_flag, u.country, u.plan, u.user_settings_crypto_unlocked,
         CAST(floor((year(u.created_date AT TIME ZONE 'UTC') - u.birth_year) / 10) * 10 AS BIGINT) AS age_band
  FROM labelled l LEFT JOIN bank_users u ON l.user_id = u.user_id
), long AS (
  SELECT 'country' AS dimension, country AS value, fraud_flag FROM joined
  UNION ALL SELECT 'plan', plan, fraud_flag FROM joined
  UNION ALL SELECT 'user_settings_crypto_unlocked', CAST(user_settings_crypto_unlocked AS VARCHAR), fraud_flag FROM joined
  UNION ALL SELECT 'age_band', CAST(age_band AS VARCHAR), fraud_flag FROM joined
), overall AS (SELECT count(*) FILTER (WHERE fraud_flag = 1) / count(*) AS rate FROM joined)
SELECT dimension, value, count(*) AS labelled_rows, count(*) FILTER (WHERE fraud_flag = 1) AS fraud_rows,
       count(*) FILTER (WHERE fraud_flag = 1) / count(*) AS fraud_rate,
       CASE WHEN (SELECT rate FROM overall) <> 0
            THEN count(*) FILTER (WHERE fraud_flag = 1) / count(*) / (SELECT rate FROM overall) END AS lift
FROM long GROUP BY dimension, value
"""

CATEGORICAL_ASSOCIATION_SQL = _LABELLED_SQL + """
, long AS (
  SELECT 'transactions_type' AS dimension, transactions_type AS category, fraud_flag FROM labelled
  UNION ALL SELECT 'transactions_currency', transactions_currency, fraud_flag FROM labelled
  UNION ALL SELECT 'transactions_state', transactions_state, fraud_flag FROM labelled
  UNION ALL SELECT 'ea_cardholderpresence', ea_cardholderpresence, fraud_flag FROM labelled
  UNION ALL SELECT 'ea_merchant_mcc', CAST(ea_merchant_mcc AS VARCHAR), fraud_flag FROM labelled
  UNION ALL SELECT 'ea_merchant_country', ea_merchant_country, fraud_flag FROM labelled
  UNION ALL SELECT 'direction', direction, fraud_flag FROM labelled
), cats AS (SELECT DISTINCT dimension, category FROM long),
flags AS (SELECT DISTINCT dimension, fraud_flag FROM long),
grid AS (SELECT c.dimension, c.category, f.fraud_flag FROM cats c JOIN flags f ON c.dimension = f.dimension),
obs AS (SELECT dimension, category, fraud_flag, count(*) AS o FROM long GROUP BY 1, 2, 3),
rt AS (SELECT dimension, category, count(*) AS r FROM long GROUP BY 1, 2),
ct AS (SELECT dimension, fraud_flag, count(*) AS c FROM long GROUP BY 1, 2),
nt AS (SELECT dimension, count(*) AS n,
              count(DISTINCT category) + CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS rr,
              count(DISTINCT fraud_flag) AS cc
       FROM long GROUP BY 1),
cells AS (
  SELECT g.dimension, coalesce(o.o, 0) AS o, rt.r * ct.c / nt.n AS e
  FROM grid g
  JOIN rt ON g.dimension = rt.dimension AND g.category IS NOT DISTINCT FROM rt.category
  JOIN ct ON g.dimension = ct.dimension AND g.fraud_flag = ct.fraud_flag
  JOIN nt ON g.dimension = nt.dimension
  LEFT JOIN obs o ON g.dimension = o.dimension AND g.category IS NOT DISTINCT FROM o.category
                  AND g.fraud_flag = o.fraud_flag
)
SELECT x.dimension, nt.rr AS categories, nt.n AS rows, x.chi_square,
       (nt.rr - 1) * (nt.cc - 1) AS degrees_of_freedom,
       CASE WHEN least(nt.rr - 1, nt.cc - 1) > 0 THEN sqrt(x.chi_square / (nt.n * least(nt.rr - 1, nt.cc - 1))) END
         AS cramers_v
FROM (SELECT dimension, sum((o - e) * (o - e) / e) AS chi_square FROM cells GROUP BY 1) x
JOIN nt ON x.dimension = nt.dimension
"""

FEATURE_CORRELATIONS_SQL = _LABELLED_SQL + """
, f AS (
  SELECT CAST(amount_usd AS DOUBLE) AS amount_usd,
         CAST(hour(created_date AT TIME ZONE 'UTC') AS DOUBLE) AS hour,
         CASE WHEN ea_cardholderpresence = 'TRUE' THEN 1.0 WHEN ea_cardholderpresence = 'FALSE' THEN 0.0 END
           AS card_present,
         CASE WHEN transactions_state = 'DECLINED' THEN 1.0 WHEN transactions_state IS NOT NULL THEN 0.0 END
           AS is_declined,
         CAST(fraud_flag AS DOUBLE) AS fraud_flag
  FROM labelled
), pairs AS (
  SELECT 'amount_usd' AS a, 'card_present' AS b, amount_usd AS x, card_present AS y FROM f
  UNION ALL SELECT 'amount_usd', 'fraud_flag', amount_usd, fraud_flag FROM f
  UNION ALL SELECT 'amount_usd', 'hour', amount_usd, hour FROM f
  UNION ALL SELECT 'amount_usd', 'is_declined', amount_usd, is_declined FROM f
  UNION ALL SELECT 'card_present', 'fraud_flag', card_present, fraud_flag FROM f
  UNION ALL SELECT 'card_present', 'hour', card_present, hour FROM f
  UNION ALL SELECT 'card_present', 'is_declined', card_present, is_declined FROM f
  UNION ALL SELECT 'fraud_flag', 'hour', fraud_flag, hour FROM f
  UNION ALL SELECT 'fraud_flag', 'is_declined', fraud_flag, is_declined FROM f
  UNION ALL SELECT 'hour', 'is_declined', hour, is_declined FROM f
)
SELECT a AS column_a, b AS column_b, count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS pairs,
       CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2
             AND var_samp(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_samp(y) FILTER (WHERE x IS NOT NULL) > 0
            THEN corr(x, y) END AS correlation
FROM pairs GROUP BY a, b
"""
