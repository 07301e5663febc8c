"""Joining transactions to their users and the reports that read the joined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import (
    country_match,
    decimal_sum,
    exact_mean,
    round_half_up,
    user_age,
    utc_date,
)
from ledgerwatch.operators.rules import SCREEN_MCCS
from ledgerwatch.sources.schemas import ENRICHED_COLUMNS, TRANSACTION_COLUMNS


def _user_attributes(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id",
        "birth_year",
        "country",
        "city",
        F.col("created_date").alias("registered_date"),
        "user_settings_crypto_unlocked",
        "plan",
        "attributes_notifications_marketing_push",
        "attributes_notifications_marketing_email",
        "num_contacts",
        "num_referrals",
        "num_successful_referrals",
    )


def enrich_transactions(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Each transaction joined to every user row with its user_id, or once with NULL user
    columns when the user is NULL or unknown; a user listed twice doubles its rows.

    Users grow with the data, so both sides are dealt by user. A task then holds its users in
    memory and reads the transactions as a stream; sorting them instead would take memory for all
    transactions of a very busy user.
    """
    tx = transactions.select(*TRANSACTION_COLUMNS)
    joined = tx.join(_user_attributes(users).hint("shuffle_hash"), on="user_id", how="left")
    return joined.select(*ENRICHED_COLUMNS)


def with_user_age(enriched: DataFrame) -> DataFrame:
    """Every enriched row plus the user's age in the year of registration."""
    return enriched.withColumn("user_age", user_age())


def duplicate_transaction_ids(enriched: DataFrame) -> DataFrame:
    """transaction_id values (NULL is one value) with more than one enriched row."""
    return (
        enriched.groupBy("transaction_id")
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def missing_mcc_profile(enriched: DataFrame) -> DataFrame:
    """Per raw type: rows with a NULL merchant code, and their percentage of all enriched rows."""
    per_type = enriched.groupBy("transactions_type").agg(
        F.count_if(F.col("ea_merchant_mcc").isNull()).alias("null_count"), F.count("*").alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())  # one row per type
    return per_type.select(
        "transactions_type",
        F.col("null_count").cast("long"),
        round_half_up(F.col("null_count") * F.lit(100), total).alias("percentage_null"),
    ).orderBy(F.col("null_count").desc())


def declined_summary(enriched: DataFrame) -> DataFrame:
    """Declined amount and distinct users by type, merchant country and home country."""
    return (
        enriched.filter(F.col("transactions_state") == "DECLINED")
        .groupBy("transactions_type", "ea_merchant_country", "country")
        .agg(decimal_sum("amount_usd").alias("amount"), F.count_distinct("user_id").alias("count"))
        .orderBy(F.col("amount").desc_nulls_last())
    )


def approx_declined_summary(enriched: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """The declined summary with distinct users estimated by HyperLogLog++ sketches, which
    merge map-side and need no per-group set of user ids."""
    return (
        enriched.filter(F.col("transactions_state") == "DECLINED")
        .groupBy("transactions_type", "ea_merchant_country", "country")
        .agg(
            decimal_sum("amount_usd").alias("amount"),
            F.approx_count_distinct("user_id", relative_error).alias("approx_users"),
        )
    )


def declined_remote_mismatches(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct declined card-not-present payments at screened merchant codes whose merchant
    country does not match the user's home country ('No match', which includes unknown homes)."""
    enriched = enrich_transactions(transactions, users)
    tuples = (
        enriched.filter(F.col("transactions_state") == "DECLINED")
        .select(
            "user_id",
            "country",
            "city",
            user_age().alias("user_age"),
            "amount_usd",
            "transactions_currency",
            "transactions_type",
            F.col("created_date").alias("transaction_date"),
            "ea_merchant_mcc",
            "ea_merchant_city",
            "ea_merchant_country",
            "ea_cardholderpresence",
        )
        .distinct()
    )
    screened = tuples.filter(
        F.col("ea_merchant_mcc").isin(*SCREEN_MCCS) & (F.col("ea_cardholderpresence") == "FALSE")
    ).withColumn("country_match", country_match())
    return screened.filter(F.col("country_match") == "No match")


def daily_declined_spikes(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """User-days whose declined total exceeds the mean declined transaction amount.

    The mean is over every declined row of the feed, users ignored; the daily totals only
    cover rows of known users, each repeated once per listing of the user.
    """
    declined = transactions.filter(F.col("transactions_state") == "DECLINED")
    threshold = declined.agg(exact_mean("amount_usd")).scalar()
    joined = declined.join(users.select("user_id"), on="user_id", how="inner")
    daily = joined.groupBy("user_id", utc_date("created_date").alias("transaction_day")).agg(
        decimal_sum("amount_usd").alias("total_declined_amount"),
        F.count("*").alias("day_count"),
    )
    return daily.filter(F.col("total_declined_amount") > threshold).orderBy(
        F.col("total_declined_amount").asc(), F.col("day_count").desc()
    )


def high_decline_ratio_users(transactions: DataFrame, threshold_tenths: int = 7) -> DataFrame:
    """Users with more than ``threshold_tenths``/10 of their rows declined (exact test),
    with the ratio shown rounded to two decimals."""
    per_user = transactions.groupBy("user_id").agg(
        F.count_if(F.col("transactions_state") == "DECLINED").alias("declined_count"),
        F.count("*").alias("total_transactions"),
    )
    return per_user.filter(F.col("declined_count") * 10 > F.col("total_transactions") * threshold_tenths).select(
        "user_id",
        F.col("declined_count").cast("long"),
        F.col("total_transactions").cast("long"),
        round_half_up(F.col("declined_count"), F.col("total_transactions")).alias("decline_ratio"),
    )


def cross_border_counts(classified: DataFrame) -> DataFrame:
    """Per user, rows whose whole merchant country string differs from the home country."""
    differs = (
        F.col("ea_merchant_country").isNotNull()
        & F.col("country").isNotNull()
        & (F.col("ea_merchant_country") != F.col("country"))
    )
    return (
        classified.filter(differs)
        .groupBy("user_id")
        .agg(F.count("*").alias("cross_border_txn_count"))
        .orderBy(F.col("cross_border_txn_count").desc())
    )


def alpha2_lookup(country_codes: DataFrame) -> DataFrame:
    """Country code -> ISO alpha-2, for both alpha-3 and alpha-2 spellings (fixed, small table)."""
    from_alpha3 = country_codes.select(F.col("alpha3").alias("code"), F.col("alpha2").alias("mapped"))
    from_alpha2 = country_codes.select(F.col("alpha2").alias("code"), F.col("alpha2").alias("mapped"))
    return from_alpha3.unionByName(from_alpha2).dropDuplicates(["code"])


def cross_border_iso_counts(enriched: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Per user, rows at merchants outside the home country, comparing ISO codes through the
    code table rather than by prefix, and the distinct foreign countries among them.

    The lookup carries no broadcast hint: Spark broadcasts it when its measured size is under
    the broadcast threshold (a code table is), and joins by shuffle otherwise."""
    lookup = alpha2_lookup(country_codes)
    normalised = enriched.select(
        "user_id", "country", F.upper(F.trim(F.col("ea_merchant_country"))).alias("code")
    )
    mapped = normalised.join(lookup, on="code", how="left")
    foreign = mapped.filter(
        F.col("country").isNotNull() & F.col("mapped").isNotNull() & (F.col("mapped") != F.col("country"))
    )
    return foreign.groupBy("user_id").agg(
        F.count("*").alias("cross_border_rows"), F.count_distinct("mapped").alias("countries")
    )


def declined_by_merchant_category(transactions: DataFrame, mcc_codes: DataFrame) -> DataFrame:
    """Declined rows, amount and users per merchant category code, with its description."""
    per_code = (
        transactions.filter(F.col("transactions_state") == "DECLINED")
        .groupBy("ea_merchant_mcc")
        .agg(
            F.count("*").alias("declined_rows"),
            decimal_sum("amount_usd").alias("declined_amount"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    codes = mcc_codes.select(F.col("mcc").alias("ea_merchant_mcc"), "category", "description")
    return per_code.join(codes, on="ea_merchant_mcc", how="left").select(
        "ea_merchant_mcc", "category", "description", "declined_rows", "declined_amount", "users"
    )


def top_declined_merchant_cities(transactions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` merchant locations with the most declined card rows (a top-k report)."""
    per_city = (
        transactions.filter((F.col("transactions_state") == "DECLINED") & F.col("ea_merchant_city").isNotNull())
        .groupBy("ea_merchant_country", "ea_merchant_city")
        .agg(
            F.count("*").alias("declined_rows"),
            decimal_sum("amount_usd").alias("declined_amount"),
            F.count_distinct("user_id").alias("users"),
        )
    )
    ranking = [
        F.col("declined_rows").desc(),
        F.col("ea_merchant_country").asc_nulls_first(),
        F.col("ea_merchant_city").asc(),
    ]
    best = per_city.orderBy(*ranking).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
        "ea_merchant_country",
        "ea_merchant_city",
        "declined_rows",
        "declined_amount",
        "users",
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate amount percentiles per raw type, from mergeable quantile sketches; the
    rank error is at most n / ``accuracy``."""
    probs = [0.5, 0.9, 0.99, 0.999]
    per_type = transactions.groupBy("transactions_type").agg(
        F.count("amount_usd").alias("n"),
        F.percentile_approx("amount_usd", probs, accuracy).alias("q"),
    )
    return per_type.filter(F.col("n") > 0).select(
        "transactions_type",
        F.col("n").cast("long"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        F.col("q")[3].alias("p999"),
    )


def preview_transactions(transactions: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` raw rows for a first look at the feed."""
    return transactions.select(*TRANSACTION_COLUMNS).limit(n)


# --- Reference SQL (DuckDB, over the raw tables registered under their names) -----------

ENRICHED_ROWS_SQL = """
SELECT t.transaction_id, t.user_id, t.transactions_type, t.transactions_currency, t.amount_usd,
       t.transactions_state, t.ea_cardholderpresence, t.ea_merchant_mcc, t.ea_merchant_city,
       t.ea_merchant_country, t.direction, t.created_date,
       u.birth_year, u.country, u.city, u.created_date AS registered_date,
       u.user_settings_crypto_unlocked, u.plan, u.attributes_notifications_marketing_push,
       u.attributes_notifications_marketing_email, u.num_contacts, u.num_referrals,
       u.num_successful_referrals
FROM bank_transactions t LEFT JOIN bank_users u ON t.user_id = u.user_id
"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""
SELECT transaction_id, count(*) AS row_count
FROM ({ENRICHED_ROWS_SQL}) e
GROUP BY transaction_id HAVING count(*) > 1
"""

USER_AGE_AT_REGISTRATION_SQL = f"""
SELECT e.*, CAST(year(registered_date AT TIME ZONE 'UTC') - birth_year AS INTEGER) AS user_age
FROM ({ENRICHED_ROWS_SQL}) e
"""

DECLINED_REMOTE_MISMATCHES_SQL = f"""
WITH tuples AS (
  SELECT DISTINCT user_id, country, city,
         CAST(year(registered_date AT TIME ZONE 'UTC') - birth_year AS INTEGER) AS user_age,
         amount_usd, transactions_currency, transactions_type, created_date AS transaction_date,
         ea_merchant_mcc, ea_merchant_city, ea_merchant_country, ea_cardholderpresence
  FROM ({ENRICHED_ROWS_SQL}) e
  WHERE transactions_state = 'DECLINED'
), labelled AS (
  SELECT *, CASE WHEN ea_merchant_country IS NOT NULL AND country = left(ea_merchant_country, 2) THEN 'Match'
                 WHEN ea_merchant_country IS NULL AND country IS NOT NULL THEN 'None'
                 ELSE 'No match' END AS country_match
  FROM tuples
  WHERE ea_merchant_mcc IN (6011, 4829, 5999, 7995, 5967, 7273, 6051) AND ea_cardholderpresence = 'FALSE'
)
SELECT * FROM labelled WHERE country_match = 'No match'
"""

DAILY_DECLINED_SPIKES_SQL = """
WITH threshold AS (
  SELECT avg(amount_usd) AS m FROM bank_transactions WHERE transactions_state = 'DECLINED'
)
SELECT t.user_id, CAST(t.created_date AT TIME ZONE 'UTC' AS DATE) AS transaction_day,
       sum(t.amount_usd) AS total_declined_amount, count(*) AS day_count
FROM bank_transactions t JOIN bank_users u ON t.user_id = u.user_id
WHERE t.transactions_state = 'DECLINED'
GROUP BY 1, 2
HAVING sum(t.amount_usd) > (SELECT m FROM threshold)
ORDER BY total_declined_amount, day_count DESC
"""

DECLINED_SUMMARY_SQL = f"""
SELECT transactions_type, ea_merchant_country, country, sum(amount_usd) AS amount,
       count(DISTINCT user_id) AS count
FROM ({ENRICHED_ROWS_SQL}) e
WHERE transactions_state = 'DECLINED'
GROUP BY 1, 2, 3
ORDER BY amount DESC
"""

HIGH_DECLINE_RATIO_USERS_SQL = """
SELECT user_id, declined_count, total_transactions,
       CAST(round(CAST(declined_count AS DECIMAL(18, 0)) / total_transactions, 2) AS DOUBLE) AS decline_ratio
FROM (
  SELECT user_id, count(*) FILTER (WHERE transactions_state = 'DECLINED') AS declined_count,
         count(*) AS total_transactions
  FROM bank_transactions GROUP BY user_id
) r
WHERE declined_count * 10 > total_transactions * 7
"""

MISSING_MCC_PROFILE_SQL = f"""
WITH e AS ({ENRICHED_ROWS_SQL})
SELECT transactions_type, count(*) FILTER (WHERE ea_merchant_mcc IS NULL) AS null_count,
       CAST(round(CAST(100 * count(*) FILTER (WHERE ea_merchant_mcc IS NULL) AS DECIMAL(18, 0))
                  / (SELECT count(*) FROM e), 2) AS DOUBLE) AS percentage_null
FROM e GROUP BY 1 ORDER BY null_count DESC
"""

CROSS_BORDER_ISO_COUNTS_SQL = f"""
WITH lookup AS (
  SELECT alpha3 AS code, min(alpha2) AS mapped FROM country_codes GROUP BY alpha3
  UNION ALL SELECT alpha2, alpha2 FROM country_codes
), mapped AS (
  SELECT e.user_id, e.country, l.mapped
  FROM ({ENRICHED_ROWS_SQL}) e LEFT JOIN lookup l ON upper(trim(e.ea_merchant_country)) = l.code
)
SELECT user_id, count(*) AS cross_border_rows, count(DISTINCT mapped) AS countries
FROM mapped WHERE country IS NOT NULL AND mapped IS NOT NULL AND mapped <> country
GROUP BY user_id
"""

DECLINED_BY_MERCHANT_CATEGORY_SQL = """
SELECT d.ea_merchant_mcc, m.category, m.description, d.declined_rows, d.declined_amount, d.users
FROM (
  SELECT ea_merchant_mcc, count(*) AS declined_rows, sum(amount_usd) AS declined_amount,
         count(DISTINCT user_id) AS users
  FROM bank_transactions WHERE transactions_state = 'DECLINED' GROUP BY 1
) d LEFT JOIN mcc_codes m ON d.ea_merchant_mcc = m.mcc
"""

TOP_DECLINED_MERCHANT_CITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY declined_rows DESC, ea_merchant_country ASC NULLS FIRST,
                                      ea_merchant_city ASC) AS INTEGER) AS rank,
       ea_merchant_country, ea_merchant_city, declined_rows, declined_amount, users
FROM (
  SELECT ea_merchant_country, ea_merchant_city, count(*) AS declined_rows,
         sum(amount_usd) AS declined_amount, count(DISTINCT user_id) AS users
  FROM bank_transactions
  WHERE transactions_state = 'DECLINED' AND ea_merchant_city IS NOT NULL
  GROUP BY 1, 2
) c
ORDER BY rank LIMIT 20
"""

CROSS_BORDER_COUNTS_SQL = f"""
SELECT user_id, count(*) AS cross_border_txn_count
FROM ({ENRICHED_ROWS_SQL}) e
WHERE ea_merchant_country IS NOT NULL AND country IS NOT NULL AND ea_merchant_country <> country
GROUP BY user_id ORDER BY cross_border_txn_count DESC
"""
