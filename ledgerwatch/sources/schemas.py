"""Declared schemas of the raw bank tables and a checker that enforces them.

Every raw column is nullable: the feeds are dirty and the jobs define what a NULL means
for each rule. ``conform`` fails fast when a required column is missing or has another
type, so no job writes anything from a malformed input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION_SCHEMA = _schema(
    ("transaction_id", T.LongType()),
    ("user_id", T.LongType()),
    ("transactions_type", T.StringType()),
    ("transactions_currency", T.StringType()),
    ("amount_usd", T.DoubleType()),
    ("transactions_state", T.StringType()),
    ("ea_cardholderpresence", T.StringType()),
    ("ea_merchant_mcc", T.IntegerType()),
    ("ea_merchant_city", T.StringType()),
    ("ea_merchant_country", T.StringType()),
    ("direction", T.StringType()),
    ("created_date", T.TimestampType()),
)

USER_SCHEMA = _schema(
    ("user_id", T.LongType()),
    ("birth_year", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("created_date", T.TimestampType()),
    ("user_settings_crypto_unlocked", T.IntegerType()),
    ("plan", T.StringType()),
    ("attributes_notifications_marketing_push", T.IntegerType()),
    ("attributes_notifications_marketing_email", T.IntegerType()),
    ("num_contacts", T.IntegerType()),
    ("num_referrals", T.IntegerType()),
    ("num_successful_referrals", T.IntegerType()),
)

STATE_UPDATE_SCHEMA = _schema(
    ("update_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("transactions_state", T.StringType()),
    ("updated_at", T.TimestampType()),
    ("received_at", T.TimestampType()),
    ("source", T.StringType()),
    ("reason_code", T.StringType()),
)

FRAUD_REPORT_SCHEMA = _schema(
    ("report_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("user_id", T.LongType()),
    ("reported_at", T.TimestampType()),
    ("channel", T.StringType()),
    ("fraud_flag", T.IntegerType()),
    ("reason", T.StringType()),
)

REPORT_REVIEW_SCHEMA = _schema(
    ("review_id", T.LongType()),
    ("report_id", T.LongType()),
    ("reviewer_id", T.LongType()),
    ("fraud_flag", T.IntegerType()),
    ("reviewed_at", T.TimestampType()),
)

CARD_MESSAGE_SCHEMA = _schema(
    ("transaction_id", T.LongType()),
    ("card_id", T.LongType()),
    ("terminal_id", T.LongType()),
    ("device_id", T.LongType()),
    ("device_type", T.StringType()),
)

CARD_TERMINAL_SCHEMA = _schema(
    ("terminal_id", T.LongType()),
    ("merchant_city", T.StringType()),
    ("merchant_country", T.StringType()),
    ("mcc", T.IntegerType()),
)

MCC_CODE_SCHEMA = _schema(
    ("mcc", T.IntegerType()),
    ("category", T.StringType()),
    ("description", T.StringType()),
)

COUNTRY_CODE_SCHEMA = _schema(
    ("alpha2", T.StringType()),
    ("alpha3", T.StringType()),
    ("name", T.StringType()),
    ("region", T.StringType()),
    ("currency", T.StringType()),
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]
USER_COLUMNS = [f.name for f in USER_SCHEMA.fields]

# User attributes carried onto each transaction, in output order; the user's own
# created_date is renamed so it cannot clash with the transaction's timestamp.
USER_ATTRIBUTE_COLUMNS = [
    "birth_year",
    "country",
    "city",
    "registered_date",
    "user_settings_crypto_unlocked",
    "plan",
    "attributes_notifications_marketing_push",
    "attributes_notifications_marketing_email",
    "num_contacts",
    "num_referrals",
    "num_successful_referrals",
]
ENRICHED_COLUMNS = TRANSACTION_COLUMNS + USER_ATTRIBUTE_COLUMNS


class SchemaMismatch(ValueError):
    """Raised when an input lacks a required column or carries it with another type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "input") -> DataFrame:
    """Check ``df`` against ``schema`` and return exactly the declared columns, in order.

    Extra columns are dropped; a missing column or a column of another type raises
    ``SchemaMismatch`` before any work is scheduled.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    mistyped = [
        f"{f.name} ({actual[f.name].simpleString()} instead of {f.dataType.simpleString()})"
        for f in schema.fields
        if f.name in actual and actual[f.name] != f.dataType
    ]
    if missing or mistyped:
        problems = []
        if missing:
            problems.append("missing " + ", ".join(missing))
        if mistyped:
            problems.append("mistyped " + ", ".join(mistyped))
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select([f.name for f in schema.fields])
