"""Schemas, checked readers and the table store."""

from ledgerwatch.sources.schemas import (
    COUNTRY_CODE_SCHEMA,
    FRAUD_REPORT_SCHEMA,
    MCC_CODE_SCHEMA,
    STATE_UPDATE_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
    conform,
)
from ledgerwatch.sources.tables import RawTables, TableStore

__all__ = [
    "COUNTRY_CODE_SCHEMA",
    "FRAUD_REPORT_SCHEMA",
    "MCC_CODE_SCHEMA",
    "STATE_UPDATE_SCHEMA",
    "TRANSACTION_SCHEMA",
    "USER_SCHEMA",
    "conform",
    "RawTables",
    "TableStore",
]
