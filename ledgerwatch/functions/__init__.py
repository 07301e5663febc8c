"""Column expressions shared by the screening jobs."""

from ledgerwatch.functions.columns import (
    country_match,
    decimal_sum,
    epoch_seconds,
    exact_mean,
    is_foreign,
    nonnull_true,
    round_half_up,
    utc_date,
    utc_hour,
    utc_year,
    user_age,
)

__all__ = [
    "country_match",
    "decimal_sum",
    "epoch_seconds",
    "exact_mean",
    "is_foreign",
    "nonnull_true",
    "round_half_up",
    "utc_date",
    "utc_hour",
    "utc_year",
    "user_age",
]
