"""Column expressions used by several jobs.

All calendar parts are taken in UTC from the epoch value of the instant, so results do
not depend on the session time zone. Amount sums go through DECIMAL so that they do not
depend on the order in which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Amounts arrive in US dollars with cents precision; sums are exact at this scale.
AMOUNT_DECIMAL = "decimal(38,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of an instant (floor), the unit of every trailing time frame."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("long")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of an instant."""
    return F.floor(F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def utc_year(ts: str | Column) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(ts))


def user_age(registered: str | Column = "registered_date", birth_year: str | Column = "birth_year") -> Column:
    """Age in the year of registration: UTC year of registration minus birth year."""
    return (utc_year(registered) - _col(birth_year)).cast("int")


def is_foreign(home: str | Column = "country", merchant: str | Column = "ea_merchant_country") -> Column:
    """Merchant country known and its first two characters differ from a known home country.

    NULL when the home country is NULL, so rules using it fail for unknown homes.
    """
    merchant_c = _col(merchant)
    return merchant_c.isNotNull() & (_col(home) != F.substring(merchant_c, 1, 2))


def nonnull_true(cond: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def country_match(home: str | Column = "country", merchant: str | Column = "ea_merchant_country") -> Column:
    """'Match' when the merchant prefix equals the home country, 'None' when only the merchant
    country is missing, otherwise 'No match' (an unknown home never matches)."""
    home_c, merchant_c = _col(home), _col(merchant)
    return (
        F.when(merchant_c.isNotNull() & (home_c == F.substring(merchant_c, 1, 2)), F.lit("Match"))
        .when(merchant_c.isNull() & home_c.isNotNull(), F.lit("None"))
        .otherwise(F.lit("No match"))
    )


def round_half_up(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """A ratio of two counts rounded to ``digits`` decimals, halves up.

    Computed in whole numbers, so it is rounded once: 23/40 gives 0.58 and 7,049,999 of
    10,000,000 gives 0.70.
    """
    twice = (numerator * F.lit(2 * 10**digits) + denominator).cast("decimal(38,0)")
    whole = (twice - twice % (denominator * 2)) / (denominator * 2)
    return whole.cast("double") / F.lit(float(10**digits))


def decimal_sum(c: str | Column) -> Column:
    """Exact sum of a cents amount, returned as DOUBLE (NULL when no value is present)."""
    return F.sum(_col(c).cast(AMOUNT_DECIMAL)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of a cents amount over its non-NULL values, from an exact sum."""
    col = _col(c)
    return (F.sum(col.cast(AMOUNT_DECIMAL)).cast("double") / F.count(col)).cast("double")
