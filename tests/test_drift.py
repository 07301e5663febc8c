"""Feature drift on made-up transactions whose divergence is known."""

import datetime as dt

import pytest

from ledgerwatch.plans.drift import feature_drift, quantile_cuts
from ledgerwatch.sources.schemas import TRANSACTION_SCHEMA


def rows(spark, *groups):
    """Card payments as (day, currency, amount, how many)."""
    names = TRANSACTION_SCHEMA.names
    made, n = [], 0
    for day, currency, amount, count in groups:
        for _ in range(count):
            n += 1
            values = {"transaction_id": n, "created_date": dt.datetime(*day, tzinfo=dt.timezone.utc), "transactions_currency": currency, "amount_usd": amount}
            made.append(tuple(values.get(name) for name in names))
    return spark.createDataFrame(made, TRANSACTION_SCHEMA)


def test_equal_and_disjoint_months(spark):
    df = rows(spark, ((2024, 1, 5), "USD", 5.0, 2), ((2024, 1, 6), None, None, 1), ((2024, 7, 1), "USD", 5.0, 4), ((2024, 7, 31), None, None, 2), ((2024, 8, 1), "EUR", 9.0, 3))
    found = {(r["feature"], r["month"].month): (r["rows"], r["divergence"]) for r in feature_drift(df).collect()}
    assert found["transactions_currency", 7] == (6, 0.0)
    assert found["amount_usd", 7] == (6, 0.0)
    assert found["transactions_currency", 8] == (3, 1.0)
    assert found["direction", 8] == (3, 0.0)


def test_without_earlier_rows_there_is_no_divergence(spark):
    assert {r["divergence"] for r in feature_drift(rows(spark, ((2024, 9, 1), "USD", 1.0, 2))).collect()} == {None}
    assert feature_drift(rows(spark)).count() == 0


@pytest.mark.parametrize("values", [[], [3.0], [1.0] * 7 + [2.0] * 4, [float(i * i % 101) for i in range(257)]])
def test_cuts_are_exact_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(5)
    expected = [sorted(values)[-(-i * len(values) // 10) - 1] for i in range(1, 10)] if values else []
    assert quantile_cuts(df, "v") == expected
