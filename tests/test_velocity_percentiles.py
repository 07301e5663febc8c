"""Per-user percentiles of trailing counts against a brute-force computation."""

import datetime as dt
import math
import random

from pyspark.sql import types as T

from ledgerwatch.plans.screening import percentile_label, user_velocity_percentiles

SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("created_date", T.TimestampType()),
        T.StructField("transactions_state", T.StringType()),
        T.StructField("transactions_type", T.StringType()),
        T.StructField("amount_usd", T.DoubleType()),
        T.StructField("ea_merchant_country", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HORIZONS = {"rows_24h": 86_400, "declined_5d": 432_000, "atm_3d": 259_200, "cross_border_90d": 7_776_000}
PERCENTILES = (0.5, 0.9, 0.99)


def _rows(seed: int = 11, n: int = 500):
    """Made-up transactions: one user with a third of the rows, a NULL user, whole-second
    ties, NULL states, types and countries."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = rnd.choice([1, 1, 1, 2, 3, 4, 5, None, 6])
        seconds = rnd.choice([rnd.randint(0, 40) * 3_600, rnd.randint(0, 200) * 86_400 // 7])
        when = T0 + dt.timedelta(seconds=seconds, microseconds=rnd.choice([0, 0, 250_000]))
        rows.append(
            (
                i,
                user,
                when,
                rnd.choice(["DECLINED", "COMPLETED", "COMPLETED", None]),
                rnd.choice(["ATM", "CARD_PAYMENT", "TRANSFER", None]),
                rnd.choice([5.0, 20.0, 300.0, None]),
                rnd.choice(["FRA", "GBR", "gb", None]),
                rnd.choice(["GB", "FR", None]),
            )
        )
    return rows


def _matches(name, row):
    state, ttype, merchant, home = row[3], row[4], row[6], row[7]
    if name == "rows_24h":
        return True
    if name == "declined_5d":
        return state == "DECLINED"
    if name == "atm_3d":
        return ttype == "ATM"
    return merchant is not None and home is not None and home != merchant[:2]


def _brute_force(rows):
    by_user = {}
    for r in rows:
        if r[1] is not None:
            by_user.setdefault(r[1], []).append(r)
    expected = {}
    for user, own in by_user.items():
        second = [int(r[2].timestamp() // 1) for r in own]
        out = {"rows": len(own)}
        for name, horizon in HORIZONS.items():
            values = sorted(
                sum(1 for j, o in enumerate(own) if s - horizon <= second[j] <= s and _matches(name, o))
                for s in second
            )
            for q in PERCENTILES:
                # Nearest rank: the smallest value with at least q of the values at or below it.
                out[f"{name}_{percentile_label(q)}"] = values[max(math.ceil(q * len(values)), 1) - 1]
        expected[user] = out
    return expected


def test_percentiles_equal_nearest_rank_of_brute_force_counts(spark):
    rows = _rows()
    got = {
        r["user_id"]: {k: v for k, v in r.asDict().items() if k != "user_id"}
        for r in user_velocity_percentiles(spark.createDataFrame(rows, SCHEMA), PERCENTILES).collect()
    }
    assert got == _brute_force(rows)


def test_percentile_labels():
    assert [percentile_label(q) for q in (0.5, 0.9, 0.99, 0.995)] == ["p50", "p90", "p99", "p99_5"]
