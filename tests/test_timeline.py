"""The bucketed timeline against a brute-force computation on small, odd inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.operators.timeline import Running, Trailing, user_timeline, with_previous

SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("transactions_state", T.StringType()),
        T.StructField("created_date", T.TimestampType()),
    ]
)
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _rows(seed: int = 7, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot user holds about a third of the rows; NULL users form one more user.
        user = rnd.choice([1, 1, 1, 2, 3, None, 4])
        # Whole-second ties, sub-second times and repeated ids are all present.
        offset = rnd.choice([rnd.randint(0, 200), rnd.randint(0, 200) + rnd.random()])
        tid = rnd.choice([i, i, i, None, 5])
        state = rnd.choice(["DECLINED", "COMPLETED", None, "DECLINED"])
        rows.append((tid, user, state, T0 + dt.timedelta(seconds=offset)))
    rows += rows[:20]  # exact repeats
    return rows


def _utc(ts):
    return ts if ts.tzinfo is not None else ts.replace(tzinfo=dt.timezone.utc)


def _seconds(ts):
    delta = _utc(ts) - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 * 10**6 + delta.seconds * 10**6 + delta.microseconds) // 10**6


def _seq_key(row):
    tid, _, state, ts = row
    return (_utc(ts), (tid is not None, tid or 0), (state is not None, state or ""))


def _brute(rows, horizon):
    out = []
    for r in rows:
        same = [o for o in rows if o[1] == r[1]]
        s = _seconds(r[3])
        trailing = sum(1 for o in same if s - horizon <= _seconds(o[3]) <= s)
        declined = sum(
            1 for o in same if s - horizon <= _seconds(o[3]) <= s and o[2] == "DECLINED"
        )
        before = sorted(same, key=_seq_key)
        earlier = [o for o in before if _seq_key(o) < _seq_key(r)]
        ties = [o for o in before if _seq_key(o) == _seq_key(r)]
        out.append((r, trailing, declined, len(earlier) + 1, len(earlier) + len(ties), len(same)))
    return out


@pytest.mark.parametrize("bucket", [1, 7, 3600])
def test_trailing_and_running_counts_match_brute_force(spark, bucket):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA)
    result = user_timeline(
        df,
        trailing=[Trailing("n30", 30), Trailing("declined30", 30, F.col("transactions_state") == "DECLINED")],
        running=[Running("declined_so_far", F.col("transactions_state") == "DECLINED")],
        position="pos",
        user_rows="user_rows",
        bucket_seconds=bucket,
    ).collect()
    expected = _brute(rows, 30)

    got_counts = sorted(
        (r.user_id or -1, _seconds(r.created_date), r.n30, r.declined30, r.user_rows) for r in result
    )
    want_counts = sorted((r[1] or -1, _seconds(r[3]), n, d, total) for r, n, d, _, _, total in expected)
    assert got_counts == want_counts

    # Positions are 1..n per user, and ties on the sequence keys take consecutive positions.
    by_user = {}
    for r in result:
        by_user.setdefault(r.user_id, []).append(r)
    for user, items in by_user.items():
        assert sorted(r.pos for r in items) == list(range(1, len(items) + 1))
        ordered = sorted(items, key=lambda r: r.pos)
        keys = [_seq_key((r.transaction_id, r.user_id, r.transactions_state, r.created_date)) for r in ordered]
        assert keys == sorted(keys)
        running = 0
        for r in ordered:
            running += r.transactions_state == "DECLINED"
            assert r.declined_so_far == running


def test_previous_values_cross_block_borders(spark):
    rows = _rows(seed=3, n=120)
    df = spark.createDataFrame(rows, SCHEMA)
    positioned = user_timeline(df, position="pos", bucket_seconds=5)
    looked = with_previous(
        positioned,
        {"prev1": ("transactions_state", 1), "prev3": ("transactions_state", 3)},
        position="pos",
        block_rows=4,
    ).collect()
    by_user = {}
    for r in looked:
        by_user.setdefault(r.user_id, {})[r.pos] = r
    for items in by_user.values():
        for pos, r in items.items():
            assert r.prev1 == (items[pos - 1].transactions_state if pos > 1 else None)
            assert r.prev3 == (items[pos - 3].transactions_state if pos > 3 else None)


def test_empty_input_keeps_schema(spark):
    df = spark.createDataFrame([], SCHEMA)
    out = user_timeline(df, trailing=[Trailing("n", 10)], position="pos")
    assert out.count() == 0
    assert out.columns == ["transaction_id", "user_id", "transactions_state", "created_date", "n", "pos"]


def test_busy_user_is_spread_over_tasks(spark):
    """Rows of one user fall in many shuffle partitions, not one."""
    rows = [(i, 1, "DECLINED", T0 + dt.timedelta(hours=i)) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = user_timeline(df, trailing=[Trailing("n", 86400)], bucket_seconds=3600)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_partition = out.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_partition) > 1
    assert max(r["count"] for r in per_partition) < 2000
