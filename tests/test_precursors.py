"""Event sequences before fraud, against reference SQL."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import pytest

from ledgerwatch.plans import precursors
from ledgerwatch.plans.precursors import PRE_FRAUD_SEQUENCES_SQL, EventSequences, pre_fraud_sequences_job
from tests.compare import diff, duck_rows, duckdb_over, spark_rows


@pytest.mark.parametrize("folder", ["folder_odd", "folder_sf001"])
def test_sequences_match_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = pre_fraud_sequences_job(spark, path)
    assert got.count() > 10
    problem = diff(spark_rows(got), duck_rows(duckdb_over(path), PRE_FRAUD_SEQUENCES_SQL))
    assert problem is None, problem


def test_sequences_match_a_search_of_all_combinations():
    draw = random.Random(6)
    for kinds in (2, 5, 20):
        events = sorted((draw.randrange(1, 30), f"e{draw.randrange(kinds)}") for _ in range(40))
        seen = EventSequences()
        for at, event in events:
            seen.add(at, event)
        for start in (25, 20, 0):
            late = [e for e in events if e[0] >= start]
            want = {tuple(e for _, e in c) for n in (1, 2, 3) for c in itertools.combinations(late, n) if all(a[0] < b[0] for a, b in itertools.pairwise(c))}
            names = list(seen.names)
            assert {tuple(names[i] for i in p) for p in seen.since(start)} == want


def test_events_that_few_defrauded_users_have_are_left_out_of_the_search(spark, monkeypatch):
    """The search keeps a time for every triple of events, so rare spellings must not add to them."""
    start = datetime(2024, 3, 1, tzinfo=timezone.utc)
    rows, labels = [], []
    for user in range(40):
        kinds = ["TOPUP", f"odd spelling {user}", "ATM"]
        rows += [(10 * user + i, user, start + timedelta(hours=i), kind, "COMPLETED") for i, kind in enumerate(kinds)]
        rows.append((10 * user + 3, user, start + timedelta(days=4), None, None))
        labels.append((10 * user + 3, int(user < 30)))
    searched = []
    monkeypatch.setattr(precursors, "_named", lambda names, named=precursors._named: searched.extend(names) or named(names))
    clean = spark.createDataFrame(rows, "transaction_id long, user_id long, created_date timestamp, transactions_type string, transactions_state string")
    got = precursors.pre_fraud_sequences(clean, spark.createDataFrame(labels, "transaction_id long, fraud_flag int"))
    top, atm = "TOPUP:COMPLETED", "ATM:COMPLETED"
    assert sorted(map(tuple, got.collect())) == [(atm, 30, 10, 1.0), (top, 30, 10, 1.0), (f"{top} > {atm}", 30, 10, 1.0)]
    assert searched == [atm, top]
