import random

import numpy as np

from ledgerwatch.plans.contagion import card_terminal_risk, card_terminal_risk_job


def exact(messages, frauds):
    """Solves the equations of all cards and terminals as one dense system."""
    partners, known = {}, set()
    for transaction, card, terminal in messages:
        ends = [("card", card), ("terminal", terminal)]
        if transaction in frauds:
            known.update(ends)
        if card is not None and terminal is not None:
            partners.setdefault(ends[0], set()).add(ends[1])
            partners.setdefault(ends[1], set()).add(ends[0])
    at = {thing: i for i, thing in enumerate(partners)}
    system = np.eye(len(at))
    for thing, others in partners.items():
        for other in others:
            system[at[thing], at[other]] = -0.85 / len(others)
    risks = np.linalg.solve(system, [0.15 * (thing in known) for thing in at])
    return {thing: (len(partners[thing]), thing in known, risks[i]) for thing, i in at.items()}


def agree(rows, expected):
    found = {(r["kind"], r["id"]): r for r in rows}
    assert len(rows) == len(found) == len(expected)
    for thing, (partners, known, risk) in expected.items():
        row = found[thing]
        assert (row["partners"], row["known_fraud"]) == (partners, known)
        assert abs(row["risk"] - risk) <= 1e-4 * abs(risk) + 1e-15 and (row["risk"] > 0) == (risk > 1e-15)


def test_risks_solve_the_equations(spark):
    draw = random.Random(5)
    web = [(i, draw.randrange(60), draw.randrange(25)) for i in range(150)]
    chain = [(1_000 + i, 100 + (i + 1) // 2, 100 + i // 2) for i in range(24)]
    apart = [(2_000, 500, 500), (2_001, 501, 500)]
    loose = [(3_000, 7, None), (3_001, None, 9), (3_002, None, None), (None, 8, 8)]
    messages = web + chain + apart + loose + web[:20]
    labels = [(3, 1), (40, 1), (1_000, 1), (3_000, 1), (3_001, 1), (5, 0), (9_999, 1)]
    found = card_terminal_risk(spark.createDataFrame(messages, "transaction_id long, card_id long, terminal_id long"), spark.createDataFrame(labels, "transaction_id long, fraud_flag int"))
    agree(found.collect(), exact(messages, {t for t, flag in labels if flag == 1}))


def test_no_messages(spark):
    messages = spark.createDataFrame([], "transaction_id long, card_id long, terminal_id long")
    assert card_terminal_risk(messages, spark.createDataFrame([], "transaction_id long, fraud_flag int")).count() == 0


def test_stored_tables_with_odd_rows(spark, folder_odd):
    rows = card_terminal_risk_job(spark, folder_odd)
    assert rows.filter("risk is null or risk < 0 or risk > 1 or (known_fraud and risk < 0.15)").count() == 0
    assert rows.count() == rows.select("kind", "id").distinct().count() > 0
