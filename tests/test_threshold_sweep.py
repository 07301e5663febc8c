"""The amount-floor sweep against a brute-force count, and against the plain rule evaluation."""

import random

from pyspark.sql import types as T

from ledgerwatch.plans import ingest
from ledgerwatch.plans import screening
from ledgerwatch.plans.enrich import enrich_transactions
from ledgerwatch.sources.tables import RawTables

CLASSIFIERS = ("static", "velocity", "adaptive")
AMOUNTS = T.StructType(
    [T.StructField("transaction_id", T.LongType())]
    + [T.StructField(f"flag_amount_{n}", T.DoubleType()) for n in CLASSIFIERS]
)
LABELS = T.StructType([T.StructField("transaction_id", T.LongType()), T.StructField("fraud_flag", T.IntegerType())])


def _inputs(seed: int = 5):
    """Made-up flagged amounts and verdicts: NULL amounts, amounts equal to a floor, ids
    without a label and labels without a transaction."""
    rnd = random.Random(seed)
    amounts = [
        (i, *[rnd.choice([None, None, 0.0, 10.0, 49.99, 50.0, 120.0, 3000.0, 7000.0]) for _ in CLASSIFIERS])
        for i in range(300)
    ]
    labels = [(i, rnd.choice([0, 0, 1])) for i in range(0, 340, 2)]
    return amounts, labels


def _brute_force(amounts, labels, floors):
    verdict = dict(labels)
    out = {}
    for k, name in enumerate(CLASSIFIERS):
        for floor in sorted(set(floors)):
            labelled = [(a[k + 1], verdict[a[0]]) for a in amounts if a[0] in verdict]
            flagged = [f for amount, f in labelled if amount is not None and amount > floor]
            positives = sum(f for _, f in labelled)
            tp = sum(flagged)
            out[(name, floor)] = (
                len(labelled),
                positives,
                len(flagged),
                tp,
                tp / len(flagged) if flagged else None,
                tp / positives if positives else None,
            )
    return out


def test_sweep_equals_brute_force(spark):
    amounts, labels = _inputs()
    floors = (50.0, 0.0, 10.0, 5000.0, 50.0)
    got = screening.amount_floor_sweep(
        spark.createDataFrame(amounts, AMOUNTS), spark.createDataFrame(labels, LABELS), floors
    ).collect()
    rows = {
        (r["classifier"], r["amount_floor"]): (
            r["labelled"],
            r["positives"],
            r["flagged"],
            r["true_positives"],
            r["precision"],
            r["recall"],
        )
        for r in got
    }
    assert len(got) == len(rows) == 3 * 4
    assert rows == _brute_force(amounts, labels, floors)


def test_sweep_totals_agree_with_rule_evaluation(spark, folder_odd):
    raw = RawTables(spark, folder_odd)
    enriched = enrich_transactions(raw.transactions(), raw.users())
    labels = ingest.resolved_fraud_labels(raw.fraud_reports())
    sweep = screening.rule_threshold_sweep(enriched, labels).collect()
    plain = {
        r["classifier"]: r
        for r in screening.rule_performance_vs_labels(screening.transaction_verdicts(enriched), labels).collect()
    }
    by_classifier = {}
    for r in sweep:
        by_classifier.setdefault(r["classifier"], []).append(r)
    assert set(by_classifier) == set(CLASSIFIERS)
    for name, rows in by_classifier.items():
        rows.sort(key=lambda r: r["amount_floor"])
        assert len(rows) == len(screening.DEFAULT_AMOUNT_FLOORS)
        assert all(r["labelled"] == plain[name]["labelled"] for r in rows)
        flagged = [r["flagged"] for r in rows]
        # A higher floor never flags more, and no floor flags more than the rules alone.
        assert flagged == sorted(flagged, reverse=True)
        assert flagged[0] <= plain[name]["flagged"]
