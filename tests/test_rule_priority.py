"""The order of the rules against a choice made rule by rule from the transactions themselves."""

import os

from ledgerwatch.plans import ingest, jobs, returns, screening


def test_rules_are_placed_by_the_fraud_they_add(spark, folder_odd):
    reports = spark.read.parquet(os.path.join(folder_odd, "fraud_reports.parquet"))
    flag = {r["transaction_id"]: r["fraud_flag"] for r in ingest.resolved_fraud_labels(reports).collect()}
    caught = {rule.rule_id: set() for rules in screening.RULES.values() for rule in rules}
    labelled = {r["transaction_id"] for r in spark.read.parquet(os.path.join(folder_odd, "bank_transactions.parquet")).collect()} & set(flag)
    for job in (jobs.static_rule_hits_job, jobs.velocity_rule_hits_job, jobs.adaptive_rule_hits_job):
        for row in job(spark, folder_odd).collect():
            for rule in caught:
                if row["transaction_id"] in labelled and row.asDict().get(rule.lower()):
                    caught[rule].add(row["transaction_id"])
    placed, seen, expected = set(), set(), []
    while len(placed) < 13:
        def gain(rule):
            new = caught[rule] - seen
            hits = sum(flag[i] for i in new)
            return -hits, len(new) - hits, rule

        less, alarms, rule = min(gain(rule) for rule in caught if rule not in placed)
        placed.add(rule)
        seen |= caught[rule]
        frauds = sum(flag[i] for i in seen)
        expected.append((len(placed), rule, -less, alarms, frauds / sum(flag[i] for i in labelled), frauds / len(seen) if seen else None))
    assert sum(row[2] for row in expected) > 0
    assert [tuple(r) for r in returns.rule_priority_order_job(spark, folder_odd).collect()] == expected


def test_no_reviewed_transaction(spark, folder_odd):
    labels = ingest.resolved_fraud_labels(spark.read.parquet(os.path.join(folder_odd, "fraud_reports.parquet")).limit(0))
    rows = returns.rule_priority_order(jobs.reviewed_histories(spark, folder_odd, labels), labels).collect()
    assert [r["rule"] for r in rows] == sorted(r["rule"] for r in rows) and len(rows) == 13
    assert all(r["recall"] is None and r["precision"] is None and r["new_frauds"] == 0 for r in rows)
