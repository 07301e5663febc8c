"""Joining a busy user's transactions must not sort them, which takes memory for all of them."""

from ledgerwatch.plans.enrich import enrich_transactions
from ledgerwatch.sources.tables import RawTables


def test_transactions_are_not_sorted_for_the_join_with_their_users(spark, folder_small):
    raw, limit = RawTables(spark, folder_small), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many users
    try:
        plan = enrich_transactions(raw.transactions(), raw.users())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan
    assert "Sort" not in plan
