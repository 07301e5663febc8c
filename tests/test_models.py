"""Outlier scores and the fraud classifier: brute force, planted outliers, held-out quality."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators.lof import local_outlier_factor
from ledgerwatch.plans import jobs


def brute_lof(points, k):
    pts = np.asarray(points, dtype=float)
    n = len(pts)
    if n <= k:
        return [None] * n
    dk = np.zeros(n)
    neighbours = []
    for i in range(n):
        d = np.abs(pts - pts[i])
        d[i] = np.inf
        dk[i] = np.sort(d)[k - 1]
        neighbours.append([j for j in range(n) if j != i and abs(pts[j] - pts[i]) <= dk[i]])
    lrd = np.array(
        [1 / max(np.mean([max(dk[o], abs(pts[i] - pts[o])) for o in neighbours[i]]), 0.01) for i in range(n)]
    )
    return [float(np.mean([lrd[o] for o in neighbours[i]]) / lrd[i]) for i in range(n)]


def test_lof_matches_brute_force_across_blocks(spark):
    rnd = random.Random(5)
    rows = []
    rid = 0
    # A busy user with many distinct values, users with ties, a tiny user and NULLs.
    for user, n in [(1, 400), (2, 60), (3, 25), (4, 3)]:
        for _ in range(n):
            rid += 1
            amount = round(rnd.choice([rnd.gauss(50, 15), rnd.choice([10.0, 20.0, 20.0]), rnd.uniform(0, 5000)]), 2)
            rows.append((rid, user, amount))
    rows += [(rid + 1, None, 5.0), (rid + 2, 2, None)]
    df = spark.createDataFrame(rows, "transaction_id long, user_id long, amount_usd double")
    got = {
        r.transaction_id: r.lof
        for r in local_outlier_factor(df, "user_id", "amount_usd", k=4, block_values=9).collect()
    }
    for user in (1, 2, 3, 4):
        mine = [(t, a) for t, u, a in rows if u == user and a is not None]
        expected = brute_lof([a for _, a in mine], 4)
        for (tid, _), want in zip(mine, expected):
            if want is None:
                assert got[tid] is None
            else:
                assert got[tid] == pytest.approx(want, rel=1e-9)
    assert got[rid + 1] is None and got[rid + 2] is None


def test_isolation_forest_ranks_planted_outliers_high(spark, folder_sf001):
    scored = jobs.isolation_forest_scores_job(spark, folder_sf001).cache()
    clean = jobs._clean(spark, folder_sf001).select("transaction_id", "user_id", "created_date", "amount_usd")
    p95 = scored.approxQuantile("anomaly_score", [0.95], 0.0)[0]
    big = (
        scored.join(clean, ["transaction_id", "user_id", "created_date"])
        .filter(F.col("amount_usd") >= 1_000_000)
        .agg(F.avg("anomaly_score"))
        .first()[0]
    )
    assert scored.count() == clean.count()
    assert scored.filter((F.col("anomaly_score") <= 0) | (F.col("anomaly_score") > 1)).count() == 0
    assert big is not None and big > p95


def test_fraud_model_reaches_held_out_quality(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    report = jobs.fraud_model_training_job(spark, folder).first()
    assert report.train_rows > 0 and report.test_rows > 0
    assert report.test_auc >= 0.70
    scored = jobs.fraud_model_scoring_job(spark, folder)
    assert scored.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1)).count() == 0
    assert scored.count() == jobs._clean(spark, folder).count()


def test_keyed_forest_does_not_depend_on_row_order(spark):
    """Made-up rows; the same rows in another order and partitioning give the same forest."""
    from ledgerwatch.operators.isolation_forest import fit_isolation_forest

    rnd = random.Random(3)
    rows = [(i, float(rnd.randint(0, 500)), float(rnd.randint(0, 23))) for i in range(3000)]
    df = spark.createDataFrame(rows, "transaction_id long, f_amount double, f_hour double")
    shuffled = df.repartition(5, F.col("f_hour")).sortWithinPartitions(F.col("f_amount").desc())

    def fit(frame):
        forest = fit_isolation_forest(frame, ["f_amount", "f_hour"], trees=6, sample_size=32, seed=9, key=["transaction_id"])
        return forest.sort_values(["tree", "node"]).reset_index(drop=True)

    first, second = fit(df), fit(shuffled)
    assert len(first) > 6
    assert first.equals(second)
