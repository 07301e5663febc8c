import pytest
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import round_half_up


def test_rounds_once(spark):
    cases = [(7_049_999, 10_000_000, 0.70), (19, 27, 0.7), (23, 40, 0.58), (1, 200, 0.01), (0, 3, 0.0), (5, 5, 1.0), (3 * 10**15, 4 * 10**15, 0.75)]
    rows = spark.createDataFrame(cases, "n long, d long, expected double")
    for r in rows.withColumn("got", round_half_up(F.col("n"), F.col("d"))).collect():
        assert r["got"] == pytest.approx(r["expected"], abs=1e-12), r
