"""How far transaction features have moved away from what the fraud model was trained on."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import utc_date
from ledgerwatch.plans.analysis import FRAUD_DIMENSIONS
from ledgerwatch.plans.ingest import INGEST_TRANSACTIONS_SQL, ingest_transactions
from ledgerwatch.plans.models import TIME_SPLIT
from ledgerwatch.sources.scratch import store
from ledgerwatch.sources.tables import RawTables


def quantile_cuts(df: DataFrame, column: str, parts: int = 10) -> list[float]:
    """The exact values that cut the sorted non-NULL values of ``column`` into ``parts`` equal parts.

    Cut i is the ceil(i * n / parts)-th smallest of the n values. Distinct values are counted
    first and then ranked within ranges of values, so no task sorts the whole column.
    """
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    ranged = store(counted.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "value-counts")
    sizes = ranged.groupBy("part").agg(F.sum("n").alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = sizes.select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"), F.sum("rows").over(Window.partitionBy()).alias("total"))
    last = F.col("start") + F.sum("n").over(Window.partitionBy("part").orderBy("value"))
    ranked = ranged.join(F.broadcast(starts), "part").withColumn("last", last)
    # cut i falls on this value if ceil(i * total / parts) lies in (last - n, last]
    cuts = F.sequence(F.lit(1), F.lit(parts - 1))
    rank = lambda i: F.floor((i * F.col("total") + (parts - 1)) / parts)
    here = F.filter(cuts, lambda i: (rank(i) > F.col("last") - F.col("n")) & (rank(i) <= F.col("last")))
    found = ranked.select("value", F.explode(here).alias("i")).collect()  # at most parts - 1 rows
    return [row["value"] for row in sorted(found, key=lambda row: row["i"])]


def _amount_bin(cuts: Sequence[float]) -> Column:
    amount = F.col("amount_usd")
    below = sum((F.when(amount > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    return F.when(amount.isNotNull(), below)


def feature_drift(clean: DataFrame, split: dt.datetime = TIME_SPLIT, dimensions: Sequence[str] = FRAUD_DIMENSIONS) -> DataFrame:
    """Jensen-Shannon divergence of each feature's monthly distribution from that before ``split``.

    0 means the same shares, 1 that no value occurs in both. Amounts are compared in tenths of
    the earlier rows; NULL is a value of its own.
    """
    clean = store(clean.select("created_date", "amount_usd", *dimensions), "drift-rows")
    before = F.col("created_date") < F.lit(split)
    bins = {**{d: F.col(d) for d in dimensions}, "amount_usd": _amount_bin(quantile_cuts(clean.filter(before), "amount_usd"))}
    features = F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), value.cast("string").alias("bin")) for name, value in bins.items()]))
    month = F.when(~before, F.trunc(utc_date("created_date"), "month"))
    counts = clean.select(month.alias("month"), features.alias("f")).groupBy("month", "f.feature", "f.bin").agg(F.count("*").alias("n"))
    counts = store(counts, "feature-bins")

    base, later = counts.filter("month is null"), counts.filter("month is not null")
    base_rows = base.groupBy("feature").agg(F.sum("n").alias("base_rows"))
    month_rows = later.groupBy("feature", "month").agg(F.sum("n").alias("rows"))
    known = base.select(F.col("feature").alias("_feature"), F.col("bin").alias("_bin"), F.col("n").alias("base_n"))
    same = (F.col("feature") == F.col("_feature")) & F.col("bin").eqNullSafe(F.col("_bin"))
    p, q = F.col("n") / F.col("rows"), F.coalesce("base_n", F.lit(0)) / F.col("base_rows")
    part = p * F.log2(2 * p / (p + q)) + F.when(q > 0, q * F.log2(2 * q / (p + q))).otherwise(0.0)
    # each value that the month lacks adds its whole earlier share
    absent = (F.first("base_rows") - F.coalesce(F.sum("base_n"), F.lit(0))) / F.first("base_rows")
    divergence = F.least(F.greatest((F.sum(part) + absent) / 2, F.lit(0.0)), F.lit(1.0))
    return (
        later.join(month_rows, ["feature", "month"])
        .join(base_rows, "feature", "left")
        .join(known, same, "left")
        .groupBy("feature", "month")
        .agg(F.first("rows").alias("rows"), F.when(F.first("base_rows").isNotNull(), divergence).alias("divergence"))
    )


_BINS_SQL = " UNION ALL ".join(f"SELECT '{d}' AS feature, month, CAST({d} AS VARCHAR) AS bin FROM t" for d in FRAUD_DIMENSIONS)

FEATURE_DRIFT_SQL = f"""
WITH t AS (
    SELECT *, CASE WHEN created_date >= TIMESTAMPTZ '2024-07-01 00:00:00+00'
                   THEN CAST(date_trunc('month', created_date AT TIME ZONE 'UTC') AS DATE) END AS month
    FROM ({INGEST_TRANSACTIONS_SQL})),
ranked AS (
    SELECT amount_usd, row_number() OVER (ORDER BY amount_usd) AS r, count(*) OVER () AS n
    FROM t WHERE month IS NULL AND amount_usd IS NOT NULL),
cuts AS (SELECT amount_usd AS cut FROM ranked, range(1, 10) i(i) WHERE r = (i * n + 9) // 10),
binned AS (
    {_BINS_SQL} UNION ALL
    SELECT 'amount_usd', month, CASE WHEN amount_usd IS NOT NULL
        THEN CAST((SELECT count(*) FROM cuts WHERE cut < amount_usd) AS VARCHAR) END FROM t),
counts AS (SELECT feature, month, bin, count(*) AS n FROM binned GROUP BY feature, month, bin),
totals AS (SELECT feature, month, sum(n) AS rows FROM counts GROUP BY feature, month),
bins AS (SELECT DISTINCT feature, bin FROM counts),
shares AS (
    SELECT m.feature, m.month, CAST(m.rows AS BIGINT) AS rows, coalesce(c.n, 0) / m.rows AS p, coalesce(b.n, 0) / t.rows AS q
    FROM totals m JOIN bins s USING (feature)
    LEFT JOIN totals t ON t.feature = m.feature AND t.month IS NULL
    LEFT JOIN counts c ON c.feature = m.feature AND c.month = m.month AND c.bin IS NOT DISTINCT FROM s.bin
    LEFT JOIN counts b ON b.feature = m.feature AND b.month IS NULL AND b.bin IS NOT DISTINCT FROM s.bin
    WHERE m.month IS NOT NULL)
SELECT feature, month, rows,
       CASE WHEN sum(q) > 0 THEN sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END
                               + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2 END AS divergence
FROM shares GROUP BY feature, month, rows
"""


def feature_drift_job(spark: SparkSession, folder: str) -> DataFrame:
    return feature_drift(ingest_transactions(RawTables(spark, folder).transactions())[0])
