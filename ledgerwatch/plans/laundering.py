"""Signs that an account is used to pass stolen money on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import AMOUNT_DECIMAL, MICROS_PER_DAY, MICROS_PER_HOUR
from ledgerwatch.plans import ingest
from ledgerwatch.plans.ingest import APPLY_STATE_UPDATES_SQL
from ledgerwatch.sources.tables import RawTables


def pass_through_accounts(settled: DataFrame) -> DataFrame:
    """How much of each user's incoming money left again within a day of its arrival.

    Payments spend the oldest money first. What they exceed the money received so far by comes
    from older funds and is ignored. Exchanges only convert money and do not count, nor do
    transactions that were not completed. Repeated rows count once.

    Spent in all after payment i, with received money I and payments O summed up to each payment:
    O[i] + min(0, I[j] - O[j] for all payments j up to i). Of an arrival, that part has left after
    a day by which the sum spent then exceeds all earlier arrivals. So running sums suffice, and
    they are formed per user and hour first: no task holds the whole history of a busy user.
    """
    cents = (F.col("amount_usd").cast(AMOUNT_DECIMAL) * 100).cast("long")
    counted = (F.col("transactions_state") == "COMPLETED") & F.col("direction").isin("INBOUND", "OUTBOUND") & ~F.col("transactions_type").eqNullSafe("EXCHANGE")
    moves = (
        settled.distinct()
        .filter(F.col("user_id").isNotNull() & counted)
        .select("user_id", "direction", F.unix_micros("created_date").alias("at"), cents.alias("cents"))
        .filter("cents > 0")
        .groupBy("user_id", "at", "direction")
        .agg(F.sum("cents").alias("cents"))
    )
    # at the same time, money comes in first, is spent next, and the day of older money ends last
    event = lambda days, turn: F.struct((F.col("at") + days * MICROS_PER_DAY).alias("at"), F.lit(turn).alias("turn"), F.col("cents"))
    events = moves.select("user_id", F.inline(F.when(F.col("direction") == "OUTBOUND", F.array(event(0, 1))).otherwise(F.array(event(0, 0), event(1, 2)))))
    events = events.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))

    so_far = Window.partitionBy("user_id", "hour").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda turn: F.sum(F.when(F.col("turn") == turn, F.col("cents")).otherwise(0))
    sums = events.withColumns({"received": total(0).over(so_far), "paid": total(1).over(so_far), "ended": total(2).over(so_far)})
    sums = sums.withColumn("gap", F.min(F.when(F.col("turn") == 1, F.col("received") - F.col("paid"))).over(so_far))

    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = sums.groupBy("user_id", "hour").agg(*[F.max(c).alias(c) for c in ("received", "paid", "ended")], F.min("gap").alias("gap"))
    before = hours.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in ("received", "paid", "ended")})
    before = before.withColumn("gap", F.col("received_before") - F.col("paid_before") + F.col("gap"))
    before = before.withColumn("gap_before", F.min("gap").over(earlier)).drop("received", "paid", "ended", "gap")

    gap = F.least(F.lit(0), "gap_before", F.col("received_before") - F.col("paid_before") + F.col("gap"))
    spent = F.col("paid_before") + F.col("paid") + gap
    older = F.col("ended_before") + F.col("ended") - F.col("cents")
    passed = F.greatest(F.lit(0), F.least(F.col("cents"), spent - older))
    users = sums.join(before, ["user_id", "hour"]).filter("turn = 2").groupBy("user_id").agg(F.sum("cents").alias("received"), F.sum(passed).alias("passed"))
    return users.select("user_id", (F.col("received") / 100).alias("received"), (F.col("passed") / 100).alias("passed_24h"), (F.col("passed") / F.col("received")).alias("passed_share"))


def pass_through_accounts_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    clean = ingest.ingest_transactions(raw.transactions())[0]
    return pass_through_accounts(ingest.apply_state_updates(clean, ingest.latest_transaction_state(raw.state_updates())))


# Lays arrivals and payments out as intervals of one line of money and measures their overlaps.
PASS_THROUGH_ACCOUNTS_SQL = f"""
WITH m AS (
  SELECT user_id, direction, epoch_us(created_date) AS t, sum(CAST(round(amount_usd * 100) AS BIGINT)) AS c
  FROM (SELECT DISTINCT * FROM ({APPLY_STATE_UPDATES_SQL}))
  WHERE user_id IS NOT NULL AND transactions_state = 'COMPLETED' AND direction IN ('INBOUND', 'OUTBOUND')
    AND transactions_type IS DISTINCT FROM 'EXCHANGE' AND round(amount_usd * 100) > 0 GROUP BY ALL),
s AS (
  SELECT *, coalesce(sum(c) FILTER (WHERE direction = 'INBOUND') OVER w, 0) AS i, coalesce(sum(c) FILTER (WHERE direction = 'OUTBOUND') OVER w, 0) AS o
  FROM m WINDOW w AS (PARTITION BY user_id ORDER BY t, direction)),
p AS (SELECT *, o + least(0, min(i - o) OVER (PARTITION BY user_id ORDER BY t)) AS spent FROM s WHERE direction = 'OUTBOUND'),
q AS (SELECT user_id, t, spent AS upto, coalesce(lag(spent) OVER (PARTITION BY user_id ORDER BY t), 0) AS since FROM p),
x AS (
  SELECT s.user_id, sum(least(s.i, q.upto) - greatest(s.i - s.c, q.since)) AS passed FROM s JOIN q
    ON s.user_id = q.user_id AND q.since < s.i AND q.upto > s.i - s.c AND q.upto > q.since AND q.t <= s.t + 86400000000
  WHERE s.direction = 'INBOUND' GROUP BY s.user_id),
r AS (SELECT user_id, sum(c) AS received FROM m WHERE direction = 'INBOUND' GROUP BY user_id)
SELECT user_id, CAST(received / 100 AS DOUBLE) AS received, CAST(coalesce(passed, 0) / 100 AS DOUBLE) AS passed_24h,
       CAST(coalesce(passed, 0) / received AS DOUBLE) AS passed_share
FROM r LEFT JOIN x USING (user_id)
"""
