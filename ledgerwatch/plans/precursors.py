"""What happened on an account before a fraud."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.columns import MICROS_PER_DAY
from ledgerwatch.plans import ingest, jobs
from ledgerwatch.plans.ingest import RESOLVED_FRAUD_LABELS_SQL
from ledgerwatch.sources.scratch import store
from ledgerwatch.sources.tables import RawTables

_FOUND = pa.schema([("user_id", pa.int64()), ("fraud_flag", pa.int32()), ("pattern", pa.int64())])


class EventSequences:
    """For every sequence of up to three events seen so far, the latest time at which it can start.

    Events come in order of time; those at the same time do not follow each other. The size depends
    on the number of different events, not on how many there are. ``names`` can list them beforehand.
    """

    def __init__(self, names: Iterable[str] = ()) -> None:
        self.names = {name: i for i, name in enumerate(names)}
        self.starts = [np.full((len(self.names) or 8,) * n, np.iinfo(np.int64).min) for n in (1, 2, 3)]
        self.at, self.now = 0, []

    def add(self, at: int, event: str) -> None:
        if at != self.at:
            self._settle()
        self.at = at
        self.now.append(self.names.setdefault(event, len(self.names)))
        size = len(self.starts[0])
        if len(self.names) > size:
            self.starts = [np.pad(s, (0, size), constant_values=np.iinfo(np.int64).min) for s in self.starts]

    def _settle(self) -> None:
        one, two, three = self.starts
        for event in self.now:
            three[:, :, event] = two
        for event in self.now:
            two[:, event] = one
        one[self.now] = self.at
        self.now = []

    def lie_since(self, start: int) -> np.ndarray:
        """For all sequences of one event, then of two and of three: whether they lie between ``start`` and now."""
        self._settle()
        return np.concatenate([s.ravel() >= start for s in self.starts])

    def since(self, start: int) -> set[tuple[int, ...]]:
        """Sequences that lie between ``start`` and now."""
        return set(map(tuple, sequences_at(np.flatnonzero(self.lie_since(start)), len(self.starts[0]))))


def sequences_at(places: np.ndarray, size: int) -> list[list[int]]:
    """The sequences of ``size`` events at these places of ``lie_since``."""
    ends, out = np.cumsum([0, size, size**2, size**3]), []
    for n in (1, 2, 3):
        own = places[(places >= ends[n - 1]) & (places < ends[n])] - ends[n - 1]
        out += np.stack(np.unravel_index(own, (size,) * n), axis=1).tolist()
    return out


def pre_fraud_sequences(clean: DataFrame, labels: DataFrame, days: int = 5, one_in: int = 20) -> DataFrame:
    """Sequences of up to three events that precede fraud for at least one in ``one_in`` defrauded users.

    An event is a transaction's type and state. ``lift`` tells how much more common a sequence is
    in the ``days`` before a fraud than before a transaction that review cleared. A sequence is
    no more common than each of its events, so events that too few defrauded users have are left
    out first. The others are read in order of time, as a stream, for each period with a reviewed
    transaction: a task keeps no history, and a busy user's periods are spread over many tasks.
    """
    spark, reach = clean.sparkSession, days * MICROS_PER_DAY
    event = F.when(F.col("transactions_type").isNotNull() & F.col("transactions_state").isNotNull(), F.concat_ws(":", "transactions_type", "transactions_state"))
    rows = store(clean.select("transaction_id", "user_id", F.unix_micros("created_date").alias("at"), event.alias("event")), "events")
    reviewed = rows.join(labels.select("transaction_id", "fraud_flag"), "transaction_id").groupBy("transaction_id", "fraud_flag")
    cases = reviewed.agg(F.min("at").alias("at"), F.collect_set("user_id").alias("users"))  # a transaction has few versions
    period = F.floor(F.col("at") / reach)
    cases = cases.select(F.explode("users").alias("user_id"), period.alias("period"), "at", F.col("fraud_flag").cast("int").alias("fraud_flag")).distinct()
    cases = store(cases, "reviewed")
    users = {r["fraud_flag"]: r["count"] for r in cases.select("user_id", "fraud_flag").distinct().groupBy("fraud_flag").count().collect()}
    frauds, cleared = users.get(1, 0), users.get(0, 0)

    # what happened in a period can precede the cases of this period and of the next
    events = rows.filter("event is not null").select("user_id", "at", "event", F.explode(F.array(period, period + 1)).alias("period"))
    periods = cases.groupBy("user_id", "period").agg(F.max("fraud_flag").alias("defrauded"))
    near = events.join(periods, ["user_id", "period"])
    common = near.filter("defrauded = 1").groupBy("event").agg(F.count_distinct("user_id").alias("users")).filter(F.col("users") * one_in >= frauds)
    names = sorted(r["event"] for r in common.select("event").collect())
    if not names:
        return spark.createDataFrame([], "pattern string, fraud_users bigint, clean_users bigint, lift double")
    near = near.filter(F.col("event").isin(names)).select("user_id", "period", "at", "event").distinct()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def patterns() -> Iterator[pa.RecordBatch]:
            for flag, lie in found.items():
                places = np.flatnonzero(lie)
                yield pa.record_batch([pa.array([group[0]] * len(places), pa.int64()), pa.array([flag] * len(places), pa.int32()), pa.array(places, pa.int64())], schema=_FOUND)

        group, seen, found = None, EventSequences(names), {}
        for batch in batches:
            for user, period, at, event, flag in zip(*(c.to_pylist() for c in batch.columns)):
                if (user, period) != group:
                    yield from patterns()
                    group, seen, found = (user, period), EventSequences(names), {}
                if event is None:
                    found[flag] = seen.lie_since(at - reach) | found.get(flag, False)
                else:
                    seen.add(at, event)
        yield from patterns()

    # at the same time a case comes first: NULL events sort before others
    both = cases.unionByName(near, allowMissingColumns=True).select("user_id", "period", "at", "event", "fraud_flag")
    ordered = both.repartition("user_id", "period").sortWithinPartitions("user_id", "period", "at", "event")
    found = ordered.mapInArrow(search, "user_id bigint, fraud_flag int, pattern bigint").distinct()
    counts = found.groupBy("pattern").agg(F.count_if(F.col("fraud_flag") == 1).alias("fraud_users"), F.count_if(F.col("fraud_flag") == 0).alias("clean_users"))
    counts = counts.filter((F.col("fraud_users") > 0) & (F.col("fraud_users") * one_in >= frauds))
    lift = (F.col("fraud_users") / F.lit(max(frauds, 1))) / F.nullif(F.col("clean_users") / F.lit(max(cleared, 1)), F.lit(0.0))
    return counts.withColumn("pattern", _named(names)).withColumn("lift", lift)


def _named(names: list[str]) -> Column:
    """The events of the sequence at place ``pattern``, as text."""
    size, known = len(names), F.array(*map(F.lit, names))
    place = F.col("pattern")
    event = lambda at, power: F.element_at(known, (F.floor(at / size**power) % size + 1).cast("int"))
    pair, triple = place - size, place - size - size**2
    return (
        F.when(pair < 0, event(place, 0))
        .when(triple < 0, F.concat_ws(" > ", event(pair, 1), event(pair, 0)))
        .otherwise(F.concat_ws(" > ", event(triple, 2), event(triple, 1), event(triple, 0)))
    )


def pre_fraud_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    labels = ingest.resolved_fraud_labels(raw.fraud_reports())
    rows = jobs.of_reviewed_users(spark, folder, raw.transactions(), labels)
    return pre_fraud_sequences(ingest.ingest_transactions(rows)[0], labels)


PRE_FRAUD_SEQUENCES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM bank_transactions WHERE transaction_id IS NOT NULL),
made AS (SELECT transaction_id, min(epoch_us(created_date)) AS made FROM c GROUP BY 1),
k AS (SELECT DISTINCT c.transaction_id, c.user_id, l.fraud_flag AS flag, made FROM c JOIN made USING (transaction_id)
      JOIN ({RESOLVED_FRAUD_LABELS_SQL}) l ON l.transaction_id = c.transaction_id WHERE c.user_id IS NOT NULL),
h AS (SELECT DISTINCT k.transaction_id AS id, k.user_id AS u, flag, epoch_us(c.created_date) AS t, transactions_type || ':' || transactions_state AS e
      FROM k JOIN c ON c.user_id = k.user_id AND made - epoch_us(c.created_date) BETWEEN 1 AND 432000000000
      WHERE transactions_type IS NOT NULL AND transactions_state IS NOT NULL),
p AS (
  SELECT u, flag, e AS pattern FROM h
  UNION SELECT x.u, x.flag, x.e || ' > ' || y.e FROM h x JOIN h y ON x.id = y.id AND x.u = y.u AND x.t < y.t
  UNION SELECT x.u, x.flag, x.e || ' > ' || y.e || ' > ' || z.e
  FROM h x JOIN h y ON x.id = y.id AND x.u = y.u AND x.t < y.t JOIN h z ON y.id = z.id AND y.u = z.u AND y.t < z.t),
n AS (SELECT count(DISTINCT user_id) FILTER (WHERE flag = 1) AS f, count(DISTINCT user_id) FILTER (WHERE flag = 0) AS c FROM k),
g AS (SELECT pattern, count(*) FILTER (WHERE flag = 1) AS fraud_users, count(*) FILTER (WHERE flag = 0) AS clean_users FROM p GROUP BY 1)
SELECT pattern, fraud_users, clean_users, (fraud_users / n.f) / nullif(clean_users / n.c, 0) AS lift
FROM g, n WHERE fraud_users > 0 AND 20 * fraud_users >= n.f
"""
