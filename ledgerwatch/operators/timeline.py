"""Per-user timelines that stay balanced when one user owns a large share of the rows.

The screening rules need, for every transaction, facts about the same user's other
transactions: how many fell in a trailing time frame, the transaction's position in the
user's sequence, running counts along that sequence, and totals over the user's whole
history. The textbook form, ``Window.partitionBy("user_id")``, sends every row of a user
to one task; a user holding a third of the table would then be sorted by one core.

Here a user's rows are split into time buckets (``bucket_seconds`` wide) and the shuffle
key is (user, bucket), so a busy user spreads over many tasks. Each quantity is computed
as a value inside the bucket plus an offset carried from the user's earlier buckets:

* Running counts and positions: the offset is the sum over earlier buckets, taken from a
  small per-(user, bucket) summary with a cumulative window over buckets.
* Trailing counts over [s - H, s] (whole epoch seconds, ties included): a trailing count
  is a running count of the rows at or before s minus a running count of the rows at or
  before s - H - 1. Each counted row therefore also emits a narrow "expiry" record at
  s + H + 1 carrying -1, and the trailing count becomes one running sum over both kinds
  of record, which splits into buckets like any running count.
* User totals: summed per bucket, then over the user's buckets.

The only full-width shuffle is the one by (user, bucket); the summaries are one row per
occupied bucket and join back on the same key, so the wide side is not shuffled again.
All values are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.functions.columns import epoch_seconds, nonnull_true

DEFAULT_ORDER = ("created_date", "transaction_id", "transactions_state")
DEFAULT_BUCKET_SECONDS = 3600
#: For narrow rows: most users then have several records in a bucket, which summarises them as one,
#: and a busy user still has about fifty buckets a year.
WEEK_BUCKET_SECONDS = 7 * 86_400

_UN, _UK, _T, _KIND, _B, _ISDATA = "_lw_un", "_lw_uk", "_lw_t", "_lw_kind", "_lw_b", "_lw_isdata"
_PAYLOAD = "_lw_p"
# Bucket of rows without a timestamp; they keep their place in the output.
_NO_TIME_BUCKET = -(2**62)
_KEY = [_UN, _UK, _B]


@dataclass(frozen=True)
class Trailing:
    """Count of the user's rows with ``when`` true and whole epoch seconds in [s - seconds, s].

    The row itself and rows in the same second (earlier or later in the sequence) count.
    ``when=None`` counts every row; a NULL condition counts as false.
    """

    name: str
    seconds: int
    when: Column | None = None


@dataclass(frozen=True)
class Running:
    """Count of the user's rows with ``when`` true at or before this row in the sequence."""

    name: str
    when: Column | None = None


def _indicator(cond: Column | None) -> Column:
    if cond is None:
        return F.lit(1)
    return F.when(nonnull_true(cond), F.lit(1)).otherwise(F.lit(0))


def _user_key(df: DataFrame, user: str) -> tuple[Column, Column]:
    """Null flag and null-free key, so NULL users form one group and joins stay equi-joins."""
    dtype = df.schema[user].dataType
    if isinstance(dtype, T.StringType):
        filler = F.lit("")
    else:
        filler = F.lit(0).cast(dtype)
    return F.col(user).isNull(), F.coalesce(F.col(user), filler)


def user_timeline(
    df: DataFrame,
    *,
    user: str = "user_id",
    ts: str = "created_date",
    order: Sequence[str] = DEFAULT_ORDER,
    trailing: Sequence[Trailing] = (),
    running: Sequence[Running] = (),
    position: str | None = None,
    user_totals: Mapping[str, Column] | None = None,
    trailing_user_totals: Sequence[str] = (),
    user_rows: str | None = None,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add per-user timeline columns to ``df``; one output row per input row.

    * ``trailing``: trailing time-frame counts (see ``Trailing``).
    * ``running``: inclusive running counts along the sequence ``order`` (NULLs first).
    * ``position``: 1-based position of the row in the user's sequence.
    * ``user_totals``: name -> numeric column summed over all of the user's rows.
    * ``trailing_user_totals``: names of ``trailing`` counts to sum over the user's rows,
      added as ``<name>_user_total``.
    * ``user_rows``: name for the user's total row count.

    NULL user ids form one user. The timestamp ``ts`` must not be NULL.
    """
    if order and order[0] != ts:
        raise ValueError("the sequence order must start with the timestamp column")
    user_totals = dict(user_totals or {})
    trailing = list(trailing)
    running = list(running)
    un, uk = _user_key(df, user)
    seconds = epoch_seconds(ts)

    t_cols = [f"_lw_d{i}" for i in range(len(trailing))]
    r_cols = [f"_lw_r{i}" for i in range(len(running))]
    u_cols = [f"_lw_u{i}" for i in range(len(user_totals))]

    def records(wide: bool) -> DataFrame:
        """Data and expiry records. The wide form carries the row as one struct (NULL on
        expiry records); the narrow form carries only keys and counters, so the per-bucket
        summary reads and shuffles just the columns its predicates need."""
        carried = [F.struct(*[F.col(c) for c in df.columns]).alias(_PAYLOAD)] if wide else []
        totals = [] if wide else [expr.alias(c) for c, expr in zip(u_cols, user_totals.values())]
        base = df.select(
            un.alias(_UN),
            uk.alias(_UK),
            seconds.alias(_T),
            *carried,
            *[_indicator(spec.when).alias(c) for c, spec in zip(t_cols, trailing)],
            *[_indicator(spec.when).alias(c) for c, spec in zip(r_cols, running)],
            *totals,
        )
        types = {f.name: f.dataType for f in base.schema.fields}
        extra = [_PAYLOAD] if wide else u_cols

        def event(kind: int, t: Column, deltas: list[Column]) -> Column:
            carry = kind == 0
            return F.struct(
                F.lit(kind).alias(_KIND),
                t.alias(_T),
                F.lit(1 if carry else 0).alias(_ISDATA),
                *[d.alias(c) for c, d in zip(t_cols, deltas)],
                *[(F.col(c) if carry else F.lit(0)).alias(c) for c in r_cols],
                *[(F.col(c) if carry else F.lit(None).cast(types[c])).alias(c) for c in extra],
            )

        events = [event(0, F.col(_T), [F.col(c) for c in t_cols])]
        for horizon in sorted({spec.seconds for spec in trailing}):
            deltas = [(-F.col(c) if spec.seconds == horizon else F.lit(0)) for c, spec in zip(t_cols, trailing)]
            events.append(event(1, F.col(_T) + F.lit(horizon + 1), deltas))
        exploded = base.select(_UN, _UK, F.explode(F.array(*events)).alias("_lw_e")).select(_UN, _UK, "_lw_e.*")
        # An expiry record that cancels nothing is dropped before the shuffle.
        useful = F.col(_KIND) == 0
        for c in t_cols:
            useful = useful | (F.col(c) != 0)
        return exploded.filter(useful).withColumn(
            _B, F.coalesce(F.floor(F.col(_T) / F.lit(bucket_seconds)), F.lit(_NO_TIME_BUCKET))
        )

    by_time = Window.partitionBy(*_KEY).orderBy(_T).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # The sequence starts with the timestamp, whose whole second is _T, so leading with _T
    # keeps the data rows in sequence order and lets one sort serve both windows. Expiry
    # records fall between them but add nothing to positions or running counts. Rows that tie
    # in the sequence follow a hash of all their values, so that a repeated task orders them alike.
    by_sequence = (
        Window.partitionBy(*_KEY)
        .orderBy(F.col(_T), *[F.col(_PAYLOAD).getField(c).asc_nulls_first() for c in order], F.xxhash64(_PAYLOAD), F.col(_KIND))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    along: dict[str, Column] = {f"{c}_in": F.sum(c).over(by_sequence) for c in r_cols}
    if position is not None:
        along["_lw_pos_in"] = F.sum(_ISDATA).over(by_sequence)
    # Sequence columns first: the time window above them then reads rows already sorted.
    staged = records(wide=True).withColumns(along).withColumns(
        {f"{c}_in": F.sum(c).over(by_time) for c in t_cols}
    )

    totals_needed = [t_cols[[s.name for s in trailing].index(n)] for n in trailing_user_totals]
    narrow = records(wide=False)
    if totals_needed:
        narrow = narrow.withColumns({f"{c}_in": F.sum(c).over(by_time) for c in totals_needed})
    summary = narrow.groupBy(*_KEY).agg(
        F.sum(_ISDATA).alias("_lw_n"),
        *[F.sum(c).alias(f"{c}_tot") for c in t_cols + r_cols],
        *[F.sum(c).alias(f"{c}_tot") for c in u_cols],
        *[F.sum(F.when(F.col(_KIND) == 0, F.col(f"{c}_in"))).alias(f"{c}_sw") for c in totals_needed],
    )
    earlier = Window.partitionBy(_UN, _UK).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    whole_user = Window.partitionBy(_UN, _UK)
    offsets: dict[str, Column] = {
        f"{c}_off": F.coalesce(F.sum(f"{c}_tot").over(earlier), F.lit(0)) for c in t_cols + r_cols
    }
    offsets["_lw_n_off"] = F.coalesce(F.sum("_lw_n").over(earlier), F.lit(0))
    summary = summary.withColumns(offsets)
    user_level: dict[str, Column] = {f"{c}_user": F.sum(f"{c}_tot").over(whole_user) for c in u_cols}
    for c in totals_needed:
        user_level[f"{c}_user"] = F.sum(F.col(f"{c}_sw") + F.col("_lw_n") * F.col(f"{c}_off")).over(whole_user)
    if user_rows is not None:
        user_level["_lw_rows_user"] = F.sum("_lw_n").over(whole_user)
    summary = summary.withColumns(user_level).filter(F.col("_lw_n") > 0)
    keep = _KEY + ["_lw_n_off"] + [f"{c}_off" for c in t_cols + r_cols] + list(user_level)
    summary = summary.select(*keep)

    out = staged.filter(F.col(_KIND) == 0).join(summary, on=_KEY, how="inner")
    results: dict[str, Column] = {}
    for c, spec in zip(t_cols, trailing):
        results[spec.name] = (F.col(f"{c}_in") + F.col(f"{c}_off")).cast("long").alias(spec.name)
    for c, spec in zip(r_cols, running):
        results[spec.name] = (F.col(f"{c}_in") + F.col(f"{c}_off")).cast("long").alias(spec.name)
    if position is not None:
        results[position] = (F.col("_lw_pos_in") + F.col("_lw_n_off")).cast("long").alias(position)
    for c, name in zip(u_cols, user_totals):
        results[name] = F.col(f"{c}_user").alias(name)
    for c, name in zip(totals_needed, trailing_user_totals):
        results[f"{name}_user_total"] = F.col(f"{c}_user").cast("long").alias(f"{name}_user_total")
    if user_rows is not None:
        results[user_rows] = F.col("_lw_rows_user").cast("long").alias(user_rows)
    return out.select(*[F.col(_PAYLOAD).getField(c).alias(c) for c in df.columns], *results.values())


def with_previous(
    df: DataFrame,
    previous: Mapping[str, tuple[str, int]],
    *,
    position: str,
    user: str = "user_id",
    block_rows: int = 100_000,
) -> DataFrame:
    """Add columns holding values from ``n`` rows earlier in the user's sequence.

    ``previous`` maps an output name to (source column, n). ``position`` must be the
    1-based sequence position from ``user_timeline``. Rows are grouped into blocks of
    ``block_rows`` consecutive positions per user; the last rows of each block are copied
    into the next block, so every lookup is answered inside one bounded block.
    """
    reach = max(n for _, n in previous.values())
    if reach >= block_rows:
        raise ValueError("lookback must be shorter than a block")
    un, uk = _user_key(df, user)
    pos0 = F.col(position) - F.lit(1)
    block = F.floor(pos0 / F.lit(block_rows))
    own = F.struct(block.alias("_lw_blk"), F.lit(0).alias("_lw_halo"))
    copy = F.struct((block + F.lit(1)).alias("_lw_blk"), F.lit(1).alias("_lw_halo"))
    in_tail = F.pmod(pos0, F.lit(block_rows)) >= F.lit(block_rows - reach)
    # Each row belongs to its block; the last ``reach`` rows of a block are also copied
    # into the next one, from the same scan.
    placed = df.select(
        "*",
        un.alias(_UN),
        uk.alias(_UK),
        F.explode(F.when(in_tail, F.array(own, copy)).otherwise(F.array(own))).alias("_lw_at"),
    ).select("*", "_lw_at._lw_blk", "_lw_at._lw_halo")
    w = Window.partitionBy(_UN, _UK, "_lw_blk").orderBy(position)
    looked = placed.withColumns({name: F.lag(src, n).over(w) for name, (src, n) in previous.items()})
    return looked.filter(F.col("_lw_halo") == 0).select(*df.columns, *previous.keys())
