"""Local outlier factor of one-dimensional values within groups (Breunig et al., 2000).

Points are the values of one group (such as a user's amounts) and the distance is the
absolute difference. Equal values are merged into one point with a multiplicity, since
equal points share every statistic. In one dimension, the k nearest other points of a
value lie within k ranks of it on either side, so every statistic of a value is decided
by the values at most 3k + 1 ranks away. The values of a group are therefore ranked and
cut into blocks of ``block_values`` ranks, each block carrying copies of the 3k + 3
values on either side of it, and each block is scored in a grouped pandas function; a
group of any size is spread over many bounded blocks.

Ranks come from value buckets (one bucket per whole unit of the value, so at most 100
distinct cent amounts per bucket): a rank is the rank inside the bucket plus the number
of distinct values in the group's earlier buckets.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.scratch import store

MIN_MEAN_REACH = 0.01

# The grouped pandas functions below run in Python workers, which need not have this
# package installed; their module is shipped with the task instead of imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lof_of_sorted_values(values: np.ndarray, mult: np.ndarray, k: int) -> np.ndarray:
    """LOF of each distinct sorted value with multiplicities, for a window of consecutive
    values (exact for positions whose 3k + 1 neighbours on each side are present)."""
    n = len(values)
    if n == 0:
        return np.zeros(0)
    with np.errstate(invalid="ignore", divide="ignore"):
        return _lof(values, mult, k, n)


def _lof(values: np.ndarray, mult: np.ndarray, k: int, n: int) -> np.ndarray:
    offsets = np.arange(-k, k + 1)
    idx = np.arange(n)[:, None] + offsets[None, :]
    valid = (idx >= 0) & (idx < n)
    safe = np.clip(idx, 0, n - 1)
    dist = np.where(valid, np.abs(values[safe] - values[:, None]), np.inf)
    weight = np.where(valid, mult[safe], 0).astype(float)
    weight[:, k] = mult - 1  # the other copies of the value itself, at distance 0
    dist[:, k] = 0.0
    order = np.argsort(dist, axis=1, kind="stable")
    sorted_dist = np.take_along_axis(dist, order, axis=1)
    sorted_weight = np.take_along_axis(weight, order, axis=1)
    reached = np.cumsum(sorted_weight, axis=1) >= k
    first = np.argmax(reached, axis=1)
    has_k = reached.any(axis=1)
    dk = np.where(has_k, sorted_dist[np.arange(n), first], np.nan)

    within = (dist <= dk[:, None]) & (weight > 0)
    w = np.where(within, weight, 0.0)
    reach = np.where(within, np.maximum(dk[safe], dist), 0.0)
    reach[:, k] = np.where(within[:, k], dk, 0.0)  # reach to another copy of itself is its own k-distance
    mean_reach = np.sum(w * reach, axis=1) / np.sum(w, axis=1)
    lrd = 1.0 / np.maximum(mean_reach, MIN_MEAN_REACH)
    neighbour_lrd = np.where(within, lrd[safe], 0.0)
    neighbour_lrd[:, k] = np.where(within[:, k], lrd, 0.0)
    return (np.sum(w * neighbour_lrd, axis=1) / np.sum(w, axis=1)) / lrd


def local_outlier_factor(
    df: DataFrame,
    group: str,
    value: str,
    k: int = 20,
    output: str = "lof",
    block_values: int = 50_000,
) -> DataFrame:
    """Add ``output``: the LOF of ``value`` among the rows of the same ``group``.

    Groups with at most ``k`` rows get NULL. Rows with a NULL group or value get NULL. The rows
    and what is ranked are stored, as several steps read them.
    """
    halo = 3 * k + 3
    df = store(df, "lof-rows")
    points = (
        df.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count("*").alias("_mult"))
        .withColumn("_bucket", F.floor(F.col(value)).cast("long"))
    )
    points = store(points, "lof-points")
    buckets = points.groupBy(group, "_bucket").agg(F.count("*").alias("_values"), F.sum("_mult").alias("_rows"))
    # a group of at most k rows has no neighbourhood to score
    buckets = buckets.withColumn("_group_rows", F.sum("_rows").over(Window.partitionBy(group))).filter(F.col("_group_rows") > k)
    buckets = buckets.withColumn(
        "_before",
        F.coalesce(
            F.sum("_values").over(
                Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    ranked = points.join(buckets.select(group, "_bucket", "_before"), on=[group, "_bucket"]).withColumn(
        "_rank",
        F.col("_before") + F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(value)) - F.lit(1),
    )
    block = F.floor(F.col("_rank") / F.lit(block_values))
    offset = F.pmod(F.col("_rank"), F.lit(block_values))
    placements = F.array(
        F.struct(block.alias("_block"), F.lit(True).alias("_own")),
        F.struct((block - 1).alias("_block"), F.lit(False).alias("_own")),
        F.struct((block + 1).alias("_block"), F.lit(False).alias("_own")),
    )
    keep = (
        F.col("_p._own")
        | ((F.col("_p._block") < block) & (offset < halo))
        | ((F.col("_p._block") > block) & (offset >= block_values - halo))
    )
    placed = (
        ranked.select(group, value, "_mult", "_rank", F.explode(placements).alias("_p"))
        .filter(keep)
        .select(group, value, "_mult", "_rank", "_p._block", "_p._own")
    )
    placed = store(placed, "lof-blocks")
    value_type = df.schema[value].dataType
    group_type = df.schema[group].dataType
    result_schema = T.StructType(
        [
            T.StructField(group, group_type),
            T.StructField(value, value_type),
            T.StructField(output, T.DoubleType()),
        ]
    )
    # Pack (group, block) pieces into bins of at most about two blocks, so that one pandas
    # call scores many small groups; pieces are dealt to shards by hash and packed in
    # order inside each shard.
    capacity = block_values + 2 * halo
    shards = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4)
    pieces = placed.groupBy(group, "_block").agg(F.count("*").alias("_n")).withColumn(
        "_shard", F.pmod(F.xxhash64(group), F.lit(shards))
    )
    filled = F.sum("_n").over(
        Window.partitionBy("_shard").orderBy(group, "_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bins = pieces.withColumn("_bin", F.floor((filled - F.col("_n")) / F.lit(capacity))).select(
        group, "_block", "_shard", "_bin"
    )
    binned = placed.join(bins, on=[group, "_block"], how="inner")

    def score(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values([group, "_block", "_rank"], kind="stable")
        keys = frame[[group, "_block"]].to_numpy()
        values = frame[value].to_numpy(dtype=float)
        mult = frame["_mult"].to_numpy(dtype=float)
        own = frame["_own"].to_numpy(dtype=bool)
        lof = np.full(len(frame), np.nan)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        ends = np.r_[starts[1:], len(frame)]
        for a, b in zip(starts, ends):
            lof[a:b] = lof_of_sorted_values(values[a:b], mult[a:b], k)
        lof = np.where(np.isfinite(lof), lof, np.nan)
        return pd.DataFrame({group: frame[group].to_numpy()[own], value: frame[value].to_numpy()[own], output: lof[own]})

    scored = binned.groupBy("_shard", "_bin").applyInPandas(score, schema=result_schema)
    scored = scored.withColumn(output, F.when(~F.isnan(F.col(output)), F.col(output)))
    return df.join(scored, on=[group, value], how="left")
