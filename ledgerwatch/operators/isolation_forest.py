"""Isolation forest scoring (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting needs only ``trees`` samples of ``sample_size`` rows, so it never touches the
whole table: a Bernoulli sample bounded by about 2 * trees * sample_size rows is drawn,
its rows are dealt to trees, and each tree is grown from its own 256 rows in a grouped
pandas function. The fitted forest has at most trees * (2 * sample_size - 1) nodes; that
bounded table is collected and broadcast, and every row is scored in Arrow batches by
``mapInPandas`` with vectorised tree walks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER = 0.5772156649015329

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)

# The grouped pandas functions below run in Python workers, which need not have this
# package installed; their module is shipped with the task instead of imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def average_path_length(n: float) -> float:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n keys."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _path_adjustment(sizes: np.ndarray) -> np.ndarray:
    """Vectorised c(size) for the rows left in each leaf."""
    sizes = sizes.astype(float)
    out = np.zeros_like(sizes)
    two = sizes == 2
    big = sizes > 2
    out[two] = 1.0
    n = sizes[big]
    out[big] = 2.0 * (np.log(n - 1) + EULER) - 2.0 * (n - 1) / n
    return out


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """Grow one isolation tree; nodes are (node, feature, threshold, left, right, size)."""
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, None)]
    while stack:
        idx, depth, parent = stack.pop()
        node_id = len(nodes)
        nodes.append([node_id, -1, 0.0, -1, -1, len(idx)])
        if parent is not None:
            pid, side = parent
            nodes[pid][3 if side == 0 else 4] = node_id
        if depth >= limit or len(idx) <= 1:
            continue
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        feature = int(rng.choice(candidates))
        threshold = float(rng.uniform(lo[feature], hi[feature]))
        go_left = sub[:, feature] < threshold
        nodes[node_id][1] = feature
        nodes[node_id][2] = threshold
        stack.append((idx[~go_left], depth + 1, (node_id, 1)))
        stack.append((idx[go_left], depth + 1, (node_id, 0)))
    return [tuple(n) for n in nodes]


def fit_isolation_forest(
    df: DataFrame,
    features: Sequence[str],
    trees: int = 100,
    sample_size: int = 256,
    seed: int | None = None,
    key: Sequence[str] = (),
) -> pd.DataFrame:
    """Fit ``trees`` isolation trees, each on ``sample_size`` rows drawn without replacement.

    One pool of about ``2 * trees * sample_size`` rows (all rows of a smaller table) is drawn
    first, and every tree takes its own rows from the pool.

    With ``key`` columns, every random draw (the sample, the tree a row goes to and its rank
    there) is a hash of the row's key and the seed, so a task that is run again after a lost
    executor draws the same rows whatever order they arrive in. Without, ``rand`` is used.

    Returns the forest as a small pandas table of nodes (bounded by trees * (2 * sample_size - 1)).
    """
    seed = int(np.random.default_rng().integers(0, 2**31 - 1)) if seed is None else seed
    total = df.count()
    if total == 0:
        return pd.DataFrame(columns=[f.name for f in NODE_SCHEMA.fields])
    psi = min(sample_size, total)
    keys = list(key)

    def uniform(salt: int, *extra: Column) -> Column:
        """A number in [0, 1) that depends only on the row's key (or ``rand`` without one)."""
        if not keys:
            return F.rand(seed + salt)
        hashed = F.xxhash64(*[F.col(k) for k in keys], *extra, F.lit(seed + salt))
        return hashed.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))

    vectors = df.select(*[F.col(c).cast("double").alias(c) for c in features], *keys)
    fraction = min(1.0, 2.0 * psi * trees / total)
    pool = vectors.filter(uniform(0) < F.lit(fraction)).withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    # four times the rows a tree needs are ranked for it, so that it never runs short
    ranked = pool.withColumn("_key", uniform(2, F.col("tree"))).filter(F.col("_key") < 4.0 * psi / (fraction * total)).withColumn(
        "_pick", F.row_number().over(Window.partitionBy("tree").orderBy("_key"))
    )
    chosen = ranked.filter(F.col("_pick") <= psi).drop("_key", "_pick", *keys)
    limit = int(math.ceil(math.log2(max(psi, 2))))
    names = list(features)

    def grow(frame: pd.DataFrame) -> pd.DataFrame:
        tree = int(frame["tree"].iloc[0])
        rng = np.random.default_rng(seed * 1000 + tree)
        nodes = _grow(frame[names].to_numpy(dtype=float), rng, limit)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32", "right": "int32", "size": "int32"})

    forest = chosen.groupBy("tree").applyInPandas(grow, schema=NODE_SCHEMA)
    nodes = forest.toPandas()
    nodes.attrs["sample_size"] = psi
    return nodes


def score_isolation_forest(df: DataFrame, features: Sequence[str], forest: pd.DataFrame, score: str = "anomaly_score") -> DataFrame:
    """Add ``score`` = 2^(-E[h(x)] / c(psi)) to every row, in (0, 1]; higher is more isolated."""
    psi = forest.attrs.get("sample_size", 256)
    norm = average_path_length(psi)
    spark = df.sparkSession
    packed = {
        tree: group.sort_values("node")[["feature", "threshold", "left", "right", "size"]].to_numpy()
        for tree, group in forest.groupby("tree")
    }
    shared = spark.sparkContext.broadcast(packed)
    names = list(features)

    @F.pandas_udf("double")
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        trees = shared.value
        for frame in batches:
            x = frame.to_numpy(dtype=float)
            total = np.zeros(len(frame))
            for nodes in trees.values():
                feature = nodes[:, 0].astype(int)
                threshold = nodes[:, 1]
                left = nodes[:, 2].astype(int)
                right = nodes[:, 3].astype(int)
                size = nodes[:, 4]
                at = np.zeros(len(frame), dtype=int)
                depth = np.zeros(len(frame))
                while True:
                    inner = feature[at] >= 0
                    if not inner.any():
                        break
                    rows = np.flatnonzero(inner)
                    f = feature[at[rows]]
                    go_left = x[rows, f] < threshold[at[rows]]
                    at[rows] = np.where(go_left, left[at[rows]], right[at[rows]])
                    depth[rows] += 1
                total += depth + _path_adjustment(size[at])
            mean = total / max(len(trees), 1)
            yield pd.Series(np.power(2.0, -mean / norm) if norm > 0 else np.ones(len(frame)))

    # only the features enter Python, so all other columns keep their exact values
    return df.withColumn(score, walk(F.struct(*[F.col(c).cast("double").alias(c) for c in names])))
