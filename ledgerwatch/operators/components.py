"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.sources.scratch import store

#: A node with more than this share of all edges is a hub. There are fewer than 1,000 of them,
#: however large the graph is.
HUB_SHARE = 1 / 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``a``, ``b``).

    Each round points every node's neighbours at the smallest one, first the larger
    neighbours and then the smaller ones, until each component is a star. No round holds a
    component or the neighbours of a hub in one place, and the number of edges never grows.
    Edges with a NULL end and edges from a node to itself are ignored.
    """
    star = store(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = _fingerprint(star)
    while True:
        both = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        down = store(larger.filter("a <> b").distinct(), "edges")
        smaller = _with_least(down).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        star = store(smaller.filter("a <> b").distinct(), "edges")
        before, mark = mark, _fingerprint(star)
        if mark == before:
            break
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest ``b`` of the same ``a``.

    Hubs get theirs from a small table, so their edges can be spread over all tasks.
    """
    nodes = edges.groupBy("a").agg(F.min("b").alias("hub_least"), F.count("*").alias("n"))
    hubs = nodes.filter(F.col("n") > edges.count() * HUB_SHARE).select("a", "hub_least")
    spread = F.when(F.col("hub_least").isNotNull(), F.col("b"))
    least = F.min("b").over(Window.partitionBy("a", spread))
    return edges.join(F.broadcast(hubs), "a", "left").select("a", "b", F.coalesce("hub_least", least).alias("m"))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
    return tuple(row)
