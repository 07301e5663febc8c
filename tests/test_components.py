import random

from pyspark.sql import functions as F

from ledgerwatch.operators.components import _with_least, connected_components


def test_chains_stars_and_random_edges(spark):
    draw = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 180)] + [(500, 500 + i) for i in range(1, 90)] + [(3, 3), (None, 4), (5, None), (8, 7), (7, 8)]
    edges += [(draw.randrange(1000, 1300), draw.randrange(1000, 1300)) for _ in range(130)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(rows) == len(root)
    assert {r["node"]: r["component"] for r in rows} == {x: find(x) for x in root}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_hubs_among_many_small_components(spark):
    hub = [(10_000, 10_000 + i) for i in range(1, 3_000)] + [(90_000, 50_000 + i) for i in range(3_000)]
    pairs = [(200_000 + 2 * i, 200_001 + 2 * i) for i in range(3_000)]
    rows = connected_components(spark.createDataFrame(hub + pairs + [(12_999, 50_007)], "a long, b long")).collect()
    found = {r["node"]: r["component"] for r in rows}
    assert len(found) == len(rows) == 3_000 + 3_001 + 6_000
    assert {c for n, c in found.items() if n < 200_000} == {10_000}
    assert all(c == n - n % 2 for n, c in found.items() if n >= 200_000)


def test_edges_of_a_hub_are_spread_over_tasks(spark):
    edges = spark.range(1, 40_001).selectExpr("0L as a", "id as b")
    sizes = [r["count"] for r in _with_least(edges.repartition(8)).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 20_000
