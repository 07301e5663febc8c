"""Assign rows to shards with jump consistent hashing, in column expressions only.

A row starts in shard 0 and, as shards are added, jumps to a new shard now and then. The
hash of its key fixes this chain of jumps, so the shard for a given count is the last
landing place below that count. Adding a shard moves only the rows whose next jump lands on
it. There is no ring or lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.common import read_table

#: A chain of jumps ends here at the latest. Reaching n shards takes about ln(n) jumps, so
#: this matters to no real shard count, and shards stay consistent even then.
_MOST_JUMPS = 64
#: Slots are numbered within this many parts of each shard, so no task sorts a whole shard.
_PARTS = 512


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a stable ``key``. A NULL key has a shard too."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, at), 11) + 1) / F.lit(float(1 << 53))
        # from shard b the chain lands on floor((b + 1) / u); beyond the last shard it stays put
        landing = F.floor(F.least((at + 1) / uniform, F.lit(float(1 << 31)))).cast("int")
        return F.when(landing < shards, landing).otherwise(at)

    steps = F.sequence(F.lit(1), F.lit(min(shards, _MOST_JUMPS)))
    return F.aggregate(steps, F.lit(0), jump)


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: a gapless number from 0 within each shard.

    Rows with equal keys, NULL included, share a shard and get slots of their own. Columns
    of ``df`` called ``shard`` or ``slot`` are replaced. An empty table stays empty.
    """
    part = F.pmod(F.xxhash64(F.lit("part"), F.col(key)), F.lit(_PARTS)).cast("int")
    placed = df.withColumns({"shard": jump_shard(F.col(key), shards), "_part": part})
    sizes = placed.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
    # at most shards * _PARTS rows, whatever the size of df
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_part").orderBy(key)
    return (
        placed.withColumn("_rank", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "_part"])
        .withColumn("slot", (F.col("_start") + F.col("_rank") - 1).cast("long"))
        .select(*[c for c in df.columns if c not in ("shard", "slot")], "shard", "slot")
    )


def document_shards_job(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard of every document by its id, and the shard it would have with one shard more."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
