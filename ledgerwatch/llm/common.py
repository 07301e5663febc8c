"""Helpers the corpus operators share: table access, join sizes and text columns."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest table, in rows, that an operator sends to every executor. A row is an id or a
#: short word with a few numbers, so the table stays under about 50 MB.
BROADCAST_ROWS = 500_000
#: Size in bits of the filters that tasks use to recognise words.
FILTER_BITS = 1 << 22


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` allow it, else for a shuffled join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def ascii_lower(text: str | Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.char_length(text)  # ASCII only: lower() does the same, faster
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def slot(word: bytes) -> int:
    """The place of a word in a word filter."""
    return xxhash.xxh3_64_intdigest(word) % FILTER_BITS


def slot_filter(slots: DataFrame) -> np.ndarray:
    """One truth value per slot: whether ``slots`` (column ``slot``) has it.

    However many rows there are, it has the same size, and the driver receives at most one number
    per 64 slots.
    """
    filled = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, slot % 64)) as bits")).toPandas()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[filled["at"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64)
    return np.unpackbits(out.view(np.uint8), bitorder="little").astype(bool)


def word_filter(words: DataFrame) -> np.ndarray:
    """One truth value per ``slot``: whether any of ``words`` (its first column) has that slot.

    Tasks drop most other words with it.
    """

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([slot(w.encode()) for w in batch.column(0).to_pylist()], pa.int32())], ["slot"])

    return slot_filter(words.mapInArrow(slots, "slot int"))
