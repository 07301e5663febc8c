"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


@functools.cache
def _local_scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerwatch-scratch-")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder.

    The cluster names that folder in ``spark.checkpoint.dir``. Only a local session may
    leave it unset; it then uses a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = _local_scratch()
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    This cuts the lineage and survives lost executors: later stages read the files again
    instead of recomputing them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
