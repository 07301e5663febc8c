"""Reading the raw bank tables and storing job outputs.

``RawTables`` reads the six raw tables from a folder (``<folder>/<table>.parquet``)
and checks each against its declared schema.

``TableStore`` keeps job outputs as versioned Parquet tables under one root folder.
A write goes to a fresh version folder; only after Spark has committed every file does
a one-row record in the table's commit log make that version visible. A ``replace``
commit makes its version the whole table; an ``append`` commit adds its version to the
versions since the last replace. Readers only open committed versions, so a job stopped
half-way never leaves a partial or doubled table behind: the rerun writes and commits
another version. The commit records also carry an optional batch id, which lets
incremental and streaming jobs skip a batch they already applied before a restart. Every so
many commits, one sums up all before it, so a table's state is known from its latest few records.

A table can be divided by day. Then ``rewrite_days`` replaces the days it is given, inside the
current version, with Spark's dynamic partition overwrite. A run stopped in the middle may
leave some of these days old and some new; repeating it repairs them.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources.schemas import (
    CARD_MESSAGE_SCHEMA,
    CARD_TERMINAL_SCHEMA,
    COUNTRY_CODE_SCHEMA,
    FRAUD_REPORT_SCHEMA,
    MCC_CODE_SCHEMA,
    REPORT_REVIEW_SCHEMA,
    STATE_UPDATE_SCHEMA,
    TRANSACTION_SCHEMA,
    USER_SCHEMA,
    conform,
)

TABLE_SCHEMAS = {
    "bank_transactions": TRANSACTION_SCHEMA,
    "bank_users": USER_SCHEMA,
    "txn_state_updates": STATE_UPDATE_SCHEMA,
    "fraud_reports": FRAUD_REPORT_SCHEMA,
    "report_reviews": REPORT_REVIEW_SCHEMA,
    "card_messages": CARD_MESSAGE_SCHEMA,
    "card_terminals": CARD_TERMINAL_SCHEMA,
    "mcc_codes": MCC_CODE_SCHEMA,
    "country_codes": COUNTRY_CODE_SCHEMA,
}

STORE_ROOT_CONF = "spark.ledgerwatch.store.root"


def table_files(table: str) -> str:
    """File pattern of a raw table: ``<table>.parquet`` or numbered parts ``<table>_<n>.parquet``."""
    return f"{table}{{,_*}}.parquet"


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one delivery folder, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table_files(table)}"

    def read(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(table))
        return conform(df, TABLE_SCHEMAS[table], table)

    def changed_at(self, table: str) -> int:
        """When a file of the table was last changed, in nanoseconds since 1970."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(self.path(table))
        return files.agg(F.max(F.unix_micros("modificationTime"))).first()[0] * 1000

    def transactions(self) -> DataFrame:
        return self.read("bank_transactions")

    def users(self) -> DataFrame:
        return self.read("bank_users")

    def state_updates(self) -> DataFrame:
        return self.read("txn_state_updates")

    def fraud_reports(self) -> DataFrame:
        return self.read("fraud_reports")

    def report_reviews(self) -> DataFrame:
        return self.read("report_reviews")

    def card_messages(self) -> DataFrame:
        return self.read("card_messages")

    def card_terminals(self) -> DataFrame:
        return self.read("card_terminals")

    def mcc_codes(self) -> DataFrame:
        return self.read("mcc_codes")

    def country_codes(self) -> DataFrame:
        return self.read("country_codes")


_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.StringType(), False),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("mode", T.StringType(), False),
        T.StructField("committed_at", T.TimestampType(), False),
        T.StructField("stream", T.StringType(), True),
        T.StructField("visible", T.ArrayType(T.StringType()), True),
        T.StructField("batches", T.MapType(T.StringType(), T.LongType()), True),
    ]
)
#: After so many commits the next one sums up the table's state.
_SUMMED_COMMITS = 32
#: Partition column of tables that are divided by day: UTC days since 1970.
DAY = "stored_day"


@dataclass
class _State:
    """What the commits of a table add up to."""

    versions: list[str]
    batches: dict[str, int]  # the latest batch applied by each stream
    commits: int = 0  # since the last sum

    def add(self, version: str, mode: str, stream: str | None, batch_id: int | None) -> None:
        self.versions = [version] if mode == "replace" else [*self.versions, version]
        if batch_id is not None:
            self.batches[stream or ""] = max(batch_id, self.batches.get(stream or "", batch_id))
        self.commits += 1


def store_base(spark: SparkSession) -> str:
    """Root folder for stored tables: the configured store root, else the warehouse.

    Unless it is set, Spark's warehouse is a folder of the driver's machine, which only a
    local session may use. Other sessions then keep the tables in the shared checkpoint folder.
    """
    configured = spark.conf.get(STORE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    unset = warehouse.startswith("file:") and warehouse.endswith("/spark-warehouse")
    if not unset or spark.sparkContext.master.startswith("local"):
        return warehouse + "/ledgerwatch"
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not shared:
        raise ValueError(f"set {STORE_ROOT_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return shared.rstrip("/") + "/ledgerwatch-tables"


def checkpoint_base(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as the cluster names it in ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return store_base(spark) + "/_checkpoints"


def input_namespace(folder: str) -> str:
    """A stable folder name for the outputs computed from one input folder."""
    norm = os.path.abspath(folder.rstrip("/")) if "://" not in folder else folder.rstrip("/")
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{os.path.basename(norm)}-{digest}"


class TableStore:
    """Versioned Parquet tables with an append-only commit log per table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, folder: str) -> "TableStore":
        """The store holding the outputs computed from the raw tables in ``folder``."""
        return cls(spark, f"{store_base(spark)}/{input_namespace(folder)}")

    def _table_root(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _state(self, name: str) -> _State:
        """Reads the latest commits only; among them is one that sums up all earlier ones."""
        state = _State([], {})
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._table_root(name) + "/_commits")
        except AnalysisException:
            return state
        for row in reversed(log.orderBy(F.desc("version")).limit(2 * _SUMMED_COMMITS).collect()):
            if row["visible"] is not None:
                state = _State(list(row["visible"]), dict(row["batches"]))
            else:
                state.add(row["version"], row["mode"], row["stream"], row["batch_id"])
        return state

    def _commit(self, name: str, version: str, mode: str, batch_id: int | None) -> None:
        state, stream = self._state(name), self._stream()
        state.add(version, mode, stream, batch_id)
        summed = (state.versions, state.batches) if state.commits >= _SUMMED_COMMITS else (None, None)
        record = self.spark.createDataFrame([(version, batch_id, mode, _now(), stream, *summed)], schema=_COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").parquet(self._table_root(name) + "/_commits")

    def _stream(self) -> str:
        """Id of the streaming query that runs this code. It is kept in the query's checkpoint, so
        a query that lost its checkpoint counts as another one, whose batches are all new."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""

    def exists(self, name: str) -> bool:
        return bool(self._state(name).versions)

    def has_batch(self, name: str, batch_id: int) -> bool:
        """Whether the running stream has already applied ``batch_id``, or a later batch, to ``name``."""
        return batch_id <= self._state(name).batches.get(self._stream(), -1)

    def written_at(self, name: str) -> int | None:
        """When the writing of the current version began, in nanoseconds since 1970."""
        versions = self._state(name).versions
        return int(versions[-1].split("-")[0]) if versions else None

    def _stored(self, name: str) -> DataFrame:
        versions = self._state(name).versions
        if not versions:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*[f"{self._table_root(name)}/v={v}" for v in versions])

    def read(self, name: str, days: set[int] | None = None) -> DataFrame:
        """The rows of a table; of one that is divided by day, the given ``days`` only."""
        stored = self._stored(name)
        return (stored if days is None else stored.filter(F.col(DAY).isin(sorted(days)))).drop(DAY)

    def is_divided(self, name: str) -> bool:
        """Whether ``name`` exists and is divided by day."""
        return self.exists(name) and DAY in self._stored(name).columns

    def _write(self, name: str, df: DataFrame, mode: str, batch_id: int | None, by_day: str | None = None) -> str:
        version, path = self.new_version_path(name)
        if by_day:
            _divided(df, by_day).write.mode("errorifexists").partitionBy(DAY).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, mode, batch_id)
        return path

    def replace(self, name: str, df: DataFrame, batch_id: int | None = None, by_day: str | None = None) -> DataFrame:
        """Write ``df`` as the whole new content of ``name`` and return it read back.

        ``by_day`` names the timestamp by whose days the table is to be divided.
        """
        return self.spark.read.parquet(self._write(name, df, "replace", batch_id, by_day)).drop(DAY)

    def rewrite_days(self, name: str, df: DataFrame, by_day: str) -> None:
        """Put the rows of ``df`` in place of all stored rows of the days that occur in it."""
        writer = _divided(df, by_day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(DAY).parquet(self.current_path(name))

    def new_version_path(self, name: str) -> tuple[str, str]:
        """A fresh (version, path) for content written by another writer, such as a model."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        return version, f"{self._table_root(name)}/v={version}"

    def commit_version(self, name: str, version: str) -> None:
        """Make a version written at ``new_version_path`` the current content of ``name``."""
        self._commit(name, version, "replace", None)

    def current_path(self, name: str) -> str:
        versions = self._state(name).versions
        if not versions:
            raise FileNotFoundError(f"{name!r} has no committed version under {self.root}")
        return f"{self._table_root(name)}/v={versions[-1]}"

    def append(self, name: str, df: DataFrame, batch_id: int | None = None) -> None:
        """Add the rows of ``df`` to ``name`` as one more committed version."""
        self._write(name, df, "append", batch_id)


def _divided(df: DataFrame, ts: str) -> DataFrame:
    """``df`` with its day, dealt by time, so that a task writes few days and a busy day is split."""
    return df.repartitionByRange(ts).withColumn(DAY, F.floor(F.unix_seconds(ts) / 86_400).cast("int"))


def _now():
    import datetime

    return datetime.datetime.now(datetime.timezone.utc)
