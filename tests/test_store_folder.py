"""Where stored tables go, by what the session has set."""

from types import SimpleNamespace

import pytest

from ledgerwatch.sources.tables import checkpoint_base, store_base


def session(master: str, **settings: str) -> SimpleNamespace:
    """Stands in for a session on a cluster, which a test cannot start."""
    conf = {"spark.sql.warehouse.dir": "file:/home/me/spark-warehouse"} | {k.replace("_", "."): v for k, v in settings.items()}
    return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None))


def test_a_cluster_without_a_warehouse_stores_in_its_shared_folder():
    assert store_base(session("spark://host:7077", spark_checkpoint_dir="file:///shared/")) == "file:///shared/ledgerwatch-tables"
    assert store_base(session("yarn", spark_checkpoint_dir="hdfs://name/kept")) == "hdfs://name/kept/ledgerwatch-tables"


def test_a_checkpoint_folder_set_on_the_context_counts_as_shared():
    cluster = session("spark://host:7077")
    cluster.sparkContext.getCheckpointDir = lambda: "hdfs://name/kept/1f2e"
    assert store_base(cluster) == "hdfs://name/kept/1f2e/ledgerwatch-tables"


def test_set_folders_come_first():
    own = {"spark_checkpoint_dir": "/shared", "spark_sql_warehouse_dir": "s3://bank/tables"}
    assert store_base(session("yarn", **own)) == "s3://bank/tables/ledgerwatch"
    assert store_base(session("yarn", spark_ledgerwatch_store_root="/store/", **own)) == "/store"
    assert store_base(session("local[4]", spark_checkpoint_dir="/shared")) == "file:/home/me/spark-warehouse/ledgerwatch"
    assert checkpoint_base(session("local[4]")) == "file:/home/me/spark-warehouse/ledgerwatch/_checkpoints"


def test_a_cluster_without_any_shared_folder_is_refused():
    with pytest.raises(ValueError, match="all executors share"):
        store_base(session("spark://host:7077"))
