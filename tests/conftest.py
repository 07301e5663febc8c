import os
import tempfile

import pytest

from ledgerwatch.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerwatch-tests-")
    session = build_session(
        "local[4]",
        app_name="ledgerwatch-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ledgerwatch.store.root": os.path.join(scratch, "store"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def folder_sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def folder_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def folder_odd() -> str:
    return os.path.join(data_root(), "odd")
