"""Shared fixtures: one local Spark session, the test tables and a DuckDB view set.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from teachload.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="teachload-tests-")
    session = build_session(
        "local[8]",
        "teachload-tests",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "8g",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def source_dir(request, data_root) -> str:
    """The small scale and the copy with nulls, repeats and repeated keys."""
    return os.path.join(data_root, request.param)
