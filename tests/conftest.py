"""Fixtures shared by all tests."""

import os
import time
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a non-UTC time zone, since results must not depend on the session time zone."""
    os.environ["TZ"] = "UTC"
    time.tzset()
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("forecourt-tests", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


def _get_sample_dir(data_root: Path, name: str) -> str:
    if name == "odd" and not (data_root / name).exists():
        pytest.skip("no copy with extra nulls and repeats")
    return str(data_root / name)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """The sample tables, and where it is provided, a copy of them with extra nulls and repeats."""
    return _get_sample_dir(data_root, request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of synthetic edge-case data with ties, gaps and malformed text."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sf0.01", "odd", "awkward"])
def any_dir(request, data_root) -> str:
    """Parametrize over the `data_dir` datasets and the edge-case dataset."""
    return (
        request.getfixturevalue("awkward_dir")
        if request.param == "awkward"
        else _get_sample_dir(data_root, request.param)
    )
