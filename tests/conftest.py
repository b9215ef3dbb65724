import os
from pathlib import Path

import pytest

from milepost.session import build_session
from tests import awkward


def _get_test_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("milepost tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_data() -> str:
    """Return the path to the smallest provided dataset."""
    return str(_get_test_data_dir() / "sf0.001")


@pytest.fixture(scope="session")
def larger_data() -> str:
    """Return the path to a provided dataset with enough rows for estimates and models."""
    return str(_get_test_data_dir() / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Write a dataset of empty tables and return its path."""
    tables = {name: table.slice(0, 0) for name, table in awkward.tables().items()}
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), tables)
