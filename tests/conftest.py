"""Shared fixtures for the Spark session and the test tables."""

import os
from pathlib import Path

import pytest

from tests.support.session import create_local_session
from tests.support.tables import (
    write_edge_case_tables,
    write_sparse_tables,
    write_tables,
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="tables to check the plans on: awkward, sparse, empty, or a folder under TEST_DATA_DIR such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory):
    """Return the directory of the dataset selected by `--tables` (default: sf0.001 plus handwritten edge cases)."""
    dataset = request.config.getoption("--tables")
    if dataset == "awkward":
        return write_edge_case_tables(
            tmp_path_factory.mktemp(dataset), data_root / "sf0.001"
        )
    if dataset == "sparse":
        return write_sparse_tables(tmp_path_factory.mktemp(dataset))
    if dataset == "empty":
        return write_tables(tmp_path_factory.mktemp(dataset))
    return str(data_root / dataset)
