import os
from pathlib import Path

import pytest

from flatscope.session import local_session
from flatscope.storage.warehouse import Warehouse
from tests import awkward_inputs
from tests.support import write_inputs


def sample_folder(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample inputs sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_input() -> str:
    return str(sample_folder("sf0.001"))


@pytest.fixture(scope="session")
def medium_input() -> str:
    return str(sample_folder("sf0.01"))


@pytest.fixture(scope="session")
def odd_input() -> str:
    """Return the path to a sample dataset with many nulls, duplicate rows and duplicate keys."""
    if not sample_folder("odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no sample named odd.")
    return str(sample_folder("odd"))


@pytest.fixture(scope="session")
def awkward_input(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), awkward_inputs.TABLES)


@pytest.fixture(scope="session")
def empty_input(spark, tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_input", "awkward_input"])
def any_input(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
