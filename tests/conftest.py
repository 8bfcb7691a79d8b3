import os

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.raw import Sources
from tallyhouse.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests",
        {
            # Two attempts per task, so that retries can be tested.
            "spark.master": "local[*, 2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to verify that no result depends on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_sources(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_sources(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def awkward(spark, awkward_dir):
    return Sources(spark, awkward_dir)
