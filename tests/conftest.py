"""Shared fixtures for the Spark session and the test exports."""

import os

import pytest
from hypothesis import HealthCheck, settings

from skyledger.plans.warehouse import Warehouse
from skyledger.session import get_session
from tests import odd_export

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone other than UTC or the warehouse's, to expose zone bugs."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the export sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_export.write(
        tmp_path_factory.mktemp("odd"), odd_export.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_export.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def data_dir(request):
    """Return the export directory selected through indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
