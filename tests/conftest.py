import os
from pathlib import Path

import pytest

from tamiz.runtime.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables
from tests.building import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.checkpoint.dir": str(scratch_dir / "shared"),
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, small) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, Path(small))
    return str(folder)


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder, Path(small))
    return str(folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins to simulate cluster-scale lookup tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def any_broadcast(spark, request):
    """Run a test twice: with automatic broadcast joins enabled and disabled."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}):
        yield
