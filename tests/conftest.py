import os
from pathlib import Path

import pytest

from hoplake.operators.hot_keys import HOT_KEY_ROWS
from hoplake.session import local_settings, settings, start_session
from hoplake.sources.scratch import CHECKPOINT_DIR
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        local_settings(8)
        | {
            # Retry failed tasks, as a cluster would.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "4g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parent.parent),
            # A large, fractional-hour UTC offset exposes results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small tables exercise the skew-handling code paths."""
    with settings(spark, {HOT_KEY_ROWS: "4"}):
        yield


@pytest.fixture(params=["plain", "hot"])
def either_route(request):
    """Run the test once with the default hot-key threshold and once with a very low one."""
    if request.param == "hot":
        request.getfixturevalue("hot_keys")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
