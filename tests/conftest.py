import os
from pathlib import Path

import pytest

from hazecast.session import (
    BROADCAST_BYTES,
    CSV_BLOCK_BYTES,
    TASK_ROWS,
    build_session,
    configured,
)
from tests.parallel import run_tests_in_parallel


def pytest_runtestloop(session):
    return run_tests_in_parallel(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "hazecast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # A fractional UTC offset (+05:30) exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def cramped(spark):
    """Lower the size limits so a few hundred rows exercise the large-input and skew code paths."""
    limits = {
        BROADCAST_BYTES: "0",
        TASK_ROWS: "10",
        CSV_BLOCK_BYTES: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, limits):
        yield


@pytest.fixture(params=["roomy", "cramped"])
def any_limits(request):
    if request.param == "cramped":
        request.getfixturevalue("cramped")
