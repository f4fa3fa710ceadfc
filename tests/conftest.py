import os
import uuid
from pathlib import Path

import pytest

from chartline.operators import joins
from chartline.session import build_session
from chartline.workspace import Workspace
from tests.support.awkward import write_edge_case_lake
from tests.support.builders import write_lake

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "chartline tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.default.parallelism": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            "spark.driver.memory": "4g",
            # Test runtime is dominated by query planning and compilation, not data processing.
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone with daylight saving time to catch results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_lake() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample lake sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_lake(tmp_path_factory) -> str:
    return write_edge_case_lake(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory) -> str:
    return write_lake(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_lake", "awkward_lake"])
def any_lake(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=[joins.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def any_broadcast_limit(request, monkeypatch) -> None:
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", request.param)


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "out put"))
