import os
import uuid
from pathlib import Path

import pytest

from millrace.operators.hot_keys import HOT_KEY_SETTING
from millrace.runtime import SHARED_FOLDER_SETTING, build_session
from millrace.sinks.folder import FolderStore
from tests import awkward_tables
from tests.support import GrowingLog, settings

# Tests run many small one-off queries, so the JVM's optimising JIT compiler and concurrent GC are not worth the overhead.
JVM_OPTIONS = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:InitialRAMPercentage=6",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.sql.ui.explainMode": "simple",
            # A fractional-hour UTC offset exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build()
    )


@pytest.fixture
def folder_store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path / "store"))


@pytest.fixture(params=["folder_store", "jdbc_store"])
def store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def log(spark, tmp_path):
    return GrowingLog(spark, tmp_path / "log")


@pytest.fixture
def checkpoint(tmp_path):
    return str(tmp_path / "checkpoint")


@pytest.fixture
def hot_keys(spark):
    """Treat keys with more than a few rows as hot."""
    with settings(spark, {HOT_KEY_SETTING: 6}):
        yield
