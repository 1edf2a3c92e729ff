import logging
import os
from pathlib import Path

import pytest

from ordermill.session import build_session
from ordermill.sources.storage import Folder, OwnedFolder
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a half-hour offset with daylight saving to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("ordermill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    return session


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: the provided scale factors, an edge-case dataset and an empty dataset."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(test_data_dir / "sf0.001"),
        "sf0.01": str(test_data_dir / "sf0.01"),
        "sf0.1": str(test_data_dir / "sf0.1"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1)
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path) -> OwnedFolder:
    return Folder(spark, tmp_path).create("work")


@pytest.fixture
def log(caplog):
    caplog.set_level(logging.INFO, "ordermill")
    return caplog
