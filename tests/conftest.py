"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from lotpulse.session import SHARED_DIR_SETTING, build_session, temporary_settings
from lotpulse.sources.defaults import default_catalog, default_rules
from tests.awkward_tables import SMALL_SLICE_CONF, write_edge_case_tables
from tests.runs import IncrementalJobRunner

# Tests run many plans over few rows, so the JVM's optimizing JIT compiler is not worth its cost.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

# On a local filesystem, the default checkpoint file manager spawns several processes per file.
_CHECKPOINT_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries and a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "lotpulse-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.streaming.checkpointFileManagerClass": _CHECKPOINT_FILE_MANAGER_CLASS,
            "spark.ui.showConsoleProgress": "false",
            SHARED_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def fleet_dir() -> str:
    """Return the directory of the provided small fleet dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case dataset and return its directory."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["fleet", "awkward"])
def data_dir(request) -> str:
    """Run a test on both datasets. The edge-case one also exercises the large-group code paths."""
    if request.param == "awkward":
        request.getfixturevalue("tiny_slices")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def catalog(spark):
    return default_catalog(spark)


@pytest.fixture(scope="session")
def rules(spark):
    return default_rules(spark)


@pytest.fixture
def tiny_slices(spark):
    """Lower the minimum slice size to exercise the large-group code paths."""
    with temporary_settings(spark, SMALL_SLICE_CONF):
        yield


@pytest.fixture(params=["whole", "split"])
def either_slicing(request):
    """Run a test on both the default and the large-group code paths."""
    if request.param == "split":
        request.getfixturevalue("tiny_slices")


@pytest.fixture
def runs_of(spark, tmp_path):
    return lambda start_job, *layouts: IncrementalJobRunner(
        spark, tmp_path, start_job, *layouts
    )


@pytest.fixture
def out(tmp_path):
    return f"{tmp_path}/out"
