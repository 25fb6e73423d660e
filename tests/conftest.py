"""Spark session and dataset fixtures. ``TEST_DATA_DIR`` points to the sample data directory."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.expected.terms import Dataset
from tests.support.awkward import EdgeCaseTableGenerator
from tests.support.tables import write_dataset
from wakeline.location import Location
from wakeline.session import build_session

# The suite runs thousands of tiny jobs, which finish faster without the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone where daylight saving time starts during the test data's week."""
    temp_dir = tmp_path_factory.mktemp("spark")
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
    }
    session = build_session("tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample():
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTableGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))
