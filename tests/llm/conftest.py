"""The small tables of these tests are cached, and must not stay in the session that all tests share."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="module", autouse=True)
def without_leftover_tables():
    yield
    if session := SparkSession.getActiveSession():
        session.catalog.clearCache()
