"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from stocktally.session import build_session, session_settings
from stocktally.sources.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # The same plans run on several datasets, so enlarge the codegen cache to reuse their compiled code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # With the default page size, each task would allocate tens of megabytes for a few rows.
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session", params=["sample", "awkward"])
def filled_dir(request) -> str:
    """Parametrize a test over the two non-empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def scans(spark, monkeypatch):
    """Record the file scans in the physical plan of each Parquet write, ``collect``, ``count`` and ``toArrow`` call."""
    recorded_scans = []

    def patch_action(cls, method_name, get_df):
        original_action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            recorded_scans.extend(
                line
                for line in plan.splitlines()
                if "FileScan" in line or "Relation [" in line
            )
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("collect", "count", "toArrow"):
        patch_action(type(spark.range(0)), name, lambda df: df)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "999"}):
        yield recorded_scans
