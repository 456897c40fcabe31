"""Shared test fixtures."""

import pytest

from sunsieve.session import build_session
from sunsieve.sources.warehouse import Warehouse, open_tables
from tests.support import sample_folder, write_export


@pytest.fixture(scope="session")
def spark():
    """Create a local session with a DST gap in March 2024, which must not affect any result."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_fleet():
    """Return the folder of the smallest sample export."""
    return sample_folder()


@pytest.fixture
def warehouse_of(spark, tmp_path):
    """Return a factory that creates a warehouse seeded with the given rows."""

    def create_warehouse(**tables):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        warehouse.adopt(open_tables(spark, write_export(tmp_path / "export", **tables)))
        return warehouse

    return create_warehouse
