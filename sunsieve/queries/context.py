"""Shared query helpers: the default reporting time and scratch warehouses for dry runs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import SparkSession

from sunsieve.session import scratch_folder
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import Warehouse, open_tables

# Queries never read the system clock, so results are reproducible. Pass ``as_of`` to override.
DEFAULT_AS_OF = datetime(2024, 3, 20, 12)


def create_scratch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse in the shared folder, initialized from the tables in ``folder``.

    Exported archives are excluded from duplicate detection here, so that a single-day query does
    not have to index years of them.
    """
    tables = open_tables(spark, folder)
    return create_warehouse_from_tables(
        replace(tables, paths=tables.paths | {"unindexed_archives": []})
    )


def create_warehouse_from_tables(tables: Tables) -> Warehouse:
    """Create a warehouse in the shared folder, initialized from exactly the given tables."""
    warehouse = Warehouse(tables.spark, scratch_folder(tables.spark, "warehouse"))
    warehouse.adopt(tables)
    return warehouse
