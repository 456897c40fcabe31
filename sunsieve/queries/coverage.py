"""Queries on the completeness and sampling regularity of each plant's data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import cadence, inventory
from sunsieve.plans import loading
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.warehouse import open_tables


def daily_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days covered by the stored readings, for rebuilding a lost inventory."""
    return inventory.daily_inventory(open_tables(spark, folder)["raw_readings"])


def merge_inventory(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the inventory of loaded days after merging in the pending readings."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.apply(loading.update_inventory, as_of)
    return warehouse.tables["load_control"]


def inventory_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days whose processed readings are missing or miscounted in the inventory."""
    tables = open_tables(spark, folder)
    return inventory.reconcile_inventory(
        tables["load_control"], tables["checked_readings"]
    )


def annual_coverage(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the proportion of year-to-date days for which each plant has any data."""
    tables = open_tables(spark, folder)
    return inventory.annual_coverage(tables["plants"], tables["load_control"], as_of)


def complete_day_coverage(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the proportion of this year's days with full solar-day data, and bucket the gap."""
    tables = open_tables(spark, folder)
    return inventory.complete_day_coverage(
        tables["plants"], tables["load_control"], as_of
    )


def missing_days(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the days with no loaded data since each plant's first load."""
    return inventory.find_missing_days(
        open_tables(spark, folder)["load_control"], as_of
    )


def sampling_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's current sampling interval, inferred from its latest readings."""
    return cadence.current_cadence(open_tables(spark, folder))


def reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in each plant's time series, which daily coverage cannot detect."""
    return cadence.reading_gaps(open_tables(spark, folder)["raw_readings"])
