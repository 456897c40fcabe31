"""Queries over the reading history consolidated from the dated archives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import agreement
from sunsieve.plans import consolidating
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.warehouse import open_tables


def consolidate_archives(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each plant's deduplicated trusted history, omitting periods excluded later."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.apply(consolidating.consolidate_archives, as_of)
    return warehouse.tables["reading_history"].select(
        "plant_id", "ts", "archive_date", "source_id", "sensor_values", "later_copies"
    )


def irradiance_sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly ratios per irradiance sensor pair to distinguish drift from soiling."""
    tables = open_tables(spark, folder)
    sensors = agreement.select_irradiance_sensors(
        tables["sensor_catalog"], tables["plants"]
    )
    return agreement.compute_sensor_agreement(
        consolidate_archives(spark, folder), sensors
    )
