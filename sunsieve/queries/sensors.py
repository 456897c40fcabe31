"""Sensor health queries for maintenance teams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import energy, faults, sensor_health
from sunsieve.plans import validating
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.warehouse import open_tables


def worst_sensors_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three worst-performing sensors per plant and week."""
    tables = open_tables(spark, folder)
    return faults.rank_worst_sensors(tables["violation_log"], tables["raw_readings"])


def violation_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each sensor's logged violations into episodes, so an outage counts as one incident."""
    tables = open_tables(spark, folder)
    return faults.violation_episodes(tables["violation_log"], tables["raw_readings"])


def co_failing_sensor_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of sensors that fail together, suggesting a shared logger or cable."""
    return faults.find_co_failing_groups(open_tables(spark, folder)["violation_log"])


def sensor_daily_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sensor's daily availability and its minimum and maximum values."""
    tables = open_tables(spark, folder)
    return sensor_health.daily_availability(
        tables["raw_readings"], tables["sensor_catalog"]
    )


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs where a measurement sensor is stuck on one value, which range rules miss."""
    tables = open_tables(spark, folder)
    return sensor_health.find_stuck_runs(
        tables["raw_readings"], tables["validation_rules"], tables["sensor_catalog"]
    )


def trusted_hourly_averages(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute hourly averages of readings that passed validation and are not excluded."""
    outputs = create_scratch_warehouse(spark, folder).apply(
        validating.publish_hourly_averages, as_of
    )
    return outputs["hourly_averages"]


def daily_performance_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plant's daily energy from trusted readings to that expected from irradiance."""
    tables = open_tables(spark, folder)
    config_tables = (
        tables[name] for name in ("sensor_catalog", "plant_params", "exclusions")
    )
    power = energy.get_usable_power(
        validating.get_trusted_readings(tables), *config_tables
    )
    return energy.compute_daily_performance(power)


def performance_ratio_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weekly declines in plant performance ratio, which suggest soiling or sensor drift."""
    return energy.fit_performance_drift(daily_performance_ratio(spark, folder))
