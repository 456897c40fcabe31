"""Severity classification: a failure is an error during daylight and only an alarm otherwise."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    hour,
    lit,
    transform,
    when,
)

from sunsieve.functions.numbers import value_at
from sunsieve.functions.text import matches
from sunsieve.operators.skew import join_lookup

ERROR = "error"
ALARM = "alarm"
DEFAULT_GHI_PATTERN = "ghi|horizontal"

_SUM_TYPE = "decimal(36,13)"


def severity_of(is_daylight: Column) -> Column:
    """Return ``error`` in daylight and ``alarm`` otherwise, or null if ``is_daylight`` is null."""
    return when(is_daylight, ERROR).when(~is_daylight, ALARM)


@dataclass(frozen=True)
class Daylight:
    """Daylight criteria: a mean irradiance threshold in W/m², with time of day as a fallback."""

    ghi_threshold: Decimal = Decimal(50)
    first_hour: int = 6
    last_hour: int = 17

    def by_irradiance(self, values: Column) -> Column:
        """Return whether the exact mean of ``values`` exceeds the threshold; null if empty."""
        total = aggregate(
            values,
            lit(0).cast(_SUM_TYPE),
            lambda acc, value: (acc + value).cast(_SUM_TYPE),
        )
        count = array_size(values)
        return when(count > 0, total > count * lit(self.ghi_threshold))

    def by_clock(self, ts: Column) -> Column:
        """Return whether ``ts`` falls within the daytime hours."""
        return hour(ts).between(self.first_hour, self.last_hour)

    def severity(self, values: Column, ts: Column) -> Column:
        """Return the severity of any failure in a reading with these irradiance values."""
        is_daylight = coalesce(self.by_irradiance(values), self.by_clock(ts), lit(True))
        return when(is_daylight, ERROR).otherwise(ALARM)


def select_ghi_sensors(catalog: DataFrame, plants: DataFrame) -> DataFrame:
    """Filter the catalog to global horizontal irradiance (GHI) sensors.

    A plant's own ``ghi_pattern`` overrides the default.
    """
    pattern = concat(lit("(?iu)"), coalesce("ghi_pattern", lit(DEFAULT_GHI_PATTERN)))
    return (
        catalog.join(plants.select("plant_id", "ghi_pattern"), "plant_id", "left")
        .filter(matches(col("column_name"), pattern))
        .select(*catalog.columns, col("ghi_pattern").isNotNull().alias("own_pattern"))
    )


def ghi_positions(catalog: DataFrame, plants: DataFrame) -> DataFrame:
    """Collect the ``ghi_positions`` array for each plant with GHI sensors."""
    sensors = select_ghi_sensors(catalog, plants)
    return sensors.groupBy("plant_id").agg(
        collect_list("sensor_pos").alias("ghi_positions")
    )


def irradiance() -> Column:
    """Return a reading's non-null values at ``ghi_positions``, even those that violate a rule."""
    values = transform("ghi_positions", lambda pos: value_at(col("sensor_values"), pos))
    return coalesce(array_compact(values), array())


def with_severity(
    readings: DataFrame,
    catalog: DataFrame,
    plants: DataFrame,
    daylight: Daylight = Daylight(),
) -> DataFrame:
    """Add each reading's ``severity``, its ``basis`` and the number of ``ghi_values`` used."""
    ghi_count = array_size("irradiance")
    severity_columns = {
        "ghi_values": ghi_count,
        "basis": when(ghi_count > 0, "ghi").otherwise("clock"),
        "severity": daylight.severity(col("irradiance"), col("ts")),
    }
    return (
        join_lookup(readings, ghi_positions(catalog, plants), how="left")
        .withColumn("irradiance", irradiance())
        .withColumns(severity_columns)
        .drop("ghi_positions", "irradiance")
    )
