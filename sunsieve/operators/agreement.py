"""Weekly pairwise comparison of a plant's irradiance sensors.

Soiled panels lower a plant's performance ratio but do not affect the ratios between its sensors.
A drifting or soiled sensor changes its ratio to all the others.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    first,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sunsieve.functions.numbers import value_at
from sunsieve.functions.times import week_start
from sunsieve.operators.catalog import SENSOR_KEY
from sunsieve.operators.ordering import exact_medians
from sunsieve.operators.severity import select_ghi_sensors
from sunsieve.operators.skew import join_lookup

TILTED_SENSOR = "plano_inclinado"
# Irradiance range in W/m^2 within which values are compared (lower exclusive, upper inclusive).
SUNLIT_RANGE = (50, 1500)
MIN_WEEKLY_SAMPLES = 30

_SENSOR_PAIR_KEY = ["plant_id", "pos_a", "pos_b"]


def select_irradiance_sensors(catalog: DataFrame, plants: DataFrame) -> DataFrame:
    """Return the distinct horizontal (GHI) and plane-of-array irradiance sensors."""
    tilted = catalog.filter(col("column_name").contains(TILTED_SENSOR))
    return (
        select_ghi_sensors(catalog, plants)
        .select(*SENSOR_KEY)
        .union(tilted.select(*SENSOR_KEY))
        .distinct()
    )


def _compute_pair_ratios(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the ``ratio`` per reading for each sensor pair within ``SUNLIT_RANGE``."""

    def get_sunlit_cell(position: Column) -> Column:
        value = value_at(col("sensor_values"), position)
        cell = struct(position.alias("pos"), value.cast("double").alias("value"))
        return when((value > SUNLIT_RANGE[0]) & (value <= SUNLIT_RANGE[1]), cell)

    positions = sort_array(collect_list("sensor_pos")).alias("positions")
    plant_positions = (
        sensors.groupBy("plant_id").agg(positions).filter(size("positions") > 1)
    )
    return (
        join_lookup(readings, plant_positions, spread_by="ts")
        .withColumn("cells", array_compact(transform("positions", get_sunlit_cell)))
        .select("plant_id", "ts", "cells", posexplode("cells").alias("place", "a"))
        .withColumn("b", explode(F.slice("cells", col("place") + 2, size("cells"))))
        .select(
            "plant_id",
            col("a.pos").alias("pos_a"),
            col("b.pos").alias("pos_b"),
            week_start(col("ts")).alias("week_start"),
            (col("a.value") / col("b.value")).alias("ratio"),
        )
    )


def compute_sensor_agreement(
    readings: DataFrame, sensors: DataFrame, min_samples: int = MIN_WEEKLY_SAMPLES
) -> DataFrame:
    """Compute the ``median_ratio`` per sensor pair and week with at least ``min_samples``.

    ``relative_level`` is the median divided by the pair's earliest median, so it stays at 1 while
    the two sensors agree.
    """
    medians = exact_medians(
        _compute_pair_ratios(readings, sensors),
        [*_SENSOR_PAIR_KEY, "week_start"],
        "ratio",
    )
    # Window partitions stay small: one row per week.
    baseline = first("median").over(
        Window.partitionBy(*_SENSOR_PAIR_KEY).orderBy("week_start")
    )
    return medians.filter(col("samples") >= min_samples).select(
        *_SENSOR_PAIR_KEY,
        "week_start",
        "samples",
        col("median").alias("median_ratio"),
        (col("median") / baseline).alias("relative_level"),
    )
