"""Classify readings as day or night using naive Bayes over the non-irradiance sensors.

A reading's features are its time of day and the binned value of each non-irradiance sensor.
Training counts how often the sun was up for each feature value. Sensors with the same name are
pooled across the fleet, so the model stays small and also works for plants with no history.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    hour,
    lit,
    log,
    lower,
    minute,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sunsieve.functions.numbers import value_at, integer_divide
from sunsieve.operators.catalog import SENSOR_KEY
from sunsieve.operators.severity import (
    Daylight,
    select_ghi_sensors,
    irradiance,
    severity_of,
)
from sunsieve.operators.skew import Lookup

_CLOCK_SLOT_MINUTES = 10
_LEVELS_PER_DOUBLING = 4
_FEATURE_COLUMNS = ["kind", "level"]


def _layouts(catalog: DataFrame, plants: DataFrame) -> DataFrame:
    """Collect each plant's ``ghi_positions`` and its ``other_sensors`` (position and ``kind``)."""
    is_ghi = col("own_pattern").isNotNull()
    kind = xxhash64(regexp_replace(lower("column_name"), r"^col_\d+_", "")).alias(
        "kind"
    )
    return (
        catalog.join(
            select_ghi_sensors(catalog, plants).drop("column_name"), SENSOR_KEY, "left"
        )
        .groupBy("plant_id")
        .agg(
            collect_list(when(is_ghi, col("sensor_pos"))).alias("ghi_positions"),
            collect_list(when(~is_ghi, struct("sensor_pos", kind))).alias(
                "other_sensors"
            ),
        )
    )


def _extract_features(labelled: DataFrame) -> DataFrame:
    """Explode to one row per reading and feature. Time of day is a null sensor with ``kind`` 0."""
    sensors = concat(coalesce("other_sensors", array()), array(lit(None)))
    value = value_at(col("sensor_values"), col("sensor.sensor_pos")).cast("double")
    value_bin = floor(asinh(value) * (_LEVELS_PER_DOUBLING / math.log(2)))
    time_bin = integer_divide(hour("ts") * 60 + minute("ts"), _CLOCK_SLOT_MINUTES)
    level = when(col("sensor").isNull(), time_bin).otherwise(value_bin)
    return labelled.withColumn("sensor", explode(sensors)).withColumns(
        {"kind": zeroifnull("sensor.kind"), "level": level}
    )


class DaylightModel:
    """Day/night classifier trained on ``history``, with labels from the irradiance sensors."""

    def __init__(
        self,
        history: DataFrame,
        catalog: DataFrame,
        plants: DataFrame,
        daylight: Daylight = Daylight(),
    ):
        self._daylight = daylight
        self._layouts = Lookup(_layouts(catalog, plants))
        sun_is_up = col("sun_is_up")
        odds = (count_if(sun_is_up) + 0.5) / (count_if(~sun_is_up) + 0.5)
        # Store log odds as integer thousandths so that their sum is order-independent.
        log_odds = F.round(log(odds) * 1000).cast("int").alias("evidence")
        self._evidence = Lookup(
            _extract_features(self._labelled(history))
            .groupBy(*_FEATURE_COLUMNS)
            .agg(log_odds)
        )

    def _labelled(self, readings: DataFrame) -> DataFrame:
        return (
            self._layouts.join(readings, ["plant_id"], "left")
            .withColumn("irradiance", irradiance())
            .withColumn("sun_is_up", self._daylight.by_irradiance(col("irradiance")))
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Return each reading's ``predicted`` severity, ``label`` and ``by_clock`` baseline."""
        group_keys = ["reading_id", "plant_id", "ts", "sun_is_up"]
        by_clock = self._daylight.by_clock(col("ts"))
        log_odds = col("evidence")
        predicted = when(log_odds != 0, log_odds > 0).otherwise(by_clock)
        return (
            self._evidence.join(
                _extract_features(self._labelled(readings)), _FEATURE_COLUMNS, "left"
            )
            .groupBy(*group_keys)
            .agg(F.sum("evidence").alias("evidence"))
            .select(
                "reading_id",
                "plant_id",
                severity_of(col("sun_is_up")).alias("label"),
                severity_of(predicted).alias("predicted"),
                severity_of(by_clock).alias("by_clock"),
            )
        )


def accuracy() -> Column:
    """Aggregate predictions into the label count and the accuracy of the model and clock rule."""
    return struct(
        count("label").alias("labelled"),
        avg((col("predicted") == col("label")).cast("int")).alias("model_accuracy"),
        avg((col("by_clock") == col("label")).cast("int")).alias("clock_accuracy"),
    )
