"""Sensor health metrics: availability, hourly statistics and stuck-value detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, struct, try_divide

from sunsieve.functions.numbers import ratio, value_at
from sunsieve.functions.times import hour_start
from sunsieve.operators.catalog import SENSOR_KEY, explode_sensor_values
from sunsieve.operators.dedup import deduplicate_readings
from sunsieve.operators.ordering import join_with_running_aggregates, max_before
from sunsieve.operators.periods import merge_periods
from sunsieve.operators.rules import bind_rules
from sunsieve.session import materialize

MIN_STUCK_READINGS = 10


def _min_max_aggregates() -> list[Column]:
    return [F.min("value").alias("min_value"), F.max("value").alias("max_value")]


def daily_availability(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each sensor's daily min, max and share of distinct timestamps with a value."""
    return (
        explode_sensor_values(
            deduplicate_readings(readings), catalog.select(*SENSOR_KEY)
        )
        .groupBy("plant_id", col("ts").cast("date").alias("reading_date"), "sensor_pos")
        .agg(
            count("*").alias("readings"),
            count("value").alias("present_values"),
            ratio(count("value") * 100, count("*"), "decimal(5,2)").alias(
                "availability_pct"
            ),
            *_min_max_aggregates(),
        )
    )


def hourly_averages(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean, min and max for each sensor and hour with data, using exact sums."""
    hourly = readings.withColumn("hour_start", hour_start(col("ts")))
    return (
        explode_sensor_values(hourly, catalog.select(*SENSOR_KEY))
        .groupBy("plant_id", "hour_start", "sensor_pos")
        .agg(
            count("value").alias("value_count"),
            try_divide(F.sum("value").cast("double"), count("value")).alias(
                "mean_value"
            ),
            *_min_max_aggregates(),
        )
        .filter(col("value_count") > 0)
    )


def find_stuck_runs(
    readings: DataFrame,
    rules: DataFrame,
    catalog: DataFrame,
    min_readings: int = MIN_STUCK_READINGS,
) -> DataFrame:
    """Find runs in which a sensor with a range rule repeats the same non-zero value.

    After deduplication, each pair of consecutive equal values forms an interval. Intervals that
    share an endpoint are merged into a run.
    """
    range_checks = bind_rules(rules.filter(col("rule_type") == "range"), catalog)
    with_previous = join_with_running_aggregates(
        deduplicate_readings(
            readings.select("plant_id", "reading_id", "ts", "sensor_values")
        ),
        range_checks.groupBy("plant_id").agg(
            collect_set("sensor_pos").alias("positions")
        ),
        ["plant_id"],
        ["ts"],
        {"previous": max_before(struct("ts", "sensor_values"))},
        sized_like=readings,
    )
    value = col("value")
    previous_value = value_at(col("previous.sensor_values"), col("sensor_pos"))
    repeat_intervals = (
        with_previous.withColumn("sensor_pos", explode("positions"))
        .withColumn("value", value_at(col("sensor_values"), col("sensor_pos")))
        .filter((value == previous_value) & (value != 0))
        .select(
            *SENSOR_KEY,
            col("previous.ts").alias("start_ts"),
            col("ts").alias("end_ts"),
            value,
        )
    )
    return merge_periods(
        materialize(repeat_intervals),
        SENSOR_KEY,
        (count("*") + 1).alias("readings"),
        F.max(value).alias("stuck_value"),
    ).filter(col("readings") >= min_readings)
