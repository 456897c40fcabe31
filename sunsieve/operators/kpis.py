"""Daily KPIs per plant. "Today" means the processing date, not the measurement date."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from sunsieve.functions.numbers import ratio
from sunsieve.functions.text import extract_sensor_number
from sunsieve.functions.times import is_on_day, time_of_day
from sunsieve.operators.catalog import join_plant_metrics
from sunsieve.operators.severity import ALARM, ERROR
from sunsieve.operators.skew import prefilter_by_keys

# Inclusive time-of-day range covered by the daytime charts.
CHART_HOURS = (timedelta(hours=6), timedelta(hours=18, minutes=59, seconds=59))


def logged_today(violations: DataFrame, as_of: datetime) -> DataFrame:
    """Return the violations logged on the ``as_of`` date."""
    return violations.filter(is_on_day(col("created_at"), as_of))


def processed_today(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings processed on the ``as_of`` date."""
    return readings.filter(is_on_day(col("processed_at"), as_of))


def with_reading_ts(violations: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the reading's ``ts`` to each violation, dropping those whose reading no longer exists."""
    keys = ["plant_id", "reading_id"]
    return violations.join(
        prefilter_by_keys(readings.select(*keys, "ts"), violations.select(*keys)), keys
    )


def severity_counts(error_alias: str, alarm_alias: str) -> list[Column]:
    """Return aggregate expressions that count error and alarm rows, using the given aliases."""
    severity = col("severity")
    return [
        count_if(severity == ERROR).alias(error_alias),
        count_if(severity == ALARM).alias(alarm_alias),
    ]


def count_per_plant(df: DataFrame, count_alias: str) -> DataFrame:
    """Count rows per plant. Plants with no rows are omitted."""
    return df.groupBy("plant_id").agg(count("*").alias(count_alias))


def daily_kpis(
    plants: DataFrame,
    violations: DataFrame,
    validated: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Count today's error and alarm records, validated readings and updated inventory days."""
    todays_violations = logged_today(violations, as_of)
    return join_plant_metrics(
        plants,
        todays_violations.groupBy("plant_id").agg(*severity_counts("errors", "alarms")),
        count_per_plant(processed_today(validated, as_of), "validated"),
        count_per_plant(
            inventory.filter(is_on_day(col("last_updated"), as_of)), "days_loaded"
        ),
    ).fillna(0)


def count_affected_readings(
    plants: DataFrame, violations: DataFrame, validated: DataFrame, as_of: datetime
) -> DataFrame:
    """Count today's distinct readings with errors and with alarms, plus validated readings."""
    affected_counts = (
        logged_today(violations, as_of)
        .select("plant_id", "reading_id", "severity")
        .distinct()
        .groupBy("plant_id")
        .agg(*severity_counts("error_readings", "alarm_readings"))
    )
    validated_counts = count_per_plant(processed_today(validated, as_of), "validated")
    return join_plant_metrics(plants, affected_counts, validated_counts).fillna(0)


def _count_by_sensor(violations: DataFrame) -> DataFrame:
    """Count violations per plant, severity and sensor, giving one row per chart bar.

    Downstream window partitions are therefore bounded by a plant's sensor count.
    """
    grouped = violations.groupBy("plant_id", "severity", "column_name")
    return grouped.agg(count("*").alias("violations"))


def violations_by_column(violations: DataFrame, as_of: datetime) -> DataFrame:
    """Count today's violations per sensor and severity; ``bar_no`` ranks by ascending count."""
    window = Window.partitionBy("plant_id", "severity").orderBy(
        "violations", "column_name"
    )
    sensor_counts = _count_by_sensor(logged_today(violations, as_of))
    return sensor_counts.withColumn("bar_no", row_number().over(window))


def daytime_shares(violations: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each sensor's share of today's daytime violations per plant and severity.

    Expects the output of ``with_reading_ts``. Sensors with a single violation are excluded, as
    are groups left with only one sensor.
    """
    daytime = violations.filter(time_of_day(col("ts")).between(*CHART_HOURS))
    window = Window.partitionBy("plant_id", "severity")
    share = ratio(
        col("violations") * 100, F.sum("violations").over(window), "decimal(4,1)"
    )
    return (
        _count_by_sensor(logged_today(daytime, as_of))
        .filter(col("violations") > 1)
        .withColumns({"share_pct": share, "sensors": count("*").over(window)})
        .filter(col("sensors") > 1)
        .withColumn("sensor_no", extract_sensor_number(col("column_name")))
        .select(
            "plant_id",
            "severity",
            "column_name",
            "sensor_no",
            "violations",
            "share_pct",
        )
    )
