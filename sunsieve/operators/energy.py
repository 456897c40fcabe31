"""Actual daily energy per plant versus the energy expected from peak power and irradiance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from sunsieve.functions.numbers import value_at
from sunsieve.functions.times import micros_between
from sunsieve.operators.ordering import with_running_aggregates, max_before
from sunsieve.operators.peak_power import with_peak_power
from sunsieve.operators.skew import join_lookup
from sunsieve.session import materialize

# Column name substrings that identify the delivered power and plane-of-array irradiance sensors.
SENSOR_NAMES = {"power_mw": "potencia_entregada", "irradiance": "plano_inclinado"}
# Peak power is rated at this irradiance, in W/m^2.
RATED_IRRADIANCE = 1000
MAX_IRRADIANCE = 1500
MAX_PEAK_MULTIPLE = 2
MAX_INTERVAL_HOURS = 1
# Minimum weekly loss to flag a ratio as falling, beyond a margin of DRIFT_ERRORS standard errors.
MIN_WEEKLY_LOSS = 0.001
DRIFT_ERRORS = 3

_DAYS_PER_WEEK = 7
_KW_PER_MW = 1000
_MICROS_PER_HOUR = 3_600_000_000


def get_usable_power(
    readings: DataFrame, catalog: DataFrame, params: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return ``actual_kw`` and ``expected_kw`` for readings where both are plausible."""
    positions = catalog.groupBy("plant_id").agg(
        *(
            F.min(
                when(col("column_name").contains(substring), col("sensor_pos"))
            ).alias(name)
            for name, substring in SENSOR_NAMES.items()
        )
    )
    values = [
        value_at(col("sensor_values"), col(name)).alias(name) for name in SENSOR_NAMES
    ]
    measurements = materialize(
        join_lookup(readings, positions.dropna())
        .select("reading_id", "plant_id", "ts", *values)
        .filter(col("irradiance").between(0, MAX_IRRADIANCE) & (col("power_mw") >= 0))
    )
    actual = col("power_mw") * _KW_PER_MW
    peak = col("peak_kw")
    expected = peak.cast("double") * col("irradiance").cast("double") / RATED_IRRADIANCE
    return (
        with_peak_power(measurements, params, exclusions)
        .filter((peak > 0) & (actual <= peak * MAX_PEAK_MULTIPLE))
        .withColumns({"actual_kw": actual.cast("double"), "expected_kw": expected})
        .select("plant_id", "ts", "actual_kw", "expected_kw")
    )


def compute_daily_performance(power: DataFrame) -> DataFrame:
    """Compute energy and performance ratio per plant and date.

    Integrates the output of ``get_usable_power`` with the trapezoidal rule. Gaps longer than
    ``MAX_INTERVAL_HOURS`` between consecutive readings are excluded from all totals.
    """
    plant_date_key = ["plant_id", "reading_date"]
    with_previous = with_running_aggregates(
        materialize(power.withColumn("reading_date", col("ts").cast("date"))),
        plant_date_key,
        ["ts"],
        {"previous": max_before(struct("ts", "actual_kw", "expected_kw"))},
    )
    micros = micros_between(col("previous.ts"), col("ts"))

    def integrate_kwh(name: str) -> Column:
        return F.sum(
            micros / _MICROS_PER_HOUR * (col(name) + col("previous")[name]) / 2
        )

    return (
        with_previous.filter(micros <= MAX_INTERVAL_HOURS * _MICROS_PER_HOUR)
        .groupBy(*plant_date_key)
        .agg(
            (F.sum(micros) / _MICROS_PER_HOUR).alias("covered_hours"),
            integrate_kwh("actual_kw").alias("energy_kwh"),
            integrate_kwh("expected_kw").alias("expected_kwh"),
        )
        .withColumn("performance_ratio", try_divide("energy_kwh", "expected_kwh"))
    )


def fit_performance_drift(daily_performance: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend line to each plant's daily performance ratios.

    Days are weighted by expected energy, so a few readings at dusk cannot bias the slope. Days
    without sunlight have no ratio and are excluded. ``weekly_change`` is null with only one day;
    ``standard_error`` and ``is_falling`` are null with fewer than three. Small samples give poor
    variance estimates, so the error margin is scaled by ``days / (days - 2)``.
    Each window partition has at most one row per day, regardless of the number of readings.
    """
    plant_window = Window.partitionBy("plant_id")
    weight = col("expected_kwh")
    week = col("week")
    ratio = col("ratio")
    n_days = col("days")

    def weighted_sum(value: Column) -> Column:
        return F.sum(weight * value).over(plant_window)

    def mean_center(value: Column) -> Column:
        return value - weighted_sum(value) / weighted_sum(lit(1))

    slope = try_divide(weighted_sum(week * ratio), weighted_sum(week * week))
    residual_var = try_divide(
        F.sum(weight * (ratio - col("slope") * week) ** 2), count("*") - 2
    )
    slope_var = when(
        count("*") > 2, try_divide(residual_var, F.sum(weight * week * week))
    )
    error_margin = DRIFT_ERRORS * col("standard_error") * try_divide(n_days, n_days - 2)
    return (
        daily_performance.filter(weight > 0)
        .withColumn("week", mean_center(unix_date("reading_date") / _DAYS_PER_WEEK))
        .withColumn("ratio", mean_center(col("performance_ratio")))
        .withColumn("slope", when(count("*").over(plant_window) > 1, slope))
        .groupBy("plant_id")
        .agg(
            count("*").alias("days"),
            F.min("reading_date").alias("first_date"),
            F.max("reading_date").alias("last_date"),
            (F.sum("energy_kwh") / F.sum(weight)).alias("performance_ratio"),
            F.max("slope").alias("weekly_change"),
            sqrt(slope_var).alias("standard_error"),
        )
        .withColumn(
            "is_falling", col("weekly_change") + error_margin <= -MIN_WEEKLY_LOSS
        )
    )
