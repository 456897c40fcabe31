"""Approximate statistics and learned baselines for tuning validation rules."""

import logging

from pyspark.sql import DataFrame, SparkSession

from sunsieve.models import (
    anomalies,
    cell_temperature,
    daylight,
    range_bounds,
    sketches,
    sky,
)
from sunsieve.session import materialize_with_metric
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import open_tables

logger = logging.getLogger(__name__)


def suggest_range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest day and night bounds for each sensor from its values, excluding outliers."""
    tables = open_tables(spark, folder)
    return range_bounds.suggest_bounds(tables["raw_readings"], tables["sensor_catalog"])


def approx_sensor_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sensor's median and tail quantiles over its full history."""
    tables = open_tables(spark, folder)
    return sketches.sensor_quantiles(tables["raw_readings"], tables["sensor_catalog"])


def approx_distinct_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct timestamp count per plant and week without deduplicating."""
    return sketches.weekly_distinct_times(open_tables(spark, folder)["raw_readings"])


def approx_frequent_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the fleet's most frequent invalid values: sentinels emitted by faulty loggers."""
    return sketches.frequent_bad_values(open_tables(spark, folder)["violation_log"])


def _predict_pending(tables: Tables) -> DataFrame:
    history = tables["checked_readings"]
    catalog = tables["sensor_catalog"]
    model = daylight.DaylightModel(history, catalog, tables["plants"])
    return model.predict(tables["pending_readings"])


def learn_daylight_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the severity of each pending reading without using its irradiance sensors."""
    predictions = _predict_pending(open_tables(spark, folder))
    predictions, accuracy = materialize_with_metric(predictions, daylight.accuracy())
    logger.info("Daylight model against the clock rule: %s", accuracy)
    return predictions.drop("by_clock")


def daylight_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the daylight model and the clock rule against measured irradiance, per plant."""
    by_plant = _predict_pending(open_tables(spark, folder)).groupBy("plant_id")
    return by_plant.agg(daylight.accuracy().alias("accuracy")).select(
        "plant_id", "accuracy.*"
    )


def fit_cell_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each plant's panel temperature rise above ambient as a function of irradiance."""
    tables = open_tables(spark, folder)
    return cell_temperature.fit_heating_model(
        tables["validated_readings"], tables["sensor_catalog"]
    )


def cluster_irradiance_days(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the fleet's plant-days into four sky conditions, from darkest to brightest."""
    tables = open_tables(spark, folder)
    profiles = sky.build_day_profiles(
        tables["raw_readings"], tables["sensor_catalog"], tables["plants"]
    )
    return sky.cluster_days(profiles)


def learn_sensor_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find validated readings in which one sensor is inconsistent with the others."""
    tables = open_tables(spark, folder)
    return anomalies.find_anomalies(
        tables["validated_readings"], tables["sensor_catalog"]
    )
