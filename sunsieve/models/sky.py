"""Kinds of sky, found by clustering the irradiance profiles of all plants' days."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from sunsieve.operators.catalog import SENSOR_KEY, explode_sensor_values
from sunsieve.operators.severity import select_ghi_sensors
from sunsieve.session import materialize, materialize_with_metric

VALID_GHI_RANGE = (0, 1500)
# Each part of a profile is the mean over the three hours from this one.
PROFILE_HOURS = {f"ghi_{hour:02d}": hour for hour in (6, 9, 12, 15)}
_DAYS_PER_TASK = 200_000
# The centres have settled once they move by less than this share of the profiles' spread.
_CONVERGENCE_TOLERANCE = 0.002


def build_day_profiles(
    readings: DataFrame, catalog: DataFrame, plants: DataFrame
) -> DataFrame:
    """The mean irradiance in each part of the day, for the plant-days that have all parts."""
    means = []
    for name, hour in PROFILE_HOURS.items():
        value = when(col("hour").between(hour, hour + 2), col("value"))
        means.append(
            try_divide(F.sum(value).cast("double"), F.count(value)).alias(name)
        )
    hours = PROFILE_HOURS.values()
    daytime = readings.withColumn("hour", F.hour("ts")).filter(
        col("hour").between(min(hours), max(hours) + 2)
    )
    return (
        explode_sensor_values(
            daytime, select_ghi_sensors(catalog, plants).select(*SENSOR_KEY)
        )
        .filter(col("value").between(*VALID_GHI_RANGE))
        .groupBy("plant_id", col("ts").cast("date").alias("reading_date"))
        .agg(*means)
        .dropna()
    )


def cluster_days(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Add ``cluster_no`` by k-means, from 0 for the darkest kind of sky.

    The training rows are laid out by their values alone, so the same days always give the same
    groups, on any cluster.
    """
    profiles = materialize(profiles)
    spread = greatest(*(stddev_pop(name) for name in PROFILE_HOURS))
    points, (count, scale) = materialize_with_metric(
        profiles.groupBy(*PROFILE_HOURS).count(), struct(F.count("*"), spread)
    )
    if count < 2:
        return profiles.withColumn("cluster_no", lit(0))
    features = array_to_vector(array(*PROFILE_HOURS))
    training = (
        points.repartition(math.ceil(count / _DAYS_PER_TASK), *PROFILE_HOURS)
        .sortWithinPartitions(*PROFILE_HOURS)
        .withColumn("features", features)
    )
    k_means = KMeans(k=clusters, weightCol="count", seed=1, initSteps=5, maxIter=100)
    model = k_means.setTol(scale * _CONVERGENCE_TOLERANCE).fit(training)
    brightness = [
        (centre.sum(), index) for index, centre in enumerate(model.clusterCenters())
    ]
    numbers = lit([sorted(brightness).index(each) for each in brightness])
    return model.transform(profiles.withColumn("features", features)).select(
        *profiles.columns, numbers[col("prediction")].alias("cluster_no")
    )
