"""Suggest bounds for range rules by iterative sigma clipping of each sensor's values.

One scan per iteration would read the history twenty times. Instead, a scan aggregates each group
into a bounded histogram with exact moments, and clipping iterates on the histogram until a cutoff
falls inside a bucket. Only those groups are rescanned, within their current cutoffs, so the result
matches clipping the raw values. Rescans use offsets from the lower cutoff, which also handles
groups whose values are too close to distinguish in double precision.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log1p,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    var_pop,
)

from sunsieve.functions.numbers import SENSOR_TYPE, value_at
from sunsieve.operators.catalog import SENSOR_KEY, explode_sensor_values
from sunsieve.operators.severity import Daylight
from sunsieve.operators.skew import Lookup, find_hot_keys, inputs_fit_broadcast
from sunsieve.session import materialize_with_metric, shuffle_partitions

MAX_CLIP_ITERATIONS = 20
CLIP_DEVIATIONS = 3
TOLERANCE = 1e-6
NUM_BUCKETS = 1 << 14

_GROUP_KEYS = [*SENSOR_KEY, "daytime"]
_CUTOFF_TYPE = "decimal(30,13)"
# Maximum ratio of the mean to the clipping radius at which doubles still give a reliable cutoff.
_TRUSTED_RATIO = 1e9
# Target readings per task, small enough to build their histograms in memory.
_READINGS_PER_TASK = 250_000


class _ClippingState(NamedTuple):
    """A group's clipping progress. Once ``settled``, buckets ``first`` to ``last`` are retained."""

    settled: bool
    rounds: int
    low: float | None
    high: float | None
    first: int
    last: int


def _clip_histogram(
    mins: np.ndarray,
    maxes: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
    clippings: int,
) -> _ClippingState:
    """Sigma-clip a sorted histogram until it converges or a cutoff falls inside a bucket."""
    start, stop = 0, len(counts)
    while clippings < MAX_CLIP_ITERATIONS:
        inliers = slice(start, stop)
        weights = counts[inliers] / counts[inliers].sum()
        mean = (weights * means[inliers]).sum()
        variance = (weights * (variances[inliers] + (means[inliers] - mean) ** 2)).sum()
        radius = CLIP_DEVIATIONS * np.sqrt(variance) + TOLERANCE
        value_range = maxes[stop - 1] - mins[start] + 4 * np.spacing(abs(mean))
        if abs(mean) > _TRUSTED_RATIO * radius and value_range > TOLERANCE:
            return _ClippingState(False, clippings, None, None, start, stop - 1)
        low, high = mean - radius, mean + radius
        if low <= mins[start] and maxes[stop - 1] <= high:
            break
        clippings += 1
        start = maxes.searchsorted(low, "left")
        stop = mins.searchsorted(high, "right")
        if mins[start] < low or maxes[stop - 1] > high:
            return _ClippingState(False, clippings, low, high, start, stop - 1)
    return _ClippingState(True, clippings, None, None, start, stop - 1)


def _clip_histograms(histograms: pa.Array, clippings: pa.Array) -> pa.Array:
    columns = [field.to_numpy() for field in histograms.flatten().flatten()]
    end_offsets = np.cumsum(histograms.value_lengths().to_numpy())
    states = [
        _clip_histogram(*(column[start:stop] for column in columns), iterations)
        for start, stop, iterations in zip(
            [0, *end_offsets], end_offsets, clippings.to_pylist()
        )
    ]
    field_types = (
        pa.bool_(),
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.int64(),
        pa.int64(),
    )
    return pa.array(states, pa.struct(zip(_ClippingState._fields, field_types)))


def _sum_counts(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("bigint"), lambda total, count: total + count)


def _offset_from_anchor(value: Column) -> Column:
    """Subtract the group's ``anchor`` before casting to double, to preserve precision."""
    return (value - col("anchor")).cast("double")


def _build_and_clip_histograms(cells: DataFrame, bucket: Column) -> DataFrame:
    """Build each group's histogram and clip it until it finishes or needs a rescan."""
    offset = _offset_from_anchor(col("value"))
    bucket_stats = struct(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.count("*").alias("count"),
        avg(offset).alias("mean"),
        var_pop(offset).alias("variance"),
    )
    state_columns = [*_GROUP_KEYS, "rounds", "value_count", "anchor"]
    histograms = (
        cells.groupBy(*state_columns, bucket)
        .agg(bucket_stats.alias("bucket"))
        .groupBy(*state_columns)
        .agg(sort_array(collect_list("bucket")).alias("buckets"))
    )
    clip_udf = arrow_udf(
        _clip_histograms,
        "settled boolean, rounds bigint, low double, high double, first bigint, last bigint",
    )
    buckets = col("buckets")
    offset_buckets = transform(
        buckets,
        lambda b: struct(
            _offset_from_anchor(b["least"]),
            _offset_from_anchor(b["greatest"]),
            b["count"],
            b["mean"],
            b["variance"],
        ),
    )
    low, high = (
        col("anchor") + col("progress")[cutoff].try_cast(_CUTOFF_TYPE)
        for cutoff in ("low", "high")
    )
    first = col("progress.first").cast("int")
    last = col("progress.last").cast("int")
    return histograms.withColumn("progress", clip_udf(offset_buckets, "rounds")).select(
        *_GROUP_KEYS,
        coalesce("value_count", _sum_counts(buckets["count"])).alias("value_count"),
        _sum_counts(F.slice(buckets["count"], first + 1, last - first + 1)).alias(
            "kept_count"
        ),
        col("progress.rounds").cast("int").alias("rounds"),
        greatest(buckets[first]["least"], low).cast(SENSOR_TYPE).alias("suggested_min"),
        least(buckets[last]["greatest"], high).cast(SENSOR_TYPE).alias("suggested_max"),
        "progress.settled",
    )


class _PlantPartitionedReadings:
    """Readings partitioned by plant, so each task builds its plants' histograms locally.

    A typical plant has almost one bucket per value, making its buckets much larger than its
    readings. Readings for hot keys are not repartitioned; only their buckets are shuffled.
    """

    def __init__(self, readings: DataFrame):
        self._readings = readings.select(
            "plant_id", "reading_id", "ts", "sensor_values"
        )
        self._hot = (
            None
            if inputs_fit_broadcast(readings)
            else find_hot_keys(readings, ["plant_id"])
        )
        min_partitions = readings.count() // _READINGS_PER_TASK
        self._tasks = max(min_partitions, shuffle_partitions(readings.sparkSession))

    def _of_hot(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        return df.join(broadcast(self._hot), "plant_id", how)

    def cells(self, sensors: DataFrame) -> list[DataFrame]:
        """Return the ``explode_sensor_values`` rows as DataFrames with disjoint sets of plants."""
        non_skewed = self._readings
        hot_parts = []
        sensor_lookup = Lookup(sensors)
        if self._hot is not None:
            non_skewed = self._of_hot(self._readings, "left_anti")
            hot_parts = [
                explode_sensor_values(
                    self._of_hot(self._readings), self._of_hot(sensor_lookup.rows)
                )
            ]
        partitioned = sensor_lookup.candidates(non_skewed, ["plant_id"]).repartition(
            self._tasks, "plant_id"
        )
        cells = sensor_lookup.join(partitioned, ["plant_id"], spread_by="plant_id")
        value = value_at(col("sensor_values"), col("sensor_pos"))
        return [cells.withColumn("value", value), *hot_parts]


def suggest_bounds(
    readings: DataFrame,
    catalog: DataFrame,
    daylight: Daylight = Daylight(),
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return each sensor's minimum and maximum after sigma clipping, by day and by night."""
    value = col("value").cast("double")
    is_daytime = daylight.by_clock(col("ts"))
    low = col("suggested_min")
    high = col("suggested_max")
    partitioned = _PlantPartitionedReadings(readings)
    parts = [
        cells.filter(col("value").isNotNull())
        .withColumns({"rounds": lit(0), "value_count": lit(None).cast("bigint")})
        .withColumns({"daytime": is_daytime, "anchor": lit(0)})
        for cells in partitioned.cells(catalog.select(*SENSOR_KEY))
    ]
    # Use log-scale buckets until each group's range is known.
    bucket = floor(signum(value) * log1p(F.abs(value)) * buckets)
    bounds = None
    while True:
        clipped = reduce(
            DataFrame.unionByName,
            (_build_and_clip_histograms(cells, bucket) for cells in parts),
        )
        groups, n_pending = materialize_with_metric(clipped, count_if(~col("settled")))
        completed = groups.filter("settled").drop("settled")
        bounds = completed if bounds is None else bounds.unionByName(completed)
        if not n_pending:
            return bounds
        pending = groups.filter(~col("settled")).withColumn("anchor", low)
        in_bounds = (col("daytime") == is_daytime) & col("value").between(low, high)
        parts = [cells.filter(in_bounds) for cells in partitioned.cells(pending)]
        bucket = floor(
            try_divide(_offset_from_anchor(col("value")), _offset_from_anchor(high))
            * buckets
        )
