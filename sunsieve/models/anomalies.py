"""Detect readings that pass every rule but are inconsistent with their plant's sensor correlations.

A multivariate normal model is fitted per plant, and each value is compared with its conditional
mean given the other values in its reading. The model is refitted without outliers so that sentinel
values in the history do not inflate its variance. Short histories are scored too, but more
conservatively: smaller samples get larger standard deviations and weaker correlations. Readings are
packed into blocks of bounded size; tasks compute per-block moments, and Spark sums them.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sunsieve.functions.numbers import value_at, integer_divide
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize, configure_small_batches

FLAG_DEVIATIONS = 6.0
_TRIM_DEVIATIONS = 4.0
_FIT_ITERATIONS = 3
_READINGS_PER_BLOCK = 2000
# Eigenvalue floor: the minimum variance assumed for any combination of standardised sensors.
_MIN_VARIANCE = 1e-3
# At this many degrees of freedom, standard deviations are doubled and correlations roughly halved.
_SMALL_SAMPLE_CORRECTION = 5


def _floored_stddev(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(variance, (1e-3 * (1 + abs(mean))) ** 2))


def _small_sample_factor(counts: np.ndarray) -> np.ndarray:
    """Return the standard deviation inflation factor per sample size; NaN for sizes below two."""
    return 1 + _SMALL_SAMPLE_CORRECTION / np.where(counts > 1, counts - 1, np.nan)


class _Model(NamedTuple):
    """A plant's multivariate normal model.

    ``spread`` is the standard deviation, or NaN for a sensor with fewer than two values.
    """

    mean: np.ndarray
    spread: np.ndarray
    correlation: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray, n_sensors: int) -> "_Model":
        """Fit the model from ``_compute_moments`` output, using pairwise-complete readings."""
        counts, sums, products = moments.reshape(3, n_sensors, n_sensors)
        means = sums / np.maximum(counts, 1)
        covariance = products / np.maximum(counts, 1) - means * means.T
        mean = np.diag(means)
        stddev = _floored_stddev(mean, np.diag(covariance))
        correlation = np.clip(covariance / np.outer(stddev, stddev), -1, 1)
        correlation *= counts / (counts + _SMALL_SAMPLE_CORRECTION)
        np.fill_diagonal(correlation, 1)
        eigenvalues, eigenvectors = np.linalg.eigh(correlation)
        # Missing values can make the matrix indefinite; its most negative eigenvalue shows how far.
        floor = max(_MIN_VARIANCE, -eigenvalues.min())
        regularized = (eigenvectors * np.maximum(eigenvalues, floor)) @ eigenvectors.T
        return cls(mean, stddev * _small_sample_factor(np.diag(counts)), regularized)

    def judge(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's conditional mean and absolute z-score given the rest of its row.

        Missing values are marginalised out of the precision matrix with a Schur complement, in one
        batched solve for all rows with the same number of missing values.
        """
        standardized = (values - self.mean) / self.spread
        missing = np.isnan(standardized)
        precision = np.linalg.inv(self.correlation)
        weighted_residuals = np.nan_to_num(standardized) @ precision
        weights = np.tile(np.diag(precision), (len(values), 1))
        n_missing = missing.sum(axis=1)
        for count in np.unique(n_missing[n_missing > 0]):
            rows = np.flatnonzero(n_missing == count)
            nan_cols = np.nonzero(missing[rows])[1].reshape(-1, count)
            coefficients = np.linalg.solve(
                precision[nan_cols[:, :, None], nan_cols[:, None]], precision[nan_cols]
            )
            weights[rows] -= np.einsum("rgs,rgs->rs", precision[nan_cols], coefficients)
            weighted_residuals[rows] -= np.einsum(
                "rg,rgs->rs", weighted_residuals[rows[:, None], nan_cols], coefficients
            )
        weighted_residuals[missing], weights[missing] = 0, 1
        return values - weighted_residuals / weights * self.spread, abs(
            weighted_residuals
        ) / np.sqrt(weights)


def _is_univariate_outlier(values: np.ndarray) -> np.ndarray:
    """Flag per-sensor outliers using leave-one-out statistics.

    In a small sample, an outlier included in the mean and variance could mask itself.
    """
    n_others = (~np.isnan(values)).sum(axis=0) - 1
    mean = (np.nansum(values, axis=0) - values) / np.maximum(n_others, 1)
    variance = (np.nansum(values**2, axis=0) - values**2) / np.maximum(
        n_others, 1
    ) - mean**2
    return abs(values - mean) > FLAG_DEVIATIONS * _floored_stddev(
        mean, variance
    ) * _small_sample_factor(n_others)


def _compute_moments(values: np.ndarray) -> np.ndarray:
    present = (~np.isnan(values)).astype(float)
    filled = np.nan_to_num(values)
    return np.stack(
        [present.T @ present, filled.T @ present, filled.T @ filled]
    ).ravel()


def _unpack_blocks(blocks: pa.Array, widths: pa.Array, moments: pa.Array):
    for block, n_sensors, plant_moments in zip(blocks, widths.to_pylist(), moments):
        model = (
            _Model.from_moments(plant_moments.values.to_numpy(), n_sensors)
            if plant_moments.is_valid
            else None
        )
        yield block.values.to_numpy(zero_copy_only=False).reshape(-1, n_sensors), model


def _trimmed_moments(blocks: pa.Array, widths: pa.Array, moments: pa.Array) -> pa.Array:
    results = []
    for values, model in _unpack_blocks(blocks, widths, moments):
        is_outlier = (
            model.judge(values)[1] > _TRIM_DEVIATIONS
            if model
            else _is_univariate_outlier(values)
        )
        results.append(_compute_moments(values[~is_outlier.any(axis=1)]))
    return pa.array(results, pa.list_(pa.float64()))


def _find_most_anomalous_cells(
    blocks: pa.Array, widths: pa.Array, moments: pa.Array
) -> pa.Array:
    results = []
    for values, model in _unpack_blocks(blocks, widths, moments):
        expected, z_scores = model.judge(values)
        top_cells = np.arange(len(values)) * values.shape[1] + z_scores.argmax(axis=1)
        cells = top_cells[z_scores.flat[top_cells] > FLAG_DEVIATIONS]
        results.append(
            list(
                zip(
                    cells,
                    values.flat[cells],
                    expected.flat[cells],
                    z_scores.flat[cells],
                )
            )
        )
    metric_fields = dict.fromkeys(("value", "expected", "deviations"), pa.float64())
    return pa.array(results, pa.list_(pa.struct({"cell": pa.int32(), **metric_fields})))


def _build_reading_blocks(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pack each plant's ``readings`` into blocks with its ``sensors`` and row-major ``values``."""
    layouts = catalog.groupBy("plant_id").agg(
        sort_array(collect_list(struct("sensor_pos", "column_name"))).alias("sensors")
    )
    block_counts = readings.groupBy("plant_id").agg(
        ceil(F.count("*") / _READINGS_PER_BLOCK).alias("blocks")
    )
    plant_lookup = Lookup(layouts.join(block_counts, "plant_id"))
    row = transform(
        "sensors.sensor_pos",
        lambda pos: value_at(col("sensor_values"), pos).cast("double"),
    )
    packed = (
        plant_lookup.join(readings, ["plant_id"])
        .select(
            "plant_id",
            "blocks",
            struct("reading_id", "ts", row.alias("row")).alias("it"),
        )
        .groupBy(
            "plant_id", pmod(xxhash64("it.reading_id"), "blocks").alias("block_no")
        )
        .agg(collect_list("it").alias("members"))
        .select(
            "plant_id",
            "block_no",
            arrays_zip("members.reading_id", "members.ts").alias("readings"),
            flatten("members.row").alias("values"),
        )
    )
    return plant_lookup.join(packed, ["plant_id"], spread_by="block_no").drop("blocks")


def _fit_moments(blocks: DataFrame) -> DataFrame:
    """Recompute each plant's ``moments``, excluding outlier readings under the current fit."""
    moments_udf = arrow_udf(_trimmed_moments, "array<double>")
    exploded_moments = posexplode(moments_udf("values", size("sensors"), "moments"))
    return (
        blocks.select("plant_id", exploded_moments.alias("place", "moment"))
        .groupBy("plant_id", "place")
        .agg(F.sum("moment").alias("moment"))
        .groupBy("plant_id")
        .agg(
            sort_array(collect_list(struct("place", "moment")))["moment"].alias(
                "moments"
            )
        )
    )


def find_anomalies(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find readings with a value whose absolute conditional z-score exceeds ``FLAG_DEVIATIONS``.

    Each row reports the reading's most anomalous sensor with its actual and expected values.
    """
    configure_small_batches(readings.sparkSession)
    blocks = materialize(_build_reading_blocks(readings, catalog))
    fitted = blocks.withColumn("moments", lit(None).cast("array<double>"))
    for _ in range(_FIT_ITERATIONS):
        fitted = join_lookup(blocks, _fit_moments(fitted), spread_by="block_no")
    anomalies_udf = arrow_udf(
        _find_most_anomalous_cells,
        "array<struct<cell: int, value: double, expected: double, deviations: double>>",
    )
    n_sensors = size("sensors")
    reading = col("readings")[integer_divide(col("cell"), n_sensors)]
    sensor = col("sensors")[col("cell") % n_sensors]
    return fitted.select(
        "*", inline(anomalies_udf("values", n_sensors, "moments"))
    ).select(
        reading["reading_id"].alias("reading_id"),
        "plant_id",
        reading["ts"].alias("ts"),
        sensor["sensor_pos"].alias("sensor_pos"),
        sensor["column_name"].alias("column_name"),
        col("value").alias("sensor_value"),
        F.round("expected", 3).alias("expected_value"),
        F.round("deviations", 1).alias("deviations"),
    )
