"""Approximate statistics over a fleet's full history, using mergeable sketches to avoid a sort."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    percentile_approx,
    some,
    when,
    zeroifnull,
)

from sunsieve.functions.times import micros_between, moment, week_start
from sunsieve.operators.catalog import SENSOR_KEY, explode_sensor_values
from sunsieve.operators.ordering import with_running_aggregates, sum_before
from sunsieve.session import materialize, materialize_with_metric

QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2 ** 14 registers give distinct counts a standard error below 1%.
_HLL_BITS = 14


def _exceeds_double_precision(value: Column) -> Column:
    """Flag values that may exceed 15 digits and lose precision as doubles in a quantile sketch."""
    return (F.abs(value) >= 100) & ~value.try_cast("decimal(15,6)").eqNullSafe(value)


def _restore_precision(readings: DataFrame, estimates: DataFrame) -> DataFrame:
    """Replace estimates that lost precision as doubles with the original decimal values.

    Values that equal an estimate when cast to double are counted per distinct value, and all others
    per interval between estimates. This gives each candidate an exact rank.
    """
    value = col("value")
    double_estimates = [col(name).cast("double") for name in QUANTILES]
    interval = sum(
        (value.cast("double") > estimate).cast("int") for estimate in double_estimates
    )
    candidate = when(value.cast("double").isin(double_estimates), value)
    counts = (
        explode_sensor_values(readings, estimates)
        .filter(value.isNotNull())
        .groupBy(
            *estimates.columns, interval.alias("stretch"), candidate.alias("candidate")
        )
        .agg(F.min(value).alias("value"), count("*").alias("count"))
    )
    ranked = with_running_aggregates(
        materialize(counts), SENSOR_KEY, [value], {"below": sum_before(col("count"))}
    )
    quantile_exprs = []
    for (name, quantile), estimate in zip(QUANTILES.items(), double_estimates):
        matched = when(value.cast("double") == estimate, value)
        within_rank = zeroifnull("below") < col("value_count") * quantile
        quantile_exprs.append(
            coalesce(F.max(when(within_rank, matched)), F.min(matched)).alias(name)
        )
    return ranked.groupBy(*SENSOR_KEY, "value_count").agg(*quantile_exprs)


def sensor_quantiles(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each sensor's ``QUANTILES``. Every estimate is a value the sensor reported."""
    value = col("value")
    approx_quantiles = (
        explode_sensor_values(readings, catalog.select(*SENSOR_KEY))
        .groupBy(*SENSOR_KEY)
        .agg(
            count(value).alias("value_count"),
            percentile_approx(value, list(QUANTILES.values()), _RANK_ACCURACY).alias(
                "found"
            ),
            some(_exceeds_double_precision(value)).alias("long"),
        )
        .filter(col("value_count") > 0)
        .withColumns(
            {name: col("found")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )
    estimates, may_lose_precision = materialize_with_metric(
        approx_quantiles, some("long")
    )
    lossless = estimates.filter(~col("long")).drop("long")
    if not may_lose_precision:
        return lossless
    return lossless.unionByName(
        _restore_precision(readings, estimates.filter("long").drop("long"))
    )


def weekly_distinct_times(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct timestamps with HyperLogLog, per plant and week."""
    ts_micros = micros_between(moment(datetime(2000, 1, 1)), col("ts"))
    estimate = hll_sketch_estimate(hll_sketch_agg(ts_micros, _HLL_BITS))
    return readings.groupBy("plant_id", week_start(col("ts")).alias("week_start")).agg(
        count("*").alias("readings"),
        least(estimate, count("*")).alias("distinct_times"),
    )


def frequent_bad_values(violations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the offending values that account for at least ``min_share`` of all logged values.

    A frequent-items sketch selects at most ``2 / min_share`` candidates. Only these are counted
    individually, which avoids shuffling the long tail of values that occur once.
    """
    value = col("offending_value")
    values = violations.select(value).dropna()
    candidates = values.stat.freqItems(["offending_value"], min_share / 2).first()[0]
    counts, total = materialize_with_metric(
        values.groupBy(
            when(value.isin(candidates), value).alias("offending_value")
        ).count(),
        zeroifnull(F.sum("count")),
    )
    return counts.filter(
        value.isNotNull() & (col("count") / max(total, 1) >= min_share)
    ).select(
        value,
        col("count").alias("estimated_count"),
        lit(total).cast("bigint").alias("total_values"),
    )
