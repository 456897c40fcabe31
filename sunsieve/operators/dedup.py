"""Deduplicate readings by plant and timestamp, keeping the first one loaded."""

from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    sort_array,
    when,
)

from sunsieve.operators.catalog import explode_sensor_values
from sunsieve.operators.periods import PLANT_DAY_KEY, with_day
from sunsieve.operators.skew import Lookup

PLANT_TIME_KEY = ["plant_id", "ts"]
# Maximum date ranges in a pushdown filter. Beyond this, ranges merge across the shortest gaps.
_MAX_DATE_RANGES = 32


def find_duplicate_times(readings: DataFrame, *aggregates: Column) -> Lookup:
    """Find each plant's duplicate timestamps, with their ``copies`` count and ``aggregates``.

    Uses an aggregation over a few columns rather than a window, so the hot key from a logger with
    a stuck clock is partially aggregated before the shuffle.
    """
    counts = readings.groupBy(*PLANT_TIME_KEY).agg(
        count("*").alias("copies"), *aggregates
    )
    return Lookup(counts.filter(col("copies") > 1), matches="copies", sparse=True)


def _find_duplicate_times_with_archive(
    readings: DataFrame, resent: DataFrame | None, *aggregates: Column
) -> Lookup:
    """Find duplicate timestamps, flagging each ``resent`` one and counting it as an extra copy."""
    if resent is None:
        return find_duplicate_times(readings, lit(False).alias("resent"), *aggregates)
    combined = readings.unionByName(
        resent.withColumn("resent", lit(True)), allowMissingColumns=True
    )
    return find_duplicate_times(
        combined, (count("resent") > 0).alias("resent"), *aggregates
    )


def repeated_times(
    readings: DataFrame, *aggregates: Column, resent: DataFrame | None = None
) -> Lookup:
    """Return each plant's duplicate timestamps, with the first reading's ID as ``kept_id``.

    ``resent`` timestamps are already archived, so they count as duplicates even if they appear
    only once in ``readings``.
    """
    kept_id = F.min("reading_id").alias("kept_id")
    return _find_duplicate_times_with_archive(readings, resent, kept_id, *aggregates)


def with_ts_date(readings: DataFrame) -> DataFrame:
    """Add the ``ts_date`` column used for file skipping when scanning stored readings."""
    return readings.withColumn("ts_date", col("ts").cast("date"))


def _date_pushdown_filter(days: list[date]) -> Column:
    """Build a Parquet pushdown predicate that covers all the given sorted ``days``."""
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if (next_day - prev_day).days > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DATE_RANGES - 1]
    endpoints = sorted(
        [*days[:1], *(day for gap in widest_gaps for day in gap), *days[-1:]]
    )
    bounds = [lit(day.isoformat()).cast("date") for day in endpoints]
    range_filters = map(col("ts_date").between, bounds[::2], bounds[1::2])
    return reduce(or_, range_filters, col("ts_date").isNull())


def prune_to_arrival_dates(
    stored: DataFrame, incoming: DataFrame, exact: bool = True
) -> DataFrame:
    """Prune stored readings to those that the incoming readings could duplicate.

    The distinct incoming dates form a small set that lets the scan skip files for other days, even
    if one clock is decades off. Filtering by plant and day keeps the rest out of the shuffle. If
    ``exact`` is false, that filter needs no shuffle itself but may keep a few false positives.
    """
    plant_days = Lookup(with_day(incoming).select(*PLANT_DAY_KEY).distinct())
    dates = plant_days.rows.agg(sort_array(collect_set("day"))).first()[0]
    pruned = with_day(stored.filter(_date_pushdown_filter(dates)))
    if not exact:
        return plant_days.candidates(pruned, PLANT_DAY_KEY).drop("day")
    return plant_days.join(pruned, PLANT_DAY_KEY, "left_semi").drop("day")


def with_kept_id(
    incoming: DataFrame, stored: DataFrame, resent: DataFrame | None = None
) -> DataFrame:
    """Add ``kept_id`` and ``resent`` to incoming readings; both are null for unique timestamps."""
    candidates = prune_to_arrival_dates(stored, incoming, exact=False)
    stored_ids = candidates.select(
        *PLANT_TIME_KEY, col("reading_id").alias("stored_id")
    )
    combined = incoming.unionByName(stored_ids, allowMissingColumns=True)
    kept_id = coalesce(F.min("stored_id"), F.min("reading_id")).alias("kept_id")
    duplicates = _find_duplicate_times_with_archive(combined, resent, kept_id)
    return duplicates.join(incoming, PLANT_TIME_KEY, "left").drop("copies")


def is_duplicate() -> Column:
    """Return whether a reading's ``kept_id`` refers to a different reading."""
    return coalesce(col("kept_id") != col("reading_id"), lit(False))


def prefer_archived(annotated: DataFrame, condition: Column | bool = True) -> DataFrame:
    """Give the archived copy precedence over resent readings that match ``condition``."""
    resent = coalesce(col("resent") & condition, lit(False))
    return annotated.withColumns(
        {"resent": resent, "kept_id": when(~resent, col("kept_id"))}
    )


def deduplicate_readings(
    readings: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Keep the first reading per plant and timestamp, within the superset ``among`` if given."""
    duplicates = repeated_times(readings if among is None else among)
    annotated = duplicates.join(readings, PLANT_TIME_KEY, "left")
    return annotated.filter(~is_duplicate()).select(*readings.columns)


def duplicate_conflicts(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find sensors whose values conflict across duplicate readings, including null vs. non-null."""
    duplicates = repeated_times(readings).join(readings, PLANT_TIME_KEY)
    partly_null = col("null_copies").between(1, col("copies") - 1)
    return (
        explode_sensor_values(duplicates, catalog.select("plant_id", "sensor_pos"))
        .groupBy(*PLANT_TIME_KEY, "sensor_pos")
        .agg(
            count("*").alias("copies"),
            count_if(col("value").isNull()).alias("null_copies"),
            min_by("value", "reading_id").alias("kept_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(partly_null | (col("min_value") != col("max_value")))
    )
