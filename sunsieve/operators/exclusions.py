"""Apply exclusion periods to compute excluded time and purge readings."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, trim, when

from sunsieve.functions.numbers import ratio, integer_divide
from sunsieve.functions.times import micros_between, midnight, moment
from sunsieve.operators.catalog import join_plant_metrics
from sunsieve.operators.periods import join_periods, merge_periods, with_covered_flag
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize

ACTIVE_FLAG = 0
PROTECTED = "PROTECTED"
TO_DELETE = "TO_DELETE"

_FACT_COLUMNS = ["reading_id", "plant_id", "ts"]


def filter_active_exclusions(exclusions: DataFrame) -> DataFrame:
    """Return the exclusions that have not been withdrawn."""
    return exclusions.filter(col("flag") == ACTIVE_FLAG)


def is_purging() -> Column:
    """Return whether an exclusion is active and marks a period for purging."""
    is_marked_period = trim("exclusion_type").ilike("exclusi%n de periodo marcado")
    return is_marked_period & (col("flag") == ACTIVE_FLAG)


def is_acceptance() -> Column:
    """Return whether an exclusion, active or not, accepts the readings in its period."""
    return col("exclusion_type").ilike("%aceptaci%n%")


def compute_purge_outcomes(validated: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return one row per reading and active purge period that covers it.

    The ``outcome`` is ``PROTECTED`` if any acceptance also covers the reading, even a withdrawn
    one, and ``TO_DELETE`` otherwise.
    """
    purge_exclusions = exclusions.filter(is_purging())
    periods = purge_exclusions.select("plant_id", "exclusion_id", "start_ts", "end_ts")
    matches = materialize(join_periods(validated.select(*_FACT_COLUMNS), periods))
    outcome = when(col("covered"), PROTECTED).otherwise(TO_DELETE)
    return with_covered_flag(matches, exclusions.filter(is_acceptance())).select(
        "reading_id", "exclusion_id", "plant_id", "ts", outcome.alias("outcome")
    )


def get_purge_periods(exclusions: DataFrame) -> DataFrame:
    """Return all periods that determine purge outcomes, with ``protects`` set for acceptances."""
    purge_periods, acceptance_periods = (
        exclusions.filter(predicate).select(
            "plant_id", "start_ts", "end_ts", lit(protects).alias("protects")
        )
        for predicate, protects in ((is_purging(), False), (is_acceptance(), True))
    )
    return purge_periods.union(acceptance_periods)


def find_periods_to_recheck(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Diff two ``get_purge_periods`` snapshots to find where retained readings may need purging.

    Returns added purge periods and removed acceptances. A period whose bounds changed counts as
    both removed and added.
    """
    added = current.filter("NOT protects").subtract(previous)
    removed = previous.filter("protects").subtract(current)
    return added.union(removed)


def drop_purged(readings: DataFrame, removals: DataFrame) -> DataFrame:
    """Drop the readings whose ``reading_id`` appears in ``removals``."""
    purged_ids = Lookup(removals.select("reading_id"), sparse=True)
    return purged_ids.join(readings, ["reading_id"], "left_anti").select(
        *readings.columns
    )


def apply_purge(validated: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop the readings that ``compute_purge_outcomes`` marks ``TO_DELETE``."""
    removals = compute_purge_outcomes(validated, exclusions).filter(
        col("outcome") == TO_DELETE
    )
    return drop_purged(validated, removals)


def summarize_exclusion_periods(
    exclusions: DataFrame, readings: DataFrame
) -> DataFrame:
    """Merge active exclusions into disjoint periods, with duration and distinct timestamp count."""
    exclusion_count = count("*").alias("exclusion_count")
    periods = merge_periods(
        filter_active_exclusions(exclusions),
        ["plant_id"],
        exclusion_count,
        tiebreak=["exclusion_id"],
    )
    covered_counts = (
        join_periods(readings.select(*_FACT_COLUMNS), periods.drop("exclusion_count"))
        .groupBy("plant_id", "start_ts")
        .agg(count_distinct("ts").alias("covered_times"))
    )
    seconds = integer_divide(micros_between(col("start_ts"), col("end_ts")), 1_000_000)
    return (
        periods.withColumn("duration_seconds", seconds)
        .join(covered_counts, ["plant_id", "start_ts"], "left")
        .fillna(0, "covered_times")
    )


def excluded_minutes(
    plants: DataFrame,
    readings: DataFrame,
    exclusions: DataFrame,
    minutes_per_sample: int = 1,
) -> DataFrame:
    """Compute each plant's minutes in active exclusions from its distinct reading timestamps."""
    counts = (
        with_covered_flag(
            readings.select(*_FACT_COLUMNS), filter_active_exclusions(exclusions)
        )
        .filter("covered")
        .groupBy("plant_id")
        .agg((count_distinct("ts") * minutes_per_sample).alias("excluded_minutes"))
    )
    return join_plant_metrics(plants, counts).fillna(0)


def excluded_today(
    plants: DataFrame, readings: DataFrame, exclusions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ``excluded_minutes`` for readings loaded between midnight and ``as_of``."""
    loaded_today = col("created_at").between(moment(midnight(as_of)), moment(as_of))
    return excluded_minutes(plants, readings.filter(loaded_today), exclusions)


def excluded_last_week(
    plants: DataFrame, readings: DataFrame, exclusions: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute excluded minutes, hours and days for readings measured in the last seven days."""
    in_last_week = col("ts").between(moment(as_of - timedelta(days=7)), moment(as_of))
    minutes = col("excluded_minutes")
    return excluded_minutes(
        plants, readings.filter(in_last_week), exclusions
    ).withColumns(
        {
            "excluded_hours": ratio(minutes, 60, "decimal(12,2)"),
            "excluded_days": ratio(minutes, 24 * 60, "decimal(12,2)"),
        }
    )
