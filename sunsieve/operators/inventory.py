"""Inventory of loaded days and the coverage metrics derived from it."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from sunsieve.functions.numbers import ratio
from sunsieve.functions.times import moment, time_of_day
from sunsieve.operators.catalog import join_plant_metrics

INVENTORY_KEY = ["plant_id", "inventory_date"]
# A day is complete if its readings span these times.
SOLAR_DAY = (timedelta(hours=5), timedelta(hours=19))
# Maximum incomplete days per year for each band; anything higher is red.
BAND_LIMITS = {"green": 6, "amber": 10}


def day_totals() -> list[Column]:
    """Return aggregate expressions for the first timestamp, last timestamp and row count."""
    first_ts = F.min("ts").alias("first_ts")
    last_ts = F.max("ts").alias("last_ts")
    return [first_ts, last_ts, count("*").alias("row_total")]


def daily_inventory(readings: DataFrame) -> DataFrame:
    """Compute ``day_totals`` per plant and measurement date."""
    day = col("ts").cast("date").alias("inventory_date")
    return readings.groupBy("plant_id", day).agg(*day_totals())


def merge_inventory(
    inventory: DataFrame, loaded_days: DataFrame, as_of: datetime
) -> DataFrame:
    """Merge in a new load's ``daily_inventory``, setting ``last_updated`` on the affected days."""
    updates = loaded_days.withColumn("touched_at", moment(as_of))
    return (
        inventory.unionByName(updates, allowMissingColumns=True)
        .groupBy(*INVENTORY_KEY)
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_total").alias("row_total"),
            coalesce(F.max("touched_at"), F.max("last_updated")).alias("last_updated"),
        )
    )


def reconcile_inventory(inventory: DataFrame, readings: DataFrame) -> DataFrame:
    """Return a ``finding`` for each day with readings whose inventory count is wrong or missing."""
    stored_count = col("stored_rows")
    inventory_count = col("inventory_rows")
    finding = (
        when(inventory_count.isNull(), "unlisted")
        .when(inventory_count > stored_count, "inventory_higher")
        .when(inventory_count < stored_count, "inventory_lower")
    )
    totals = inventory.select(*INVENTORY_KEY, col("row_total").alias("inventory_rows"))
    return (
        daily_inventory(readings)
        .select(*INVENTORY_KEY, col("row_total").alias("stored_rows"))
        .join(totals, INVENTORY_KEY, "left")
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def find_missing_days(inventory: DataFrame, as_of: datetime) -> DataFrame:
    """Return the dates with no loaded data, from each plant's first loaded day through today."""
    tomorrow = lit(as_of.date() + timedelta(days=1))
    # The inventory has one row per plant and day, so window partitions stay small.
    next_loaded_date = lead("inventory_date").over(
        Window.partitionBy("plant_id").orderBy("inventory_date")
    )
    return (
        inventory.filter(col("inventory_date") < tomorrow)
        .select(
            "plant_id",
            date_add("inventory_date", 1).alias("since"),
            date_sub(coalesce(next_loaded_date, tomorrow), 1).alias("until"),
        )
        .filter(col("since") <= col("until"))
        .select("plant_id", explode(sequence("since", "until")).alias("missing_date"))
    )


def annual_coverage(
    plants: DataFrame, inventory: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each plant's year-to-date ``loaded_days`` out of ``target_days``, excluding today."""
    today = as_of.date()
    year_start = date(as_of.year, 1, 1)
    elapsed_days = (today - year_start).days
    loaded_counts = (
        inventory.filter(
            (col("inventory_date") >= year_start) & (col("inventory_date") < today)
        )
        .groupBy("plant_id")
        .agg(count("*").cast("int").alias("loaded_days"))
    )
    return (
        join_plant_metrics(plants, loaded_counts)
        .fillna(0)
        .withColumn("target_days", lit(elapsed_days))
        .withColumn(
            "coverage_pct",
            ratio(col("loaded_days") * 100, elapsed_days, "decimal(5,2)"),
        )
    )


def coverage_band(gap_days: Column) -> Column:
    """Classify a count of incomplete days as green, amber or red."""
    bands = (when(gap_days <= limit, band) for band, limit in BAND_LIMITS.items())
    return coalesce(*bands, lit("red"))


def complete_day_coverage(
    plants: DataFrame, inventory: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute ``annual_coverage`` for days that span ``SOLAR_DAY``, with the gap and its band."""
    day_start, day_end = SOLAR_DAY
    complete_days = inventory.filter(
        (time_of_day(col("first_ts")) <= day_start)
        & (time_of_day(col("last_ts")) >= day_end)
    )
    gap_days = col("target_days") - col("loaded_days")
    return annual_coverage(plants, complete_days, as_of).select(
        "plant_id",
        col("loaded_days").alias("complete_days"),
        col("target_days").alias("elapsed_days"),
        gap_days.alias("gap_days"),
        "coverage_pct",
        coverage_band(gap_days).alias("band"),
    )
