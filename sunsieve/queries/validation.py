"""Queries for deduplicating readings and validating them against rules and waivers."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunsieve.operators import dedup, forms, rule_files, rules, severity, validation
from sunsieve.operators.validation import Rulebook
from sunsieve.plans import loading, validating
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.session import materialize
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import open_tables


def _pending_failures(tables: Tables) -> DataFrame:
    return validation.find_failures(tables["pending_readings"], Rulebook.stored(tables))


def quarantine_duplicates(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the readings quarantined because their plant and timestamp were already loaded."""
    outputs = create_scratch_warehouse(spark, folder).apply(
        loading.quarantine_duplicates, as_of
    )
    return outputs["duplicate_readings"].select(
        "reading_id", "plant_id", "ts", "sensor_values", "kept_id"
    )


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate readings by plant and timestamp, keeping the first one loaded."""
    readings = open_tables(spark, folder)["raw_readings"]
    return dedup.deduplicate_readings(
        readings.select("reading_id", "plant_id", "ts", "sensor_values")
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find conflicting duplicates, where keeping the first reading discards a different value."""
    tables = open_tables(spark, folder)
    return dedup.duplicate_conflicts(tables["raw_readings"], tables["sensor_catalog"])


def classify_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending reading's severity on failure (error or alarm) and its basis."""
    tables = open_tables(spark, folder)
    return severity.with_severity(
        tables["pending_readings"], tables["sensor_catalog"], tables["plants"]
    ).select("reading_id", "plant_id", "ghi_values", "basis", "severity")


def rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return all failed checks for pending readings, before waivers are applied."""
    tables = open_tables(spark, folder)
    failures = rules.find_rule_failures(
        tables["pending_readings"], tables["validation_rules"], tables["sensor_catalog"]
    )
    value = col("value").alias("sensor_value")
    return failures.select(
        "reading_id", "rule_id", "sensor_pos", "plant_id", "rule_type", value
    )


def violation_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return unwaived failures for pending readings, with severity based on daylight."""
    return validation.violation_records(_pending_failures(open_tables(spark, folder)))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each plant's pending readings by outcome and their failures by waiver."""
    tables = open_tables(spark, folder)
    return validation.validation_summary(
        tables["pending_readings"], Rulebook.stored(tables)
    )


def validate_pending_readings(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Validate pending readings and return the verdict and new status stored for each."""
    outputs = create_scratch_warehouse(spark, folder).apply(
        validating.validate_pending, as_of
    )
    status = col("row_status").alias("raw_status")
    return outputs["raw_readings"].select(
        "reading_id", "plant_id", "ts", "verdict", status, "violations", "waived"
    )


def failing_sensors_by_daylight(spark: SparkSession, folder: str) -> DataFrame:
    """Report failing sensors in deduplicated pending data and how often they fail in daylight."""
    tables = open_tables(spark, folder)
    deduped = dedup.deduplicate_readings(
        _pending_failures(tables), among=tables["raw_readings"]
    )
    return validation.failing_sensors(deduped)


def revalidate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find processed readings whose status would change under the current rule files and forms."""
    tables = open_tables(spark, folder)
    rulebook = Rulebook.stored(tables)
    submitted_forms = forms.normalize_forms(tables["exclusion_forms"])
    synced_rulebook = replace(
        rulebook,
        rules=materialize(rule_files.merge_rules(rulebook.rules, rulebook.plants)),
        exclusions=materialize(
            forms.merge_exclusions(rulebook.exclusions, submitted_forms)
        ),
    )
    return validation.status_changes(tables["checked_readings"], synced_rulebook)
