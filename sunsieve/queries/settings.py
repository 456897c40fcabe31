"""Queries over user configuration: plants, rule files and rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import catalog, rule_files, rules, severity
from sunsieve.plans import syncing
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.warehouse import open_tables


def load_plant_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Load the plants, filling in missing names, codes and recipient lists."""
    return catalog.build_plant_registry(open_tables(spark, folder)["plants"])


def resolve_ghi_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the global horizontal irradiance (GHI) sensors used to detect daylight."""
    tables = open_tables(spark, folder)
    return severity.select_ghi_sensors(tables["sensor_catalog"], tables["plants"])


def parse_rule_files(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Parse valid rule files into one typed rule per entry. Report invalid files separately."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.apply(syncing.report_rule_files, as_of)
    return rule_files.parse_rule_files(warehouse.tables["plants"]).select(
        "plant_id",
        "entry_no",
        "column_pattern",
        "rule_type",
        *rule_files.rule_settings()
    )


def invalid_rule_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plants whose rule file is invalid and will be ignored, with the reason."""
    return rule_files.invalid_rule_files(open_tables(spark, folder)["plants"])


def sync_rules(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the rule files into the stored rules and return each rule with its merge outcome."""
    merged = create_scratch_warehouse(spark, folder).apply(syncing.sync_rules, as_of)[
        "validation_rules"
    ]
    return merged.select(
        *rule_files.RULE_KEY, "stored_id", *rule_files.rule_settings(), "outcome"
    )


def bind_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sensors matched by each active rule's pattern, with the match type."""
    tables = open_tables(spark, folder)
    return rules.bind_rules(
        tables["validation_rules"], tables["sensor_catalog"]
    ).select(
        "rule_id", "sensor_pos", "plant_id", "column_name", "rule_type", "matched_by"
    )


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the checks that would newly fail or pass if each edited or new rule were applied."""
    tables = open_tables(spark, folder)
    stored_rules = tables["validation_rules"]
    merged_rules = rule_files.merge_rules(stored_rules, tables["plants"])
    return rules.rule_change_impact(
        tables["raw_readings"], stored_rules, merged_rules, tables["sensor_catalog"]
    )


def unchecked_sensors(spark: SparkSession, folder: str) -> DataFrame:
    """Report sensors with no effective rule and the values accepted from them unchecked."""
    tables = open_tables(spark, folder)
    return rules.unchecked_sensors(
        tables["validated_readings"],
        tables["validation_rules"],
        tables["sensor_catalog"],
    )
