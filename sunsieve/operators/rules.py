"""Match validation rules to sensors and find the values that violate them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    struct,
    when,
)

from sunsieve.functions.text import matches
from sunsieve.operators.catalog import SENSOR_KEY, explode_sensor_values
from sunsieve.operators.rule_files import RULE_KEY
from sunsieve.session import materialize


def _matched_by() -> Column:
    """Return how ``column_pattern`` matches ``column_name``, or null if it does not."""
    pattern = lower("column_pattern")
    name = lower("column_name")
    return when(name.contains(pattern), "substring").when(
        pattern.rlike("[*^]") & matches(name, pattern), "regex"
    )


def _match_sensors(patterns: DataFrame, catalog: DataFrame) -> DataFrame:
    return (
        patterns.join(catalog, "plant_id")
        .withColumn("matched_by", _matched_by())
        .filter(col("matched_by").isNotNull())
    )


def bind_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per active rule and matching sensor.

    Patterns match sensor names case-insensitively as a substring or, only if they contain ``*`` or
    ``^``, as a regular expression. They are evaluated once against the catalog, never per reading.
    """
    return _match_sensors(rules.filter("is_active"), catalog)


def violates_rule(rule_type: Column, config: Column, value: Column) -> Column:
    """Return whether a value violates a rule; never null. Nulls violate only ``not_null``."""
    is_out_of_range = (value < config["min"]) | (value > config["max"])
    is_allowed = array_contains(config["allowed_values"], value)
    return (
        when(rule_type == "range", coalesce(is_out_of_range, lit(False)))
        .when(rule_type == "not_null", value.isNull())
        .when(rule_type == "enum", ~coalesce(is_allowed, value.isNull()))
        .otherwise(False)
    )


def build_rule_checks(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the checks to run on readings: each bound rule's sensor, type and config."""
    columns = [*SENSOR_KEY, "column_name", "rule_id", "rule_type", "rule_config"]
    return bind_rules(rules, catalog).select(*columns)


def find_rule_failures(
    readings: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return one row per reading, rule and sensor whose ``value`` fails, before waivers apply."""
    return explode_sensor_values(readings, build_rule_checks(rules, catalog)).filter(
        violates_rule(col("rule_type"), col("rule_config"), col("value"))
    )


def rule_change_impact(
    readings: DataFrame,
    stored_rules: DataFrame,
    merged_rules: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Count failures before and after for each rule that ``merge_rules`` inserts or updates."""
    rule_state = struct("is_active", "rule_config")
    changes = materialize(
        merged_rules.filter(col("outcome") != "kept")
        .select(*RULE_KEY, rule_state.alias("after"))
        .join(
            stored_rules.select(*RULE_KEY, rule_state.alias("before")), RULE_KEY, "left"
        )
    )
    checks = _match_sensors(changes, catalog).select(*changes.columns, "sensor_pos")
    fails_before, fails_after = (
        col(name)["is_active"].eqNullSafe(True)
        & violates_rule(col("rule_type"), col(name)["rule_config"], col("value"))
        for name in ("before", "after")
    )
    counts = (
        explode_sensor_values(readings, checks)
        .filter(fails_before | fails_after)
        .groupBy(*RULE_KEY)
        .agg(
            count_if(fails_before).alias("failures_before"),
            count_if(fails_after).alias("failures_after"),
            count_if(fails_after & ~fails_before).alias("newly_failing"),
            count_if(fails_before & ~fails_after).alias("newly_passing"),
        )
    )
    return changes.select(*RULE_KEY).join(counts, RULE_KEY, "left").fillna(0)


def unchecked_sensors(
    validated: DataFrame, rules: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return sensors with no rule that can fail, with statistics on their accepted values."""
    has_bound = coalesce("rule_config.min", "rule_config.max").isNotNull()
    rule_type = col("rule_type")
    effective_rules = rules.filter(
        rule_type.isin("not_null", "enum") | ((rule_type == "range") & has_bound)
    )
    unchecked = catalog.join(
        bind_rules(effective_rules, catalog), SENSOR_KEY, "left_anti"
    )
    accepted_stats = (
        explode_sensor_values(validated, unchecked.select(*SENSOR_KEY))
        .groupBy(*SENSOR_KEY)
        .agg(
            count("value").alias("accepted_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return unchecked.join(accepted_stats, SENSOR_KEY, "left").fillna(
        0, "accepted_values"
    )
