"""Micro-batch handlers for readings and forms; see ``StreamRunner.start``.

State is stored in warehouse tables with no watermark, because logger data can arrive weeks late
and must not be dropped. ``plans.validating.validate_readings`` also works as a handler without
changes, and reloads the stored rules for every batch. See also ``stateful``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sunsieve.operators.dedup import (
    is_duplicate,
    prefer_archived,
    with_kept_id,
    with_ts_date,
)
from sunsieve.operators.forms import normalize_forms
from sunsieve.operators.validation import Policy, Rulebook, hourly_violations
from sunsieve.plans.memory import resent_times
from sunsieve.plans.syncing import revise_exclusions
from sunsieve.session import materialize
from sunsieve.sources.warehouse import Step


def deduplicate_readings(step: Step, readings: DataFrame) -> None:
    """Keep the first reading per plant and timestamp, and quarantine later duplicates.

    Readings are also deduplicated against the archive. Output is clustered by date and sorted by
    timestamp so that later batches can skip most of the data.
    """
    flagged_df = with_kept_id(
        readings, step.tables["raw_readings"], resent_times(step, readings)
    )
    resolved_df = step.stamped(prefer_archived(flagged_df), "detected_at")
    rebalanced_df = with_ts_date(resolved_df).hint("rebalance", "ts_date")
    should_quarantine = is_duplicate() | col("resent")
    step.split(
        rebalanced_df,
        should_quarantine,
        "duplicate_readings",
        "raw_readings",
        order=["ts"],
    )
    step.attach("duplicate_readings")
    step.attach("raw_readings")


def _add_hourly_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    group_keys = ["plant_id", "hour_start"]
    sum_exprs = [F.sum(name).alias(name) for name in new_df.drop(*group_keys).columns]
    return existing_df.unionByName(new_df).groupBy(*group_keys).agg(*sum_exprs)


def count_hourly_violations(
    step: Step, readings: DataFrame, policy: Policy = Policy()
) -> None:
    """Validate readings and update the running violation counts for each event-time hour."""
    new_df = materialize(
        hourly_violations(readings, Rulebook.stored(step.tables, policy))
    )
    existing_df = step.current("hourly_violations", new_df)
    step.revise("hourly_violations", _add_hourly_counts(existing_df, new_df))


def apply_submitted_forms(step: Step, forms: DataFrame) -> None:
    """Upsert valid forms into the exclusions and record each one in ``applied_forms``."""
    revise_exclusions(step, step.append("applied_forms", normalize_forms(forms)))
