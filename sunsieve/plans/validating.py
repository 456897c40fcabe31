"""Steps that validate readings and purge those in excluded periods."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from sunsieve.functions.times import moment
from sunsieve.operators.dedup import deduplicate_readings
from sunsieve.operators.exclusions import (
    TO_DELETE,
    get_purge_periods,
    is_purging,
    compute_purge_outcomes,
    find_periods_to_recheck,
    apply_purge,
    drop_purged,
)
from sunsieve.operators.ordering import with_new_id
from sunsieve.operators.periods import Dates
from sunsieve.operators.sensor_health import hourly_averages
from sunsieve.operators.severity import with_severity
from sunsieve.operators.validation import (
    Policy,
    Rulebook,
    check_readings,
    violation_records,
    with_verdicts,
)
from sunsieve.session import run_concurrently
from sunsieve.sources.tables import Tables, compute_version
from sunsieve.sources.warehouse import Outputs, Step

PURGE_OPERATION = "DELETE_RANGE"

# State of the last incremental purge: validated folder count, folder version and exclusion version.
_N_PURGED_MARK = "purged_folder_count"
_PURGED_MARK = "purged_folders"
_PERIODS_MARK = "purged_exclusions"


def store_verdicts(
    step: Step, readings: DataFrame, findings: DataFrame, gather_dates: bool = False
) -> None:
    """Store readings with the verdicts derived from ``findings``, and log the violations.

    The readings are written once. Depending on their new status, the same files back the checked
    readings, the validated table, and the queue of readings still waiting for a rule. For
    ``gather_dates``, see ``Step.keep``.
    """
    findings = step.keep("findings", findings)

    def store_readings() -> None:
        processed_at = when(col("row_status") != "pending", moment(step.as_of))
        results = with_verdicts(readings, findings)
        step.append(
            "raw_readings",
            results.withColumn("processed_at", processed_at),
            gather_dates,
        )

    def store_violations() -> None:
        keys = ["reading_id", "rule_id", "sensor_pos"]
        violations = violation_records(findings.filter("has_rules"))
        violations = with_new_id(violations, step.last_id("violation_log"), keys)
        violations = violations.withColumnRenamed("new_id", "violation_id")
        step.append("violation_log", step.stamped(violations))

    run_concurrently(step.spark, store_readings, store_violations)


def validate_readings(
    step: Step, readings: DataFrame, policy: Policy = Policy()
) -> None:
    """Validate readings against the stored rules, then store them and their violations."""
    store_verdicts(
        step, readings, check_readings(readings, Rulebook.stored(step.tables, policy))
    )


def validate_pending(
    step: Step, policy: Policy = Policy(), grade_all: bool = False
) -> None:
    """Validate the pending readings without scanning those already checked.

    With ``grade_all``, every reading is stored with its ``severity``, even if it passes all checks.
    """
    tables = step.tables
    pending = tables["pending_readings"]
    if grade_all:
        pending = with_severity(
            pending, tables["sensor_catalog"], tables["plants"], policy.daylight
        )
    validate_readings(step, pending, policy)
    step.attach("pending_readings", "raw_readings", replace=True)


def _find_folders_to_purge(tables: Tables, skip: int = 0) -> list[str]:
    purge_dates = Dates(tables["exclusions"].filter(is_purging()))
    return tables.divide("validated_readings", purge_dates, skip)[0]


def _purge_folders(step: Step, folders: list[str], skip: int = 0) -> None:
    """Purge the given folders of the validated table; none may be among its ``skip`` oldest."""
    tables = step.tables
    candidates = tables.read("validated_readings", folders)
    outcomes = step.stamped(compute_purge_outcomes(candidates, tables["exclusions"]))
    is_removed = col("outcome") == TO_DELETE
    log_entries = outcomes.withColumn("operation", when(is_removed, PURGE_OPERATION))
    removed, _ = step.split(log_entries, is_removed, "purge_log", "protected")
    if dates := Dates.of(removed):
        step.attach("purge_log")
        remaining = drop_purged(
            tables.on_dates("validated_readings", dates, skip), removed
        )
        step.replace_dates("validated_readings", dates, remaining, skip=skip)


def purge_excluded(step: Step) -> None:
    """Delete and log validated readings in periods excluded after validation; keep raw readings.

    Only dates that overlap those periods are read, and only dates with deletions are rewritten.
    Adopted files are partitioned by date on the first deletion.
    """
    _purge_folders(step, _find_folders_to_purge(step.tables))


def _purged_folder_count(step: Step) -> int:
    """Return how many of the oldest validated folders the last purge covered, or 0 if changed."""
    count = step.marks.get(_N_PURGED_MARK, 0)
    paths = step.tables.paths.get("validated_readings")
    return (
        count
        if paths and step.marks.get(_PURGED_MARK) == compute_version(paths[:count])
        else 0
    )


def _refresh_purge_periods(step: Step) -> Dates | None:
    """Store the current purge periods, and return the dates on which they became stricter."""
    tables = step.tables
    table_names = ("exclusions", "purged_periods")
    if step.marks.get(_PERIODS_MARK) == tables.version(*table_names):
        return None
    previous = tables["purged_periods"]
    current = step.replace("purged_periods", get_purge_periods(tables["exclusions"]))
    step.marks[_PERIODS_MARK] = tables.version(*table_names)
    return Dates(find_periods_to_recheck(previous, current))


def purge_changes(step: Step) -> None:
    """Purge incrementally, leaving the tables in the same state as ``purge_excluded``.

    In a large fleet every date overlaps some purge period, so date pruning alone saves nothing.
    Readings retained by the last incremental purge are reread only on the dates returned by
    ``find_periods_to_recheck``. If there are none, only newly validated folders are read or
    rewritten. If another job rewrote the validated table, all of it is treated as new.
    """
    tables = step.tables
    n_purged = _purged_folder_count(step)
    recheck_dates = _refresh_purge_periods(step)
    has_new_folders = n_purged < len(tables.paths.get("validated_readings", []))
    folders = _find_folders_to_purge(tables, n_purged) if has_new_folders else []
    if recheck_dates and n_purged:
        _purge_folders(
            step,
            sorted({*folders, *tables.divide("validated_readings", recheck_dates)[0]}),
        )
    elif folders:
        _purge_folders(step, folders, n_purged)
    paths = tables.paths.get("validated_readings", [])
    step.marks.update(
        {_N_PURGED_MARK: len(paths), _PURGED_MARK: compute_version(paths)}
    )


def build_purge_report(outputs: Outputs) -> DataFrame:
    """Return the readings a ``purge_excluded`` step deleted or protected, with their exclusions."""
    return (
        outputs["purge_log"]
        .unionByName(outputs["protected"])
        .drop("operation", "created_at")
    )


def get_trusted_readings(tables: Tables) -> DataFrame:
    """Return the validated readings, excluding duplicates and those purged by an exclusion."""
    remaining = apply_purge(tables["validated_readings"], tables["exclusions"])
    return deduplicate_readings(remaining, among=tables["raw_readings"])


def publish_hourly_averages(step: Step) -> None:
    """Store hourly averages of the readings returned by ``get_trusted_readings``."""
    averages = hourly_averages(
        get_trusted_readings(step.tables), step.tables["sensor_catalog"]
    )
    step.replace("hourly_averages", averages)
