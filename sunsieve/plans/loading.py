"""Steps that ingest new files and readings into the warehouse."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, every, lit, when

from sunsieve.operators.catalog import infer_catalogs
from sunsieve.operators.dedup import (
    PLANT_TIME_KEY,
    is_duplicate,
    prune_to_arrival_dates,
    repeated_times,
    prefer_archived,
    with_ts_date,
)
from sunsieve.operators.exclusions import drop_purged
from sunsieve.operators.ingest import SensorExports
from sunsieve.operators.inventory import daily_inventory, merge_inventory
from sunsieve.operators.ledger import build_new_entries, find_unmatched_folders
from sunsieve.plans.discovery import IncrementalListing, find_unloaded_files
from sunsieve.plans.memory import resent_times
from sunsieve.session import materialize, run_concurrently
from sunsieve.sources.landing import Landing, LandingFolders
from sunsieve.sources.schemas import ARCHIVED_MARK, DEDUP_MARK, INVENTORY_MARK
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import Step, VerificationError


def open_exports(tables: Tables, landing: Landing) -> SensorExports:
    """Read all files in the landing zone that have not been loaded yet."""
    return SensorExports(
        landing, find_unloaded_files(tables, landing.files()), tables["sensor_catalog"]
    )


def onboard_plants(step: Step, landing: Landing) -> None:
    """Infer a sensor catalog from a CSV header for each plant that has none."""
    new_plants = step.tables["plants"].join(
        step.tables["sensor_catalog"], "plant_id", "left_anti"
    )
    step.append("sensor_catalog", infer_catalogs(landing, new_plants))


def _store_verdicts(step: Step, exports: SensorExports, min_rows: int) -> DataFrame:
    verdicts = step.append("file_verdicts", step.stamped(exports.verdicts(min_rows)))
    step.attach("unrecorded_verdicts", "file_verdicts")
    return verdicts


def _store_lines(step: Step, exports: SensorExports, verdicts: DataFrame) -> None:
    lines = step.stamped(exports.lines(verdicts, step.last_id("raw_readings")))
    lines = with_ts_date(lines).withColumn("row_status", lit("pending"))
    step.split(
        lines, col("drop_reason").isNotNull(), "dropped_lines", "pending_readings"
    )
    step.attach("dropped_lines")
    step.attach("pending_readings")


def load_files(
    step: Step, landing: Landing, min_rows: int = 0, watched: DataFrame | None = None
) -> None:
    """Store a verdict for each new file, and load the rows of accepted files as pending readings.

    For landing folders, new files come from an ``IncrementalListing``. Lines missing a timestamp or
    a value go to ``dropped_lines``, and folders not matched to exactly one plant to
    ``folder_errors``. Verdicts are also staged in ``unrecorded_verdicts`` for the next recorded run.
    """
    if not isinstance(landing, LandingFolders):
        exports = open_exports(step.tables, landing)
        _store_lines(step, exports, _store_verdicts(step, exports, min_rows))
        return
    listing, _ = run_concurrently(
        step.spark,
        partial(IncrementalListing, step, landing, watched),
        partial(step.last_id, "raw_readings"),
    )

    def load_matched_files() -> None:
        if not listing.n_owned:
            listing.store_waiting(step.outputs["file_verdicts"])
            return
        matched_files = listing.due.dropna(subset="plant_id")
        exports = SensorExports(landing, matched_files, step.tables["sensor_catalog"])
        verdicts = _store_verdicts(step, exports, min_rows)
        store_lines = partial(_store_lines, step, exports, verdicts)
        run_concurrently(
            step.spark, store_lines, partial(listing.store_waiting, verdicts)
        )

    def store_folder_state() -> None:
        listing.store_cursors()
        if listing.n_strays:
            step.append(
                "folder_errors", step.stamped(find_unmatched_folders(listing.due))
            )

    run_concurrently(step.spark, load_matched_files, store_folder_state)


def commit_ledger(step: Step) -> None:
    """Record every accepted file in the ledger."""
    entries = build_new_entries(
        step.tables["file_ledger"], step.tables["file_verdicts"]
    )
    step.append("file_ledger", entries)


def add_to_inventory(step: Step, loaded_days: DataFrame) -> None:
    """Merge ``loaded_days`` into the inventory, upserting only the affected plant-day rows."""
    existing = step.current("load_control", loaded_days)
    step.revise("load_control", merge_inventory(existing, loaded_days, step.as_of))


def add_readings_to_inventory(step: Step, readings: DataFrame) -> None:
    """Add readings to the inventory counts by measurement date, including late-arriving data."""
    add_to_inventory(step, materialize(daily_inventory(readings)))


def update_inventory(step: Step, pending: DataFrame | None = None) -> None:
    """Count each ``pending`` reading in the inventory once, however long it stays pending."""
    readings = step.tables["pending_readings"] if pending is None else pending
    add_readings_to_inventory(step, readings.filter(_added_since(step, INVENTORY_MARK)))
    step.marks[INVENTORY_MARK] = step.last_id("raw_readings")


def _added_since(step: Step, watermark: str) -> Column:
    return (
        col("reading_id") > step.marks[watermark]
        if watermark in step.marks
        else lit(True)
    )


class _DuplicateTimes:
    """Duplicate or resent timestamps on the dates with new readings since the last deduplication.

    ``table`` names the smallest table containing all the duplicates, or is None if there are none.
    It is the pending queue unless the checked readings contain a duplicate, as adopted data can.
    """

    def __init__(self, step: Step):
        tables = step.tables
        is_added = _added_since(step, DEDUP_MARK)
        candidates = tables["raw_readings"]
        if DEDUP_MARK in step.marks:
            candidates = prune_to_arrival_dates(candidates, candidates.filter(is_added))
        # A reading restored from an archive does not count as resent.
        self._is_new = is_added & _added_since(step, ARCHIVED_MARK) & _is_pending()
        resent = resent_times(step, tables["pending_readings"].filter(self._is_new))
        last_checked = F.max(when(~_is_pending(), col("reading_id")))
        self._times, step.marks[DEDUP_MARK] = run_concurrently(
            step.spark,
            partial(
                repeated_times,
                candidates,
                last_checked.alias("last_checked"),
                resent=resent,
            ),
            partial(step.last_id, "raw_readings"),
        )
        keeps_checked = coalesce(col("last_checked") <= col("kept_id"), lit(True))
        n_keys, pending_only = self._times.rows.agg(
            count("*"), every(keeps_checked)
        ).first()
        self.table = (
            ("pending_readings" if pending_only else "raw_readings") if n_keys else None
        )

    def marked(self, readings: DataFrame, how: str = "left") -> DataFrame:
        """Add ``kept_id`` and ``resent``; an inner join keeps only readings at these timestamps."""
        joined = self._times.join(readings, PLANT_TIME_KEY, how).drop(
            "copies", "last_checked"
        )
        return prefer_archived(joined, self._is_new)


def _is_pending() -> Column:
    return col("row_status") == "pending"


def _is_duplicate_or_resent() -> Column:
    return is_duplicate() | col("resent")


def verify_quarantine(before: DataFrame, after: DataFrame, moved: DataFrame) -> None:
    """Raise ``VerificationError`` unless the ``moved`` count equals the number of rows removed."""
    n_before, n_after, n_moved = run_concurrently(
        moved.sparkSession, before.count, after.count, moved.count
    )
    if n_moved != n_before - n_after:
        raise VerificationError(
            f"{n_moved} readings quarantined, but {n_before - n_after} removed"
        )


def quarantine_duplicates(step: Step) -> None:
    """Quarantine duplicates by plant and timestamp, along with new readings that were resent.

    Only dates with readings added since the last run are scanned. The pending queue is rewritten
    only if there are duplicates, and the checked readings only if they contain one. Nothing is
    committed unless the removed and quarantined row counts match.
    """
    tables = step.tables
    duplicate_times = _DuplicateTimes(step)
    if duplicate_times.table is None:
        return
    before = tables[duplicate_times.table]
    validated = tables["validated_readings"]
    flagged = step.stamped(duplicate_times.marked(before), "detected_at")
    moved, remaining = step.split(
        flagged, _is_duplicate_or_resent(), "duplicate_readings", duplicate_times.table
    )
    verify_quarantine(before, remaining, moved)
    step.attach("duplicate_readings")
    step.attach(duplicate_times.table, replace=True)
    if duplicate_times.table == "raw_readings" and tables.has_files("purge_log"):
        step.replace(
            "validated_readings",
            duplicate_times.marked(validated).filter(~is_duplicate()),
        )


def _remove_checked(step: Step, moved: DataFrame) -> None:
    checked = step.tables["checked_readings"]
    validated = step.tables["validated_readings"]
    remaining = step.replace("checked_readings", drop_purged(checked, moved))
    verify_quarantine(checked, remaining, moved)
    if step.tables.has_files("purge_log"):
        step.replace("validated_readings", drop_purged(validated, moved))
    else:
        step.attach("validated_readings", "checked_readings", replace=True)


def quarantine_without_queue_rewrite(step: Step) -> DataFrame:
    """Like ``quarantine_duplicates``, for a step that will rewrite the pending queue anyway.

    The queue is left unchanged. Its duplicates are returned for the caller to filter out.
    """
    duplicate_times = _DuplicateTimes(step)
    if duplicate_times.table is None:
        return step.outputs["duplicate_readings"]
    duplicates = duplicate_times.marked(
        step.tables[duplicate_times.table], "inner"
    ).filter(_is_duplicate_or_resent())
    moved = step.append("duplicate_readings", step.stamped(duplicates, "detected_at"))
    if duplicate_times.table == "raw_readings":
        _remove_checked(step, moved.filter(~_is_pending()))
    return moved.filter(_is_pending())
