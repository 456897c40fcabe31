"""Schemas for all tables. Timestamps are in the plant's local time."""

from dataclasses import dataclass

from sunsieve.functions.numbers import SENSOR_TYPE

POWER_TYPE = "decimal(12,2)"


@dataclass(frozen=True)
class Table:
    """A table definition: schema, optional sequential ID column, and row filter applied on read.

    If ``dated_by`` is set, files are partitioned by that column's date. If ``key`` is set, rows
    can be upserted on that key.
    """

    schema: str
    id_column: str | None = None
    row_filter: str = "true"
    dated_by: str | None = None
    key: tuple[str, ...] = ()


# High-water marks: the last reading IDs counted, deduplicated, sampled for cadence, and archived.
INVENTORY_MARK = "inventoried_reading_id"
DEDUP_MARK = "deduplicated_reading_id"
SAMPLED_MARK = "sampled_reading_id"
ARCHIVED_MARK = "archived_reading_id"

TRUSTED, LATER_COPY = "trusted", "later_copy"

_PLANT_KEY = ("plant_id",)
READING_SCHEMA = (
    f"reading_id bigint, plant_id bigint, ts timestamp_ntz, sensor_values array<{SENSOR_TYPE}>, "
    "row_status string, created_at timestamp_ntz, processed_at timestamp_ntz"
)
# Adds lineage and validation result columns, which are null for imported readings.
# ``ts_date`` enables data skipping: Spark can skip Parquet files on date, but not timestamp_ntz.
_STORED_READING_SCHEMA = (
    f"{READING_SCHEMA}, ts_date date, file_path string, line_no bigint, "
    "verdict string, violations bigint, waived bigint, severity string"
)
# ``reading_id`` is set only for archived readings that were previously stored in this warehouse.
_ARCHIVED_READING_SCHEMA = (
    "archived_id bigint, plant_id bigint, archive_date date, ts timestamp_ntz, "
    f"sensor_values array<{SENSOR_TYPE}>, reading_id bigint"
)
_CONSOLIDATED_READING_SCHEMA = (
    "plant_id bigint, ts timestamp_ntz, archive_date date, source_id bigint, "
    f"sensor_values array<{SENSOR_TYPE}>, later_copies bigint, reading_id bigint, "
    "validated boolean, standing string, first struct<archive_date: date, source_id: bigint>"
)
_ARCHIVE_SCHEMA = "plant_id bigint, archive_date date, is_expired boolean"
_FOLDER_OWNER_SCHEMA = "folder string, plant_id bigint, folder_verdict string"
_DIGEST_SCHEMA = "plant_id bigint, stamp string, digest string"
_RUN_METRICS_SCHEMA = (
    "error_count bigint, alarm_count bigint, cadence string, excluded_minutes bigint"
)
_RUN_STATE_SCHEMA = (
    "run_id bigint, plant_id bigint, run_number bigint, run_status string, "
    f"last_active timestamp_ntz, {_RUN_METRICS_SCHEMA}, observation string, last_active_run bigint"
)
_FILE_PROBLEM_SCHEMA = (
    "plant_id bigint, file_path string, verdict string, description string"
)
_FILE_VERDICT_SCHEMA = f"{_FILE_PROBLEM_SCHEMA}, data_lines bigint, clean_rows bigint, created_at timestamp_ntz"

# Input tables: fleet configuration and state from previous runs.
INPUT_TABLES = {
    "plants": Table(
        "plant_id bigint, plant_name string, plant_code string, emails array<string>, "
        "ghi_pattern string, rules_json string",
        key=_PLANT_KEY,
    ),
    "sensor_catalog": Table("plant_id bigint, sensor_pos bigint, column_name string"),
    "landing_files": Table(
        "file_id bigint, plant_id bigint, file_path string, arrived_at timestamp_ntz, "
        "file_bytes binary"
    ),
    "file_ledger": Table("plant_id bigint, entry string"),
    "raw_readings": Table(_STORED_READING_SCHEMA, "reading_id", dated_by="ts"),
    "validation_rules": Table(
        "rule_id bigint, plant_id bigint, column_pattern string, rule_type string, "
        f"rule_config struct<min: {SENSOR_TYPE}, max: {SENSOR_TYPE}, "
        f"allowed_values: array<{SENSOR_TYPE}>>, error_message string, is_active boolean",
        "rule_id",
        key=("plant_id", "column_pattern", "rule_type"),
    ),
    "violation_log": Table(
        "violation_id bigint, plant_id bigint, reading_id bigint, rule_id bigint, "
        "column_name string, offending_value string, severity string, created_at timestamp_ntz",
        "violation_id",
    ),
    "exclusions": Table(
        "exclusion_id bigint, plant_id bigint, form_ts timestamp_ntz, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, exclusion_type string, flag int, reason string, remark string, "
        f"peak_kw {POWER_TYPE}, variable_names array<string>",
        "exclusion_id",
        key=("plant_id", "form_ts"),
    ),
    "exclusion_forms": Table(
        "plant_id bigint, sheet_row bigint, submitted string, start_date string, "
        "start_time string, end_date string, end_time string, variables_text string, "
        "peak_text string, flag_text string, "
        "other_answers array<struct<question: string, answer: string>>",
        key=_PLANT_KEY,
    ),
    "form_exports": Table("plant_id bigint, file_bytes binary", key=_PLANT_KEY),
    "load_control": Table(
        "plant_id bigint, inventory_date date, first_ts timestamp_ntz, last_ts timestamp_ntz, "
        "row_total bigint, last_updated timestamp_ntz",
        key=("plant_id", "inventory_date"),
    ),
    "run_log": Table(
        f"run_id bigint, plant_id bigint, run_at timestamp_ntz, files_count int, {_RUN_METRICS_SCHEMA}",
        "run_id",
    ),
    "plant_params": Table(
        f"param_id bigint, plant_id bigint, peak_kw {POWER_TYPE}, created_at timestamp_ntz"
    ),
    "archived_readings": Table(_ARCHIVED_READING_SCHEMA),
}

# ``raw_readings`` is stored as a pending queue plus history, so a run rewrites only the queue. Row
# filters let all three tables share the output files of a single validation pass.
READING_TABLES = {
    "pending_readings": Table(
        _STORED_READING_SCHEMA, "reading_id", "row_status = 'pending'"
    ),
    "checked_readings": Table(
        _STORED_READING_SCHEMA, "reading_id", "row_status != 'pending'"
    ),
    "validated_readings": Table(
        _STORED_READING_SCHEMA, "reading_id", "row_status = 'success'", "ts"
    ),
}

# Output tables written by the jobs.
OUTPUT_TABLES = {
    "file_verdicts": Table(_FILE_VERDICT_SCHEMA),
    "unrecorded_verdicts": Table(_FILE_VERDICT_SCHEMA),
    "dropped_lines": Table(
        "plant_id bigint, file_path string, line_no bigint, drop_reason string, ts timestamp_ntz, "
        "cells array<string>, created_at timestamp_ntz"
    ),
    "folder_errors": Table(
        "folder string, verdict string, files bigint, created_at timestamp_ntz"
    ),
    "sheet_verdicts": Table(
        "plant_id bigint, verdict string, problem string, created_at timestamp_ntz",
        key=_PLANT_KEY,
    ),
    "rule_file_errors": Table(
        "plant_id bigint, problem string, created_at timestamp_ntz"
    ),
    # ``resent`` marks already archived timestamps. Otherwise, ``kept_id`` is the retained reading.
    "duplicate_readings": Table(
        f"{_STORED_READING_SCHEMA}, kept_id bigint, resent boolean, detected_at timestamp_ntz"
    ),
    "purge_log": Table(
        "plant_id bigint, exclusion_id bigint, reading_id bigint, operation string, "
        "created_at timestamp_ntz"
    ),
    "applied_forms": Table("plant_id bigint, sheet_row bigint, form_ts timestamp_ntz"),
    "run_history": Table(_RUN_STATE_SCHEMA),
    "latest_runs": Table(_RUN_STATE_SCHEMA, key=_PLANT_KEY),
    "recent_times": Table(
        "plant_id bigint, samples int, gap_seconds bigint, times array<timestamp_ntz>",
        key=_PLANT_KEY,
    ),
    "report_manifest": Table(
        "plant_id bigint, report string, section_name string, report_date date, "
        "row_total bigint, folder string, created_at timestamp_ntz"
    ),
    "chart_data": Table(
        "plant_id bigint, severity string, column_name string, sensor_no bigint, "
        "violations bigint, share_pct decimal(4,1), created_at timestamp_ntz"
    ),
    "outbox": Table(
        "plant_id bigint, plant_name string, emails array<string>, run_status string, "
        "errors bigint, alarms bigint, validated bigint, days_loaded bigint, "
        "coverage_pct decimal(5,2), file_errors bigint, report_folder string, "
        "created_at timestamp_ntz"
    ),
    "outbox_rejected_files": Table(f"{_FILE_PROBLEM_SCHEMA}, created_at timestamp_ntz"),
    "outbox_error_previews": Table(
        "violation_id bigint, plant_id bigint, row_no bigint, ts timestamp_ntz, severity string, "
        "column_name string, value_preview string, created_at timestamp_ntz"
    ),
    "fleet_audits": Table(
        "plant_id bigint, run_status string, badge string, errors bigint, alarms bigint, "
        "validated bigint, cadence string, excluded_minutes bigint, complete_days int, "
        "gap_days int, coverage_pct decimal(5,2), band string, report_folder string, "
        "created_at timestamp_ntz"
    ),
    "hourly_averages": Table(
        "plant_id bigint, hour_start timestamp_ntz, sensor_pos bigint, value_count bigint, "
        f"mean_value double, min_value {SENSOR_TYPE}, max_value {SENSOR_TYPE}"
    ),
    "hourly_violations": Table(
        "plant_id bigint, hour_start timestamp_ntz, readings bigint, rejected_readings bigint, "
        "errors bigint, alarms bigint",
        key=("plant_id", "hour_start"),
    ),
}

# Archive tables: snapshots, an index of their timestamps, and the consolidated history.
ARCHIVE_TABLES = {
    "snapshots": Table("plant_id bigint, archived_at timestamp_ntz, folder string"),
    "expired_snapshots": Table(
        "plant_id bigint, archived_at timestamp_ntz, folder string"
    ),
    "archived_readings": INPUT_TABLES["archived_readings"],
    "unindexed_archives": Table(_ARCHIVED_READING_SCHEMA),
    "unfolded_archives": Table(_ARCHIVED_READING_SCHEMA),
    "seen_times": Table(
        "plant_id bigint, slot timestamp_ntz, minutes bigint", dated_by="slot"
    ),
    "folded_readings": Table(_CONSOLIDATED_READING_SCHEMA, dated_by="ts"),
    "reading_history": Table(
        _CONSOLIDATED_READING_SCHEMA, row_filter=f"standing = '{TRUSTED}'"
    ),
    "history_quarantine": Table(
        _CONSOLIDATED_READING_SCHEMA, row_filter=f"standing = '{LATER_COPY}'"
    ),
    "history_purge_log": Table(
        "plant_id bigint, ts timestamp_ntz, source_id bigint, exclusion_id bigint, "
        "operation string, created_at timestamp_ntz",
        dated_by="ts",
    ),
    "folded_exclusions": Table(
        "exclusion_id bigint, plant_id bigint, form_ts timestamp_ntz, start_ts timestamp_ntz, "
        "end_ts timestamp_ntz, exclusion_type string, flag int",
        key=("plant_id", "form_ts"),
    ),
    "all_archives": Table(_ARCHIVE_SCHEMA),
    "expired_archives": Table(_ARCHIVE_SCHEMA, row_filter="is_expired"),
}

# Caches that let jobs skip completed work. Clearing all of them only causes recomputation.
CACHE_TABLES = {
    "rule_file_digests": Table(_DIGEST_SCHEMA, key=_PLANT_KEY),
    "sheet_digests": Table(_DIGEST_SCHEMA, key=_PLANT_KEY),
    "folder_cursors": Table(
        f"{_FOLDER_OWNER_SCHEMA}, stamp string, last_name string, checksum bigint",
        key=("folder",),
    ),
    "waiting_files": Table(f"{_FOLDER_OWNER_SCHEMA}, file_path string, stamp string"),
    "purged_periods": Table(
        "plant_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, protects boolean"
    ),
}

# Daily row counts each stream has added to the inventory. Must stay in sync with the stream state.
STREAM_TABLES = {
    "streamed_days": Table(
        "plant_id bigint, inventory_date date, stream string, row_total bigint",
        key=("plant_id", "inventory_date", "stream"),
    )
}

TABLES = (
    INPUT_TABLES
    | READING_TABLES
    | OUTPUT_TABLES
    | ARCHIVE_TABLES
    | CACHE_TABLES
    | STREAM_TABLES
)

# A write to one of these tables is registered with all of its backing tables, which share files.
BACKING_TABLES = {
    "raw_readings": list(READING_TABLES),
    "archived_readings": [
        "archived_readings",
        "unindexed_archives",
        "unfolded_archives",
    ],
    "folded_readings": ["folded_readings", "reading_history", "history_quarantine"],
    "all_archives": ["all_archives", "expired_archives"],
}
