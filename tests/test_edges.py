"""Boundary cases for the queries, checked against hand-computed results."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from sunsieve.cli import discover_queries
from tests.small_plant import AS_OF, CATALOG, PLANT, RANGE_RULE, make_exclusion, reading
from tests.support import at, collect_sorted_rows, write_export

DAY = date(2024, 3, 19)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query on the small plant, with extra or overridden tables."""

    def run_query(query_name, *columns, **tables):
        export_dir = write_export(tmp_path, **PLANT | tables)
        return collect_sorted_rows(
            discover_queries()[query_name](spark, export_dir), *columns
        )

    return run_query


def make_violation_tables(*violations):
    """Build tables with one violation per (time, sensor, severity) and one reading per time."""
    times = list(dict.fromkeys(time for time, _, _ in violations))
    log_rows = [
        {
            "violation_id": violation_id,
            "reading_id": times.index(time),
            "created_at": AS_OF,
        }
        | {"column_name": name, "severity": severity}
        for violation_id, (time, name, severity) in enumerate(violations)
    ]
    return {
        "raw_readings": [reading(*args) for args in enumerate(times)],
        "violation_log": log_rows,
    }


def make_minute_readings(values, status="success"):
    """Build one reading per temperature value, at one-minute intervals from 10:00."""
    times = (
        str(at("10:00") + timedelta(minutes=offset)) for offset in range(len(values))
    )
    return [
        reading(i, time, 0, values[i], status=status) for i, time in enumerate(times)
    ]


def plant_with_temp_range(low, high):
    """Build the plants rows with a JSON rule that overrides the temperature range."""
    rule = {"column_pattern": "temp", "rule_type": "range", "error_message": ""}
    return [
        {"rules_json": json.dumps([rule | {"rule_config": {"min": low, "max": high}}])}
    ]


def test_worst_sensors_handles_third_place_tie_and_week_boundary(answer):
    monday = "2024-03-18 00:00"
    sunday = "2024-03-17 23:59:59.999999"
    tables = make_violation_tables(
        *((monday, name, "error") for name in "ddcbae"),
        ("10:00", "e", "error"),
        ("10:00", "c", "alarm"),
        (sunday, "d", "alarm"),
    )
    assert answer("worst_sensors_weekly", **tables) == [
        (1, date(2024, 3, 11), 1, "d", 0, 1),
        (1, date(2024, 3, 18), 1, "e", 2, 0),
        (1, date(2024, 3, 18), 2, "c", 1, 1),
        (1, date(2024, 3, 18), 3, "a", 1, 0),
    ]


def test_episode_spans_midnight_and_gap_of_exactly_thirty_minutes(answer):
    times = ["2024-03-18 23:45", "00:15", "00:45:00.000001"]
    tables = make_violation_tables(
        *((time, "a", "alarm") for time in times), ("00:15", "a", "error")
    )
    assert answer("violation_episodes", **tables) == [
        (1, "a", at(times[0]), at(times[1]), 3, 2, 1),
        (1, "a", at(times[2]), at(times[2]), 1, 1, 0),
    ]


def test_stuck_run_requires_ten_equal_nonzero_readings(answer):
    readings = make_minute_readings([7] * 9 + [None] + [7] * 10 + [0] * 10 + [8] * 9)
    duplicates = [reading(100, "10:00", 0, 7), reading(101, "10:15", 0, 3)]
    assert answer("stuck_sensor_runs", raw_readings=readings + duplicates) == [
        (1, 2, at("10:10"), at("10:19"), 10, 7)
    ]


def test_rule_change_impact_treats_old_and_new_bounds_as_inclusive(answer):
    readings = make_minute_readings([4, 5, 6, 55, 56, 56, 57, None])
    impact = answer(
        "rule_change_impact", plants=plant_with_temp_range(6, 56), raw_readings=readings
    )
    assert impact == [(1, "temp", "range", 4, 3, 1, 2)]


def test_revalidation_returns_only_changes_and_waiver_end_is_inclusive(answer):
    failed = [reading(10 + n, f"09:0{n}", 0, 56 + n, status="error") for n in range(2)]
    waived = [
        reading(12, "09:00:30", 0, 99, status="error"),
        reading(13, "08:00", 0, 99),
    ]
    changes = answer(
        "revalidate_history",
        *("reading_id", "new_status", "violations", "waived"),
        plants=plant_with_temp_range(6, 56),
        raw_readings=make_minute_readings([5, 6]) + failed + waived,
        exclusions=[
            make_exclusion(1, "09:00:10", "09:00:30", variable_names=["col_2"])
        ],
    )
    assert changes == [(0, "error", 1, 0), (10, "success", 0, 0), (12, "success", 0, 1)]


def test_duplicates_conflict_on_null_or_last_decimal_place(answer):
    readings = [
        *(
            reading(2, "10:00", 1, 5),
            reading(1, "10:00", 1),
            reading(3, "10:00:00.000001", 9, 9),
        ),
        *(reading(4, "11:00", "1.0000000000001", None), reading(5, "11:00", 1)),
    ]
    just_above_one = Decimal("1.0000000000001")
    assert answer("duplicate_conflicts", raw_readings=readings) == [
        (1, at("10:00"), 2, 2, 1, None, 5, 5),
        (1, at("11:00"), 1, 2, 0, just_above_one, 1, just_above_one),
    ]


def test_detects_each_header_drift_type(answer):
    headers = ['t;"1 RADIACIÓN ghi [x]"; 2 temp', "t;2 Temp;otra;", "t;1 Radiacion GHI"]
    files = [
        {
            "file_id": file_id,
            "file_path": f"{file_id}.csv",
            "file_bytes": header.encode(),
        }
        for file_id, header in enumerate(headers)
    ]
    assert answer(
        "header_drift", "file_id", "sensor_pos", "drift", landing_files=files
    ) == [
        (1, 1, "moved"),
        (1, 2, "renamed"),
        (1, 3, "extra"),
        (2, 2, "missing"),
    ]


def test_one_sided_rule_covers_sensor_but_empty_or_inactive_rule_does_not(answer):
    rules = [
        RANGE_RULE | {"column_pattern": "ghi", "rule_config": {"max": Decimal(0)}},
        RANGE_RULE | {"rule_id": 2, "rule_config": {}},
        RANGE_RULE | {"rule_id": 3, "rule_type": "not_null", "is_active": False},
        RANGE_RULE | {"rule_id": 4, "rule_type": "NOT_POSITIVE_IN_RANGE"},
    ]
    readings = [
        *make_minute_readings([3, None, -1]),
        reading(9, "09:00", 0, 99, status="error"),
    ]
    unchecked = answer(
        "unchecked_sensors", validation_rules=rules, raw_readings=readings
    )
    assert unchecked == [(1, 2, "col_2_temp", 2, -1, 3)]


def test_inventory_reconciliation_detects_off_by_one_counts(answer):
    times = [
        f"2024-03-0{day} {time}"
        for day in range(1, 5)
        for time in ("00:00", "23:59:59.9")
    ]
    readings = [reading(*args, status="error") for args in enumerate(times)]
    totals_by_day = {1: 1, 2: 2, 3: 3, 5: 9}
    inventory_rows = [
        {"inventory_date": date(2024, 3, day), "row_total": total}
        for day, total in totals_by_day.items()
    ]
    tables = {
        "raw_readings": [*readings, reading(99, "2024-03-02")],
        "load_control": inventory_rows,
    }
    assert answer("inventory_reconciliation", **tables) == [
        (1, date(2024, 3, 1), 2, 1, "inventory_lower"),
        (1, date(2024, 3, 3), 2, 3, "inventory_higher"),
        (1, date(2024, 3, 4), 2, None, "unlisted"),
    ]


def test_gap_of_exactly_one_and_a_half_intervals_is_not_reported(answer):
    times = [
        "10:00",
        "10:01",
        "10:01",
        "10:02",
        "10:03:30.499999",
        "10:05:00.999999",
        "10:07:31",
    ]
    gaps = answer(
        "reading_gaps", raw_readings=[reading(*args) for args in enumerate(times)]
    )
    assert gaps == [
        (1, at(times[4]), at(times[5]), 91, 60, 1),
        (1, at(times[5]), at(times[6]), 150, 60, 2),
    ]


def test_availability_deduplicates_readings_and_rounds_half_up(answer):
    readings = [*make_minute_readings([-999, *[None] * 31]), reading(99, "10:05", 0, 5)]
    assert answer("sensor_daily_availability", raw_readings=readings) == [
        (1, DAY, 1, 32, 32, 100, 0, 0),
        (1, DAY, 2, 32, 1, Decimal("3.13"), -999, -999),
    ]


def test_hourly_averages_exclude_duplicate_failed_and_purged_readings(answer):
    extra_samples = [
        (10, "10:59:59.999999", 6),
        (11, "11:00", 7),
        (12, "10:00", 99),
        (14, "10:30", 99),
    ]
    readings = make_minute_readings([1, 2, 50, 50]) + [
        reading(13, "10:30", 0, 99, status="error")
    ]
    readings += [
        reading(reading_id, time, 0, value, status="success")
        for reading_id, time, value in extra_samples
    ]
    periods = [
        make_exclusion(
            1, "10:01", "10:03", exclusion_type="Exclusión de periodo marcado"
        ),
        make_exclusion(2, "09:00", "10:01", exclusion_type="Aceptación"),
    ]
    tables = {
        "raw_readings": readings,
        "exclusions": periods,
        "sensor_catalog": CATALOG[1:],
    }
    assert answer("trusted_hourly_averages", **tables) == [
        (1, at("10:00"), 2, 3, 3.0, 1, 6),
        (1, at("11:00"), 2, 1, 7.0, 7, 7),
    ]


def test_daytime_window_excludes_subsecond_times_outside_its_bounds(answer):
    boundary_times = ["05:59:59.999999", "06:00", "18:59:59", "18:59:59.5"]
    tables = make_violation_tables(
        *((time, "col_7_a", "error") for time in boundary_times),
        *[("12:00", "b", "error")] * 30,
        ("12:00", "lone", "error"),
        *[("12:00", "b", "alarm")] * 2,
    )
    assert answer("daytime_violation_share", **tables) == [
        (1, "error", "b", -1, 30, Decimal("93.8")),
        (1, "error", "col_7_a", 7, 2, Decimal("6.3")),
    ]


def test_violations_by_column_counts_rows_logged_within_calendar_day(answer):
    logged_at = [
        ("b", "2024-03-20 00:00"),
        ("b", "2024-03-20 23:59:59.999999"),
        ("c", "2024-03-19 23:59:59.999999"),
        ("c", "2024-03-20 12:00"),
        ("C", "2024-03-20 12:00"),
        ("C", "2024-03-21 00:00"),
    ]
    log_rows = [
        {"severity": "error", "column_name": name, "created_at": at(ts)}
        for name, ts in logged_at
    ]
    bars = answer(
        "violations_by_column",
        "bar_no",
        "column_name",
        "violations",
        violation_log=log_rows,
    )
    assert bars == [(1, "C", 1), (2, "c", 1), (3, "b", 2)]


def test_energy_integrates_across_one_hour_gap_and_skips_implausible_readings(answer):
    samples = [
        ("10:00", 0, 0),
        ("10:30", "0.2000000000001", 1000),
        ("10:40", "0.1", "1500.0000000000001"),
        ("11:00", "0.2", 1500),
        ("12:00:00.000001", "0.1", 500),
        ("23:30", "0.1", 500),
        ("2024-03-20 00:00", "0.1", 500),
    ]
    column_names = ["potencia_entregada", "plano_inclinado", "plano_inclinado_2"]
    daily_performance = answer(
        "daily_performance_ratio",
        sensor_catalog=[
            {"sensor_pos": position, "column_name": name}
            for position, name in enumerate(column_names, 1)
        ],
        raw_readings=[
            reading(i, *sample, status="success") for i, sample in enumerate(samples)
        ],
        plant_params=[{"param_id": 1, "peak_kw": Decimal(100)}],
    )
    assert daily_performance == [(1, DAY, 1.0, 100.0, 75.0, pytest.approx(4 / 3))]
