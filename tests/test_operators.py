"""Tests for operator options and edge cases that the SQL definitions do not cover."""

from decimal import Decimal

from sunsieve.operators import exclusions, faults, inventory, peak_power
from sunsieve.operators.catalog import to_wide_readings
from tests.small_plant import AS_OF, PLANT, make_exclusion, reading
from tests.support import at, collect_sorted_rows, table


def test_wide_readings_use_catalog_column_names(spark):
    readings_df = table(spark, "raw_readings", reading(1, "10:00", 7))
    wide_df = to_wide_readings(
        readings_df, table(spark, "sensor_catalog", *PLANT["sensor_catalog"]), 1
    )
    assert collect_sorted_rows(wide_df, "col_1_radiacion_ghi", "col_2_temp") == [
        (7, None)
    ]


def test_zero_peak_power_override_applies_unless_ignored(spark):
    params_df = table(spark, "plant_params", {"param_id": 1, "peak_kw": Decimal(5000)})
    active_exclusions_df = table(
        spark,
        "exclusions",
        make_exclusion(1, "10:00", "2024-04-01", peak_kw=Decimal(0)),
    )
    peak_kw_values = [
        peak_power.effective_peak_power(
            params_df, active_exclusions_df, AS_OF, ignore_zero
        ).first()["peak_kw"]
        for ignore_zero in (False, True)
    ]
    assert peak_kw_values == [0, 5000]


def test_excluded_minutes_supports_custom_sampling_interval(spark):
    readings_df = table(
        spark,
        "raw_readings",
        reading(1, "10:00"),
        reading(2, "10:00"),
        reading(3, "10:05"),
    )
    exclusions_df = table(
        spark,
        "exclusions",
        make_exclusion(1, "10:00", "11:00"),
        make_exclusion(2, "09:00", "10:05"),
    )
    minutes_df = exclusions.excluded_minutes(
        table(spark, "plants", {}), readings_df, exclusions_df, 5
    )
    assert collect_sorted_rows(minutes_df) == [(1, 10)]


def test_coverage_on_first_day_of_year(spark):
    plants_df = table(spark, "plants", {})
    load_control_df = table(spark, "load_control")
    coverage_df = inventory.complete_day_coverage(
        plants_df, load_control_df, at("2024-01-01 08:00")
    )
    assert collect_sorted_rows(coverage_df) == [(1, 0, 0, 0, 0, "green")]


def test_long_chain_of_co_failures_forms_one_connected_component(spark):
    chain = [f"s{i * 7 % 50:02d}" for i in range(50)]
    co_failures = [pair for pair in zip(chain, chain[1:]) for _ in range(3)] + [
        ("s00", "lone", "lone")
    ] * 2
    log_rows = [
        {"violation_id": 3 * i + offset, "reading_id": i, "column_name": name}
        for i, names in enumerate(co_failures)
        for offset, name in enumerate(names)
    ]
    groups_df = faults.find_co_failing_groups(table(spark, "violation_log", *log_rows))
    assert collect_sorted_rows(groups_df, "group_name", "group_size") == [
        ("lone", 1),
        *[("s00", 50)] * 50,
    ]
