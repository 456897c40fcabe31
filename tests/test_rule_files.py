"""Tests for parsing rule files as strict JSON with exact decimals. Invalid files are synthetic."""

from decimal import Decimal

import pytest

from sunsieve.queries import settings
from tests.small_plant import RANGE_RULE
from tests.support import collect_sorted_rows, write_export

BASE_RULE_FIELDS = (
    '"column_pattern": "temp", "rule_type": "range", "error_message": "new"'
)
NOT_ARRAY_ERROR = "the file is not a whole JSON array"
INVALID_CASES = {
    1: (f'[{{{BASE_RULE_FIELDS}}}],"x":1', NOT_ARRAY_ERROR),
    2: (f'[{{{BASE_RULE_FIELDS}}}],"complete":true}} junk', NOT_ARRAY_ERROR),
    3: (f'[{{{BASE_RULE_FIELDS}, "note": NaN}}]', NOT_ARRAY_ERROR),
    4: ("[" * 200_000, NOT_ARRAY_ERROR),
    5: (
        f'[{{{BASE_RULE_FIELDS}, "rule_config": {{"max": 9999999999999.99999999999995}}}}]',
        "max must be a number in range",
    ),
}
VALID_CASES = {
    6: (
        '"note": 1, "note": 1e99999999999999999999, "rule_config": {"max": 1, "max": 2}',
        "2",
    ),
    7: ('"rule_config": {"max": 1.2345678901234567891e11}', "123456789012.34567891"),
    8: (
        '"rule_config": {"max": -9999999999999.99999999999994}',
        "-9999999999999.9999999999999",
    ),
    9: ('"rule_config": {"max": 1e-99999999999999999999}', "0"),
}
EXPECTED_MAX_VALUES = [
    (plant_id, Decimal(value)) for plant_id, (_, value) in VALID_CASES.items()
]


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    json_by_plant = {plant_id: text for plant_id, (text, _) in INVALID_CASES.items()}
    json_by_plant |= {
        plant_id: f" [{{{BASE_RULE_FIELDS}, {extra_fields}}}]\n"
        for plant_id, (extra_fields, _) in VALID_CASES.items()
    }
    return write_export(
        tmp_path_factory.mktemp("rule_files"),
        plants=[
            {"plant_id": plant_id, "rules_json": text}
            for plant_id, text in json_by_plant.items()
        ],
        validation_rules=[
            RANGE_RULE | {"plant_id": plant_id, "rule_id": plant_id}
            for plant_id in json_by_plant
        ],
    )


def test_valid_files_parse_to_exact_bounds(spark, fleet):
    assert (
        collect_sorted_rows(
            settings.parse_rule_files(spark, fleet), "plant_id", "max_value"
        )
        == EXPECTED_MAX_VALUES
    )


def test_invalid_files_report_expected_errors(spark, fleet):
    expected = [(plant_id, error) for plant_id, (_, error) in INVALID_CASES.items()]
    assert collect_sorted_rows(settings.invalid_rule_files(spark, fleet)) == expected


def test_invalid_files_leave_existing_rules_unchanged(spark, fleet):
    synced_rows = collect_sorted_rows(
        settings.sync_rules(spark, fleet), "plant_id", "max_value"
    )
    assert (
        synced_rows
        == [(plant_id, 55) for plant_id in INVALID_CASES] + EXPECTED_MAX_VALUES
    )
