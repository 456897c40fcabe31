"""Tests for the CLI commands that import manually maintained settings and run an audit."""

import csv
import io
import json

import pytest

from sunsieve.cli import main
from tests.small_plant import write_files

RULES = [
    {
        "column_pattern": "temp",
        "rule_type": "range",
        "rule_config": {"min": 5, "max": 55},
        "error_message": "Fuera de rango",
    }
]


def import_settings(folder, *plants):
    write_files(folder, {"plants.json": json.dumps({"plantas": plants})})
    main(
        [
            "settings",
            f"{folder}/warehouse",
            f"{folder}/plants.json",
            f"{folder}/settings",
        ]
    )


def test_audit_exits_without_creating_missing_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse"):
        main(["audit", str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_rejects_duplicate_plant_codes(spark, tmp_path):
    write_files(tmp_path / "settings", {})
    with pytest.raises(ValueError, match="sol1"):
        import_settings(tmp_path, {"nombre": "Sol 1"}, {"id": "sol1"})
