"""Synthetic test data for a single plant, small enough to compute expected results by hand."""

from decimal import Decimal
from pathlib import Path

from tests.support import at, to_decimals

AS_OF = at("2024-03-20 12:00")
CATALOG = [
    {"sensor_pos": 1, "column_name": "col_1_radiacion_ghi"},
    {"sensor_pos": 2, "column_name": "col_2_temp"},
]
RANGE_RULE = {
    "rule_id": 1,
    "column_pattern": "temp",
    "rule_type": "range",
    "rule_config": {"min": Decimal(5), "max": Decimal(55)},
    "error_message": "Fuera de rango",
    "is_active": True,
}
PLANT = {
    "plants": [{"plant_name": "Huerta", "emails": ["manager@example.org", None]}],
    "sensor_catalog": CATALOG,
    "validation_rules": [RANGE_RULE],
}
HEADER = "Fecha;1 Radiación GHI [W/m²];2 Temp [°C]\n"
# Rows in order: an alarm, an error, a duplicate, an error based on time of day, a valid row, and two to drop.
EXPORT_CSV = HEADER + (
    "2024-03-19 04:00:00;0;-1,5\n"
    "2024-03-19 12:00:00;910,2;58\n"
    "2024-03-19 12:00:00;910,2;31\n"
    "2024-03-19 12:01:00;;70\n"
    "2024-03-19 19:00:00;0;24,5\n"
    "sin fecha;1;20\n"
    "2024-03-19 19:01:00;;\n"
)


def reading(
    reading_id: int, timestamp: str, *values: float | None, status: str = "pending"
) -> dict:
    """Build a ``raw_readings`` row created and, unless pending, processed at ``AS_OF``."""
    return {
        "reading_id": reading_id,
        "ts": at(timestamp),
        "sensor_values": to_decimals(*values),
        "row_status": status,
        "created_at": AS_OF,
        "processed_at": None if status == "pending" else AS_OF,
    }


def make_exclusion(exclusion_id: int, start: str, end: str, **fields: object) -> dict:
    """Build an active ``exclusions`` row. Higher IDs get later submission timestamps."""
    timestamps = {
        "form_ts": at(f"23:{exclusion_id:02d}"),
        "start_ts": at(start),
        "end_ts": at(end),
    }
    return {"exclusion_id": exclusion_id, "flag": 0, **timestamps, **fields}


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write each file to its relative path under ``root`` and return the root path."""
    root.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)
