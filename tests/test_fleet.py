"""Tests for the fleet pipeline from landing files to outbox, including mid-run failures."""

from datetime import date, timedelta

import pytest

from sunsieve.plans import loading, validating
from sunsieve.sources.landing import LandingFolders
from sunsieve.sources.schemas import TABLES
from sunsieve.sources.warehouse import Step, VerificationError
from tests.small_plant import (
    AS_OF,
    EXPORT_CSV,
    HEADER,
    PLANT,
    make_exclusion,
    write_files,
    reading,
)
from tests.support import at, collect_sorted_rows

FILES = {
    "1/a.csv": EXPORT_CSV,
    "1/b.csv": HEADER + "19/03/2024 19:00;0;99",
    "1/broken.csv": "x;y",
}
NEXT_DAY = AS_OF + timedelta(days=1)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def simulate_crash(*_):
    raise SimulatedCrash


def snapshot_warehouse(warehouse):
    tables = warehouse.tables
    populated_tables = filter(tables.has_files, TABLES)
    return {
        name: collect_sorted_rows(tables[name].drop("folder", "report_folder"))
        for name in populated_tables
    }


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return LandingFolders(spark, write_files(tmp_path_factory.mktemp("landing"), FILES))


def test_late_arriving_file_is_deduplicated_against_checked_readings(
    landing, warehouse_of
):
    checked_readings = [
        reading(1, "04:00", status="error"),
        reading(2, "2024-01-01", status="success"),
    ]
    warehouse = warehouse_of(**PLANT, raw_readings=checked_readings)
    warehouse.apply(loading.quarantine_duplicates, AS_OF)
    paths_before = warehouse.tables.paths["checked_readings"]
    warehouse.apply(loading.load_files, NEXT_DAY, landing)
    warehouse.apply(loading.quarantine_duplicates, NEXT_DAY)
    duplicates = collect_sorted_rows(
        warehouse.tables["duplicate_readings"], "file_path", "line_no"
    )
    assert duplicates == [("a.csv", 2), ("a.csv", 4), ("b.csv", 2)]
    assert warehouse.tables["raw_readings"].count() == 5
    assert warehouse.tables.paths["checked_readings"] == paths_before


def test_quarantine_that_loses_a_reading_is_not_committed(warehouse_of, monkeypatch):
    warehouse = warehouse_of(
        raw_readings=[reading(1, "10:00"), reading(2, "10:00"), reading(3, "11:00")]
    )
    original_split = Step.split
    monkeypatch.setattr(
        Step,
        "split",
        lambda step, df, *args: original_split(
            step, df.filter("reading_id < 3"), *args
        ),
    )
    with pytest.raises(VerificationError):
        warehouse.apply(loading.quarantine_duplicates, AS_OF)
    assert warehouse.tables["raw_readings"].count() == 3


def test_purge_logs_each_deletion_once_and_persists_after_quarantine(warehouse_of):
    marked_fields = {"exclusion_type": "Exclusión de periodo marcado"}
    times = ["10:00", "11:00", "15:00", "15:00"]
    warehouse = warehouse_of(
        raw_readings=[
            reading(i, time, 1, status="success") for i, time in enumerate(times)
        ],
        exclusions=[
            make_exclusion(1, "10:00", "12:00", **marked_fields),
            make_exclusion(2, "09:00", "10:00", **marked_fields),
            make_exclusion(3, "11:00", "11:00", exclusion_type="Aceptación", flag=1),
        ],
    )
    warehouse.apply(validating.purge_excluded, AS_OF)
    warehouse.apply(loading.quarantine_duplicates, AS_OF)
    warehouse.apply(validating.purge_excluded, NEXT_DAY)
    tables = warehouse.tables
    assert collect_sorted_rows(
        tables["purge_log"], "reading_id", "exclusion_id", "operation"
    ) == [
        (0, 1, "DELETE_RANGE"),
        (0, 2, "DELETE_RANGE"),
    ]
    assert collect_sorted_rows(tables["validated_readings"], "reading_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(tables["raw_readings"], "reading_id") == [
        (0,),
        (1,),
        (2,),
    ]
