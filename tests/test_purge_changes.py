"""An incremental purge deletes the same rows as a full purge without reading unaffected files."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from sunsieve.plans.validating import purge_changes, purge_excluded, validate_readings
from tests.small_plant import AS_OF, PLANT, make_exclusion, reading
from tests.support import collect_sorted_rows, table

MARKED_EXCLUSION_FIELDS = {"exclusion_type": "Exclusión de periodo marcado"}
ACCEPTED = {"exclusion_type": "Aceptación de una variable fuera de rango"}
MORNING_EXCLUSION = make_exclusion(1, "09:00", "11:00", **MARKED_EXCLUSION_FIELDS)


class PlantScenario:
    """Test helper that applies a plant's readings and exclusions as sequential warehouse steps."""

    def __init__(self, warehouse):
        self.warehouse, self._keys = warehouse, count(1)

    def apply(self, job, *args):
        self.warehouse.apply(job, AS_OF, *args, key=next(self._keys))

    def validate(self, times_by_id):
        rows = [
            reading(reading_id, time, 900, 20)
            for reading_id, time in times_by_id.items()
        ]
        self.apply(
            validate_readings, table(self.warehouse.spark, "raw_readings", *rows)
        )

    def declare(self, *exclusions):
        def upsert_exclusions(step):
            step.revise("exclusions", table(step.spark, "exclusions", *exclusions))

        self.apply(upsert_exclusions)

    def files(self):
        uris = self.warehouse.tables["validated_readings"].inputFiles()
        return [Path(uri.removeprefix("file:")) for uri in uris]

    def trusted(self):
        return [
            reading_id
            for (reading_id,) in collect_sorted_rows(
                self.warehouse.tables["validated_readings"], "reading_id"
            )
        ]


@contextmanager
def unreadable(files):
    """Temporarily corrupt the files so that a purge fails if it reads them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"no Parquet")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture
def plant(warehouse_of):
    return PlantScenario(warehouse_of(**PLANT, exclusions=[MORNING_EXCLUSION]))


def test_retained_readings_are_rescanned_only_for_dates_of_new_exclusion(plant):
    plant.validate({1: "10:00", 2: "15:00", 3: "2024-03-18 10:00"})
    plant.apply(purge_changes)
    assert plant.trusted() == [2, 3]

    with unreadable(plant.files()):
        paths_before = plant.warehouse.tables.paths
        plant.apply(purge_changes)
        assert plant.warehouse.tables.paths == paths_before
        plant.declare(MORNING_EXCLUSION | {"reason": "Granizo"})
        plant.validate({4: "10:30", 5: "16:00"})
        plant.apply(purge_changes)
    assert plant.trusted() == [2, 3, 5]

    with unreadable([file for file in plant.files() if "2024-03-19" in str(file)]):
        plant.declare(
            make_exclusion(
                2, "2024-03-18 10:00", "2024-03-18 10:00", **MARKED_EXCLUSION_FIELDS
            )
        )
        plant.apply(purge_changes)
    assert plant.trusted() == [2, 5]
    log_rows = collect_sorted_rows(
        plant.warehouse.tables["purge_log"], "reading_id", "exclusion_id"
    )
    assert log_rows == [(1, 1), (3, 2), (4, 1)]


def test_shortened_acceptance_period_purges_existing_and_new_readings(plant):
    plant.declare(make_exclusion(2, "09:00", "11:00", **ACCEPTED))
    plant.validate({1: "09:30", 2: "10:30"})
    plant.apply(purge_changes)
    assert plant.trusted() == [1, 2]
    plant.declare(make_exclusion(2, "09:00", "10:00", **ACCEPTED))
    plant.validate({3: "10:45", 4: "12:00"})
    plant.apply(purge_changes)
    assert plant.trusted() == [1, 4]
    assert collect_sorted_rows(plant.warehouse.tables["purge_log"], "reading_id") == [
        (2,),
        (3,),
    ]
    paths_before = plant.warehouse.tables.paths
    plant.apply(purge_excluded)
    assert plant.warehouse.tables.paths == paths_before


def test_table_rewritten_by_another_job_is_rescanned(plant):
    def truncate_readings(step):
        step.clear("raw_readings")

    plant.validate({1: "15:00"})
    plant.apply(purge_changes)
    plant.apply(truncate_readings)
    plant.validate({2: "10:00", 3: "16:00"})
    plant.apply(purge_changes)
    assert plant.trusted() == [3]
