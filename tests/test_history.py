"""Archive consolidation is order-independent, idempotent, and rewrites only affected dates."""

from datetime import date
from random import Random
from statistics import median

import pytest

from sunsieve.operators.ordering import exact_medians
from sunsieve.plans.consolidating import consolidate_archives
from tests.small_plant import AS_OF, make_exclusion, reading
from tests.support import (
    LARGE_FLEET_SETTINGS,
    at,
    to_decimals,
    create_df,
    collect_sorted_rows,
    settings,
    table,
)

MARKED_EXCLUSION = make_exclusion(
    1, "11:00", "11:30", exclusion_type="Exclusión de periodo marcado"
)


def make_archived_reading(archived_id, archive_day, time):
    reading_fields = {"ts": at(time), "sensor_values": to_decimals(archived_id)}
    return {
        "archived_id": archived_id,
        "archive_date": date(2024, 3, archive_day),
    } | reading_fields


def add(step, name, *rows):
    step.append(name, table(step.spark, name, *rows))


def collect_history(warehouse):
    return collect_sorted_rows(
        warehouse.tables["reading_history"], "source_id", "later_copies"
    )


def test_late_arriving_older_archive_takes_precedence_on_matching_timestamps(
    warehouse_of,
):
    statuses = {"10:00": "success", "11:00": "success", "12:00": "error"}
    stored_readings = [
        reading(i, time, status=status)
        for i, (time, status) in enumerate(statuses.items(), 1)
    ]
    warehouse = warehouse_of(
        archived_readings=[
            make_archived_reading(1, 21, "10:00"),
            make_archived_reading(20, 21, "2024-01-01"),
        ],
        raw_readings=[*stored_readings, reading(4, "12:00", status="success")],
        exclusions=[MARKED_EXCLUSION],
    )
    warehouse.apply(consolidate_archives, AS_OF, 1, key="first")
    assert collect_history(warehouse) == [(1, 1), (20, 0)]
    files_before = set(warehouse.tables["reading_history"].inputFiles())

    warehouse.apply(
        add, AS_OF, "archived_readings", make_archived_reading(30, 20, "10:00")
    )
    warehouse.apply(consolidate_archives, AS_OF, 1, key="second")
    tables = warehouse.tables
    assert collect_history(warehouse) == [(20, 0), (30, 2)]
    (unchanged_file,) = files_before & set(tables["reading_history"].inputFiles())
    assert "2024-01-01" in unchanged_file
    assert (
        sum(folder.endswith("day=2024-03-19") for folder in warehouse.unused_folders())
        == 1
    )
    quarantined = collect_sorted_rows(
        tables["history_quarantine"], "archive_date", "source_id", "first"
    )
    retained_key = (date(2024, 3, 20), 30)
    assert quarantined == [
        (None, 1, retained_key),
        (None, 4, (None, 3)),
        (date(2024, 3, 21), 1, retained_key),
    ]
    assert collect_sorted_rows(
        tables["history_purge_log"], "source_id", "operation"
    ) == [(2, "DELETE_RANGE")]
    assert collect_sorted_rows(tables["expired_archives"], "archive_date") == [
        (date(2024, 3, 20),)
    ]

    warehouse.apply(consolidate_archives, AS_OF, 1, key="again")
    assert warehouse.tables.paths == tables.paths


def test_exact_medians_with_skewed_group_sizes(spark):
    rng = Random(0)
    sizes = [2000, 1, 2, 3, 4, 5, 6]
    groups = [[float(rng.randrange(size)) for _ in range(size)] for size in sizes]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    with settings(spark, LARGE_FLEET_SETTINGS):
        actual = collect_sorted_rows(
            exact_medians(create_df(spark, "key int, x double", rows), ["key"], "x")
        )
    assert actual == [
        (key, len(group), pytest.approx(median(group)))
        for key, group in enumerate(groups)
    ]
