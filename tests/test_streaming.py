"""Streams keep their state across restarts, and a batch that is offered twice counts once."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from sunsieve.sources.landing import LandingFolders
from sunsieve.sources.warehouse import Warehouse
from sunsieve.streaming import batches, stateful
from sunsieve.streaming.files import watch_folders
from sunsieve.streaming.runner import StreamRunner, read_parquet_stream
from tests.small_plant import (
    AS_OF,
    EXPORT_CSV,
    HEADER,
    PLANT,
    make_exclusion,
    write_files,
    reading,
)
from tests.support import at, collect_sorted_rows, table


class CrashBeforeCheckpoint(Warehouse):
    """Stops at the worst moment: the batch is stored, but Spark has not noted that."""

    def apply(self, *arguments, **options):
        super().apply(*arguments, **options)
        raise ConnectionError


@pytest.fixture
def deliver(spark, tmp_path):
    """Delivers rows as one batch, which Spark has to offer a second time after a crash."""

    def run(warehouse, job, name, *rows):
        inbox = str(tmp_path / "inbox")
        table(spark, name, *rows).write.mode("append").parquet(inbox)
        stream = read_parquet_stream(spark, inbox, name)
        doomed = StreamRunner(
            CrashBeforeCheckpoint(spark, warehouse.root), lambda: AS_OF
        )
        start = (
            job
            if job.__module__ == stateful.__name__
            else partial(StreamRunner.start, job=job)
        )
        with pytest.raises(StreamingQueryException, match="ConnectionError"):
            start(doomed, stream).awaitTermination()
        query = start(StreamRunner(warehouse, lambda: AS_OF), stream)
        query.awaitTermination()
        return query

    return run


def test_a_stored_time_wins_over_any_later_arrival(warehouse_of, deliver):
    warehouse = warehouse_of()
    job = batches.deduplicate_readings
    skipped_hour = "2024-03-10 02:30"
    deliver(
        warehouse,
        job,
        "raw_readings",
        reading(5, skipped_hour),
        reading(6, skipped_hour),
    )
    deliver(
        warehouse,
        job,
        "raw_readings",
        reading(1, skipped_hour),
        reading(7, "2001-01-01"),
    )
    assert collect_sorted_rows(warehouse.tables["raw_readings"], "reading_id") == [
        (5,),
        (7,),
    ]
    assert collect_sorted_rows(
        warehouse.tables["duplicate_readings"], "reading_id", "kept_id"
    ) == [
        (1, 5),
        (6, 5),
    ]


def test_late_readings_update_their_own_day(warehouse_of, deliver):
    day = {
        "inventory_date": date(2024, 3, 19),
        "first_ts": at("09:00"),
        "row_total": 100,
    }
    warehouse = warehouse_of(load_control=[day])
    job = stateful.stream_inventory
    deliver(
        warehouse,
        job,
        "raw_readings",
        reading(1, "23:59"),
        reading(2, "2024-03-10 02:30"),
    )
    query = deliver(
        warehouse, job, "raw_readings", reading(3, "04:00"), reading(4, "1960-01-01")
    )
    tables = warehouse.tables
    assert collect_sorted_rows(
        tables["load_control"], "inventory_date", "first_ts", "row_total"
    ) == [
        (date(1960, 1, 1), at("1960-01-01"), 1),
        (date(2024, 3, 10), at("2024-03-10 02:30"), 1),
        (date(2024, 3, 19), at("04:00"), 102),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3
    assert tables.read("load_control", tables.paths["load_control"][-1:]).count() == 2


def test_hourly_counts_add_up(warehouse_of, deliver):
    warehouse = warehouse_of(**PLANT)
    job = batches.count_hourly_violations
    deliver(
        warehouse,
        job,
        "raw_readings",
        reading(1, "10:59", 900, 99),
        reading(2, "11:00", 0, 20),
    )
    deliver(warehouse, job, "raw_readings", reading(3, "10:00", 0, 99))
    assert collect_sorted_rows(warehouse.tables["hourly_violations"]) == [
        (1, at("10:00"), 2, 2, 1, 1),
        (1, at("11:00"), 1, 0, 0, 0),
    ]


def test_a_corrected_form_replaces_its_exclusion_and_keeps_the_id(
    warehouse_of, deliver
):
    warehouse = warehouse_of(
        exclusions=[make_exclusion(7, "10:00", "11:00", reason="Granizo")]
    )
    form = {
        "submitted": "19/3/2024 23:07",
        "start_date": "1/3/2024",
        "end_date": "2/3/2024",
    }
    valid = form | {"sheet_row": 2, "start_time": "8:00", "end_time": "9:00"}
    deliver(
        warehouse,
        batches.apply_submitted_forms,
        "exclusion_forms",
        valid,
        form | {"sheet_row": 3},
    )
    stored = collect_sorted_rows(
        warehouse.tables["exclusions"], "exclusion_id", "start_ts", "reason"
    )
    assert stored == [(7, at("2024-03-01 08:00"), None)]
    assert collect_sorted_rows(warehouse.tables["applied_forms"], "sheet_row") == [(2,)]


def test_watched_files_are_loaded_once_and_bad_ones_recorded(
    spark, warehouse_of, tmp_path
):
    warehouse = warehouse_of(**PLANT)
    root = tmp_path / "landing"
    line = HEADER + "2024-03-18 10:00;1;20"
    for files in (
        {"1/a 1%.csv": EXPORT_CSV, "1/old/b.csv": EXPORT_CSV, "1/bad.csv": "x"},
        {"1/b.csv": line, "1/_hidden.csv": line, "1/empty.csv": ""},
    ):
        watch_folders(
            StreamRunner(warehouse), LandingFolders(spark, write_files(root, files))
        )
    assert collect_sorted_rows(
        warehouse.tables["file_verdicts"], "file_path", "verdict"
    ) == [
        ("_hidden.csv", "ACCEPTED"),
        ("a 1%.csv", "ACCEPTED"),
        ("b.csv", "ACCEPTED"),
        ("bad.csv", "ERROR_COLUMNAS"),
        ("empty.csv", "ERROR_LECTURA"),
    ]
    validated, repeats = (
        collect_sorted_rows(warehouse.tables[name], "file_path", "line_no")
        for name in ("validated_readings", "duplicate_readings")
    )
    assert validated == [("_hidden.csv", 2), ("a 1%.csv", 6)]
    assert repeats == [("a 1%.csv", 4), ("b.csv", 2)]
    assert warehouse.tables["violation_log"].count() == 3
