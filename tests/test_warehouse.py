"""Tests that warehouse steps commit atomically, are idempotent and preserve existing data."""

import pytest
from sunsieve.sources.commit_log import ConcurrentWriteError
from sunsieve.sources.warehouse import Warehouse, open_tables
from tests.small_plant import AS_OF, reading
from tests.support import collect_sorted_rows, table


def remember(step, name):
    step.append("file_ledger", table(step.spark, "file_ledger", {"entry": name}))


def test_step_runs_once_per_key_and_replay_returns_original_outputs(warehouse_of):
    warehouse = warehouse_of()
    warehouse.apply(remember, AS_OF, "a")
    warehouse.apply(remember, AS_OF, "b", key="other")
    replayed_outputs = warehouse.apply(remember, AS_OF, "c")
    assert collect_sorted_rows(replayed_outputs["file_ledger"], "entry") == [("a",)]
    assert collect_sorted_rows(warehouse.tables["file_ledger"], "entry") == [
        ("a",),
        ("b",),
    ]


def test_failed_step_commits_nothing(warehouse_of):
    def fail_after_append(step):
        remember(step, "a")
        raise OSError("disk full")

    warehouse = warehouse_of()
    with pytest.raises(OSError):
        warehouse.apply(fail_after_append, AS_OF)
    assert warehouse.tables["file_ledger"].isEmpty()


def test_concurrent_write_is_detected(spark, warehouse_of):
    warehouse = warehouse_of()

    def simulate_concurrent_write(step):
        remember(step, "slow")
        Warehouse(spark, warehouse.root).apply(remember, AS_OF, "fast")

    with pytest.raises(ConcurrentWriteError):
        warehouse.apply(simulate_concurrent_write, AS_OF)
    assert collect_sorted_rows(
        open_tables(spark, warehouse.root)["file_ledger"], "entry"
    ) == [("fast",)]


def test_ids_are_not_reused_after_table_is_cleared(warehouse_of):
    def clear_readings(step):
        step.clear("raw_readings")

    def assert_last_id_preserved(step):
        assert step.tables["raw_readings"].isEmpty()
        assert step.last_id("raw_readings") == 41

    warehouse = warehouse_of(raw_readings=[reading(41, "10:00", 1, status="error")])
    warehouse.apply(clear_readings, AS_OF)
    warehouse.apply(assert_last_id_preserved, AS_OF)


def test_open_tables_raises_for_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "typo"))
