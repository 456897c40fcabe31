"""Tests that cursor-based file discovery skips processed files without missing any others."""

import os
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from sunsieve.plans.discovery import IncrementalListing
from sunsieve.sources.landing import LandingFolders
from tests.small_plant import AS_OF, write_files
from tests.support import create_df, collect_sorted_rows


def accept_all_but_bad(step, landing, watched):
    """Simulate a load step that rejects ``bad.csv`` and accepts other files."""
    listing = IncrementalListing(step, landing, landing.folders() if watched else None)
    verdict = when(col("file_path") == "bad.csv", "ERROR_LECTURA").otherwise("ACCEPTED")
    file_verdicts = listing.due.dropna(subset="plant_id").withColumn("verdict", verdict)
    listing.store_cursors()
    listing.store_waiting(
        step.append(
            "file_verdicts", file_verdicts.withColumn("task", spark_partition_id())
        )
    )


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(file_ledger=[{"entry": "loaded elsewhere.csv"}])


@pytest.fixture
def load(warehouse):
    """Provide a function that loads a landing zone and returns one column for the attempted files."""
    keys = count(1)

    def run_load(landing, watched=False, column="file_path"):
        outputs = warehouse.apply(
            accept_all_but_bad, AS_OF, landing, watched, key=next(keys)
        )
        return [
            value for (value,) in collect_sorted_rows(outputs["file_verdicts"], column)
        ]

    return run_load


def test_rejected_file_is_retried_in_batch_mode_but_only_on_change_in_watch_mode(
    spark, load, tmp_path
):
    landing = LandingFolders(
        spark, write_files(tmp_path / "in", {"1/bad.csv": "", "1/ok.csv": ""})
    )
    assert load(landing, watched=True) == ["bad.csv", "ok.csv"]
    assert load(landing, watched=True) == []
    assert load(landing) == ["bad.csv"]
    write_files(tmp_path / "in", {"1/bad.csv": "mended"})
    assert load(landing, watched=True) == ["bad.csv"]
    (tmp_path / "in" / "1" / "bad.csv").unlink()
    assert load(landing) == []


def test_defers_files_with_unknown_plant_or_mtime_after_cutoff(spark, load, tmp_path):
    root = tmp_path / "in"
    tomorrow = AS_OF + timedelta(days=1)
    write_files(root, {"sierra/today.csv": "", "sierra/tomorrow.csv": ""})
    for name, mtime in {"today": AS_OF, "tomorrow": tomorrow}.items():
        os.utime(root / "sierra" / f"{name}.csv", (mtime.timestamp(),) * 2)
    assert load(LandingFolders(spark, str(root))) == []
    plant_codes = create_df(spark, "plant_id bigint, folder string", [(7, "sierra")])
    mapped_landing = LandingFolders(spark, str(root), codes=plant_codes)
    assert load(mapped_landing.until(AS_OF), watched=True) == ["today.csv"]
    assert load(mapped_landing.until(tomorrow), watched=True) == ["tomorrow.csv"]
