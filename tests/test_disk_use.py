"""Tests for a step's disk usage: table compression and shuffle file cleanup."""

import time
from pathlib import Path

import pyarrow.parquet as pq

from sunsieve.session import releasing_shuffles
from tests.small_plant import AS_OF

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def list_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]
    return {
        path for local_dir in local_dirs for path in local_dir.rglob("shuffle_*.data")
    }


def test_step_compresses_tables_and_cleans_up_shuffle_files(
    spark, warehouse_of, tmp_path
):
    def write_shuffled_table(step):
        step.keep("numbers", spark.range(1000).repartition(3))

    warehouse = warehouse_of()
    existing_files = list_shuffle_files(spark)
    warehouse.apply(write_shuffled_table, AS_OF)
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    parquet_metadata = map(
        pq.read_metadata, (tmp_path / "warehouse").rglob("*.parquet")
    )
    assert {
        metadata.row_group(0).column(0).compression for metadata in parquet_metadata
    } == {"ZSTD"}


def test_restores_cleanup_setting_after_last_overlapping_step_exits(spark):
    first = releasing_shuffles(spark)
    second = releasing_shuffles(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
