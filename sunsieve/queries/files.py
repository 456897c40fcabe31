"""Queries on the unloaded files in the landing zone."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import catalog, ingest, ledger
from sunsieve.operators.csv_scan import CsvScan
from sunsieve.plans import discovery, loading
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.landing import LandingTable
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import Step, open_tables


def _scan_new_files(tables: Tables) -> CsvScan:
    landing = LandingTable(tables["landing_files"])
    return CsvScan(landing, discovery.find_unloaded_files(tables, landing.files()))


def judge_files(step: Step) -> None:
    """Store file verdicts without loading any readings; for scratch warehouses only."""
    exports = loading.open_exports(
        step.tables, LandingTable(step.tables["landing_files"])
    )
    step.append("file_verdicts", step.stamped(exports.verdicts()))


def discover_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the CSV files directly in a plant's input folder that no run has accepted."""
    tables = open_tables(spark, folder)
    return discovery.find_unloaded_files(
        tables, LandingTable(tables["landing_files"]).files()
    )


def detect_timestamp_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each new file's timestamp format, parsed line count and time range."""
    rows = _scan_new_files(open_tables(spark, folder)).rows()
    return ingest.timestamp_formats(rows).drop("clean_rows", "changed")


def numeric_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the blank, numeric, unparseable and clipped cells in each column of each new file."""
    return ingest.cell_profile(_scan_new_files(open_tables(spark, folder)).rows())


def header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between new file headers and the catalog; columns load by position."""
    tables = open_tables(spark, folder)
    return catalog.header_drift(
        _scan_new_files(tables).files(), tables["sensor_catalog"]
    )


def file_verdicts(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each new file's verdict: accepted, or the first data quality check it fails."""
    verdicts = create_scratch_warehouse(spark, folder).apply(judge_files, as_of)[
        "file_verdicts"
    ]
    return verdicts.select(
        "file_id", "plant_id", "file_path", "verdict", "data_lines", "clean_rows"
    )


def quarantine_dropped_lines(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the lines dropped from accepted files, with reasons. Those files are never reread."""
    warehouse = create_scratch_warehouse(spark, folder)
    landing = LandingTable(warehouse.tables["landing_files"])
    return warehouse.apply(loading.load_files, as_of, landing)["dropped_lines"].select(
        "file_id", "line_no", "plant_id", "file_path", "drop_reason", "ts", "cells"
    )


def commit_file_ledger(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the file ledger after recording the newly accepted files."""
    warehouse = create_scratch_warehouse(spark, folder)
    warehouse.apply(judge_files, as_of)
    new_entries = warehouse.apply(loading.commit_ledger, as_of)["file_ledger"]
    return ledger.ledger_overview(warehouse.tables["file_ledger"], new_entries)
