"""Queries for the daily reports and their chart data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sunsieve.operators import kpis, reports
from sunsieve.plans import reporting
from sunsieve.queries.context import DEFAULT_AS_OF, create_scratch_warehouse
from sunsieve.sources.warehouse import open_tables


def validated_report(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return today's validated readings in time order, formatted for Spanish spreadsheets."""
    tables = open_tables(spark, folder)
    return reports.validated_report(
        tables["validated_readings"], tables["sensor_catalog"], as_of
    )


def violation_report(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return today's violation details, including the reading timestamp and rule message."""
    tables = open_tables(spark, folder)
    log = tables["violation_log"]
    violations = kpis.with_reading_ts(log, tables["raw_readings"])
    return reports.violation_report(
        violations, tables["validation_rules"], as_of, sized_like=log
    )


def exclusions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's exclusions in three sections by type, latest form first."""
    return reports.exclusions_report(open_tables(spark, folder)["exclusions"])


def error_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plant's daylight errors, latest first, with short values for its notification."""
    tables = open_tables(spark, folder)
    log = tables["violation_log"]
    return reports.error_preview(
        kpis.with_reading_ts(log, tables["raw_readings"]), sized_like=log
    )


def violations_by_column(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count today's errors and alarms per sensor for each plant's bar charts."""
    return kpis.violations_by_column(open_tables(spark, folder)["violation_log"], as_of)


def daytime_violation_share(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each sensor's share of today's daytime errors and alarms for bar and pie charts."""
    tables = open_tables(spark, folder)
    return kpis.daytime_shares(
        kpis.with_reading_ts(tables["violation_log"], tables["raw_readings"]), as_of
    )


def export_daily_reports(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write reports for all active plants and return a manifest of the records in the files."""
    outputs = create_scratch_warehouse(spark, folder).apply(
        reporting.export_reports, as_of
    )
    return outputs["report_manifest"].drop("folder", "created_at")
