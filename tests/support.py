"""Shared test helpers for building small DataFrames and comparing results with reference SQL."""

import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sunsieve.operators.skew import HOT_KEY_SETTING
from sunsieve.sources.schemas import INPUT_TABLES, READING_SCHEMA, TABLES

# Force the large-scale query plans: disable broadcast joins and treat even small keys as hot.
LARGE_FLEET_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "6",
    HOT_KEY_SETTING: "1",
}


def sample_folder(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-03-19 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-03-19 {text}")


def to_decimals(*values: float | str | None) -> list[Decimal | None]:
    """Convert sensor values to decimals, preserving nulls."""
    return [None if value is None else Decimal(str(value)) for value in values]


def _to_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(columns, row)) for row in rows]), schema
    )


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Create a DataFrame for the named table. ``plant_id`` defaults to 1, other columns to null."""
    schema = TABLES[name].schema
    return spark.createDataFrame(
        _to_arrow_table(schema, [{"plant_id": 1} | row for row in rows]), schema
    )


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet export of all input tables, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, spec in INPUT_TABLES.items():
        rows = [{"plant_id": 1} | row for row in tables.get(name, [])]
        schema = READING_SCHEMA if name == "raw_readings" else spec.schema
        pq.write_table(_to_arrow_table(schema, rows), folder / f"{name}.parquet")
    return str(folder)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only ``columns``."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_sort_key)


def create_duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return connection


def _values_match(got: object, expected: object) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        return math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-9)
    return got == expected


def assert_same_rows(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> int:
    """Assert that ``df`` matches the SQL query's columns and rows, and return the row count."""
    relation = connection.sql(sql)
    assert df.columns == list(relation.columns)
    got = collect_sorted_rows(df)
    expected = sorted(relation.fetchall(), key=_sort_key)
    for got_row, expected_row in zip(got, expected):
        assert all(
            map(_values_match, got_row, expected_row)
        ), f"{got_row} != {expected_row}"
    assert len(got) == len(expected), f"{len(got)} rows instead of {len(expected)}"
    return len(got)


def compare_with_sql(
    spark: SparkSession,
    folder: str,
    queries: dict[str, tuple[Callable[..., DataFrame], str]],
) -> dict[str, Future]:
    """Run ``assert_same_rows`` on each query and its reference SQL, concurrently to save time."""

    def compare(query: Callable[..., DataFrame], sql: str) -> int:
        with create_duckdb_views(folder) as connection:
            return assert_same_rows(query(spark, folder), connection, sql)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, *pair) for name, pair in queries.items()}
