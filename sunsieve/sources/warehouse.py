"""Persistent fleet state: immutable Parquet folders tracked by a commit log.

A job step often changes several tables, but Parquet has no transactions. Each step therefore
writes only new folders, then publishes a single commit listing the folders of every table. Changes
are invisible until that commit exists, and a committed step is never rerun. Nothing is overwritten
or deleted. Only one process may write at a time.
"""

import logging
import threading
import uuid
from collections.abc import Callable, Container, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sunsieve.functions.times import moment
from sunsieve.operators.skew import join_lookup
from sunsieve.session import (
    OPEN_FILES_SETTING,
    SQL_DEFAULTS,
    set_default_conf,
    releasing_shuffles,
)
from sunsieve.sources.commit_log import Commit, CommitLog
from sunsieve.sources.schemas import INPUT_TABLES, TABLES
from sunsieve.sources.small_files import SmallFiles
from sunsieve.sources.tables import BY_DATE, DAY, REVISION, Tables, get_backing_tables

logger = logging.getLogger(__name__)

COMPRESSION = "zstd"
# Readings are wide. Small row groups let scans skip days and let several tasks share a file.
# Statistics on ``sensor_values`` mix all sensors, so they are useless for data skipping.
_READING_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 1 << 15,
    "parquet.column.statistics.enabled#sensor_values.list.element": False,
    "parquet.size.statistics.enabled": False,
}
_MAX_REVISIONS = 16


class VerificationError(RuntimeError):
    """Raised when a step's output fails read-back verification. Nothing is committed."""


class Outputs:
    """A step's outputs by name, including any extra columns. Unwritten tables read as empty."""

    def __init__(self, spark: SparkSession, commit: Commit):
        self._spark = spark
        self._commit = commit

    def __getitem__(self, name: str) -> DataFrame:
        if name in TABLES and name not in self._commit.outputs:
            return Tables(self._spark, {})[name]
        path, schema = self._commit.outputs[name]
        return self._spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


class Step:
    """A job's warehouse transaction. Uncommitted changes are visible only in its own ``tables``."""

    def __init__(self, spark: SparkSession, root: str, commit: Commit, as_of: datetime):
        self.spark = spark
        self.as_of = as_of
        self.marks = commit.marks
        self.tables = Tables(spark, commit.paths, commit.marks)
        self.outputs = Outputs(spark, commit)
        self._commit = commit
        self._root = root

    def new_name(self) -> str:
        """Generate a unique folder name prefixed with the step's timestamp."""
        return f"{self.as_of:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def new_folder(self, prefix: str) -> str:
        """Generate a unique warehouse path under ``prefix``."""
        return f"{self._root}/{prefix}/{self.new_name()}"

    def stamped(self, df: DataFrame, column: str = "created_at") -> DataFrame:
        """Add the step's timestamp as ``column``."""
        return df.withColumn(column, moment(self.as_of))

    def last_id(self, table: str) -> int:
        """Return the table's ID high-water mark. Clearing the table does not reset it."""
        id_column = TABLES[table].id_column
        if id_column not in self.marks:
            self.marks[id_column] = (
                self.tables[table].agg(F.max(id_column)).first()[0] or 0
            )
        return self.marks[id_column]

    def _write(
        self, name: str, df: DataFrame, *partition_by: str, subfolder: str = ""
    ) -> str:
        path = self.new_folder(f"data/{name}") + subfolder
        observation = Observation()
        id_column = TABLES[name].id_column if name in TABLES else None
        tracks_ids = id_column in self.marks
        if tracks_ids:
            df = df.observe(observation, F.max(id_column).alias("last"))
        write_options = _READING_WRITE_OPTIONS if "sensor_values" in df.columns else {}
        # Concurrent writers, one per date, avoid a sort and spill in each task.
        set_default_conf(
            df.sparkSession, OPEN_FILES_SETTING, SQL_DEFAULTS[OPEN_FILES_SETTING]
        )
        writer = df.write.options(compression=COMPRESSION, **write_options)
        writer.partitionBy(*partition_by).parquet(path)
        if tracks_ids and observation.get["last"] is not None:
            self.marks[id_column] = max(self.marks[id_column], observation.get["last"])
        return path

    def _note_output(self, name: str, path: str, df: DataFrame) -> DataFrame:
        self._commit.outputs[name] = (path, ", ".join(map(" ".join, df.dtypes)))
        return self.outputs[name]

    def keep(self, name: str, df: DataFrame, gather_dates: bool = False) -> DataFrame:
        """Write a step output and read it back, without modifying any table.

        For date-partitioned tables, ``gather_dates`` shuffles to avoid a file per task and date.
        """
        ts_column = TABLES[name].dated_by if name in TABLES else None
        if ts_column is None:
            return self._note_output(name, self._write(name, df), df)
        dated_df = df.withColumn(DAY, col(ts_column).cast("date"))
        dated_df = dated_df.hint("rebalance", DAY) if gather_dates else dated_df
        return self._note_output(
            name, self._write(name, dated_df, DAY, subfolder=BY_DATE), df
        )

    def split(
        self,
        df: DataFrame,
        condition: Column,
        matched_name: str,
        unmatched_name: str,
        order: Sequence[str] = (),
    ) -> list[DataFrame]:
        """Write two step outputs in one pass: rows matching ``condition``, and all other rows."""
        routed_df = df.withColumn(
            "output", when(condition, matched_name).otherwise(unmatched_name)
        )
        if order:
            routed_df = routed_df.sortWithinPartitions("output", *order)
        path = self._write(unmatched_name, routed_df, "output")
        folders = {
            name: f"{path}/output={name}" for name in (matched_name, unmatched_name)
        }
        for folder in folders.values():
            SmallFiles(self.spark).make_folder(folder)
        return [self._note_output(name, folder, df) for name, folder in folders.items()]

    def attach(
        self,
        table: str,
        output: str | None = None,
        replace: bool = False,
        exclude: str = "",
    ) -> None:
        """Register an output's files with the backing tables. ``output`` defaults to ``table``."""
        path, _ = self._commit.outputs[output or table]
        for backing_table in set(get_backing_tables(table)) - {exclude}:
            existing_paths = (
                [] if replace else self._commit.paths.get(backing_table, [])
            )
            self._commit.paths[backing_table] = [*existing_paths, path]

    def append(
        self, table: str, df: DataFrame, gather_dates: bool = False
    ) -> DataFrame:
        """Append ``df`` to a table and read back the written rows."""
        written_df = self.keep(table, df, gather_dates)
        self.attach(table)
        return written_df

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and read back the written rows."""
        written_df = self.keep(table, df)
        self.attach(table, replace=True)
        return written_df

    def replace_dates(
        self,
        table: str,
        dates: Container[str],
        df: DataFrame,
        gather_dates: bool = False,
        skip: int = 0,
    ) -> None:
        """Replace the data selected by ``Tables.on_dates`` with ``df``, keeping all other files."""
        _, retained_paths = self.tables.divide(table, dates, skip)
        self.keep(table, df, gather_dates)
        self._commit.paths.update(
            dict.fromkeys(get_backing_tables(table), retained_paths)
        )
        self.attach(table)

    def current(self, table: str, updates_df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``updates_df``."""
        key = list(TABLES[table].key)
        return join_lookup(
            self.tables[table], updates_df.select(*key), key, "left_semi", key[0]
        )

    def revise(self, table: str, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key without rewriting the table, and read back the written rows."""
        paths = self._commit.paths.get(table)
        if not paths:
            return self.append(table, df)
        revision_paths = [path for path in paths if REVISION in path]
        if len(revision_paths) >= _MAX_REVISIONS:
            paths, compacted_df = paths[: -len(revision_paths)], self.tables.read(
                table, revision_paths
            )
            paths.append(
                self._write(table, compacted_df, subfolder=f"{REVISION}{len(paths)}")
            )
        path = self._write(table, df, subfolder=f"{REVISION}{len(paths)}")
        self._commit.paths[table] = [*paths, path]
        return self._note_output(table, path, df)

    def clear(self, table: str) -> None:
        """Truncate a table, preserving its ID high-water mark."""
        if TABLES[table].id_column:
            self.last_id(table)
        self._commit.paths.update(
            {backing_table: [] for backing_table in get_backing_tables(table)}
        )


class Warehouse:
    """Fleet state stored under ``root``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = SmallFiles(spark)
        self.root = self._files.absolute(root)
        self._log = CommitLog(self._files, self.root)
        self._one_step_at_a_time = threading.Lock()

    def exists(self) -> bool:
        """Return whether the warehouse has any commits."""
        return self._log.latest().number > 0

    @property
    def tables(self) -> Tables:
        """The tables as of the latest commit."""
        commit = self._log.latest()
        return Tables(self.spark, commit.paths, commit.marks)

    def adopt(self, tables: Tables) -> None:
        """Initialize from existing tables. Their files are read in place and never modified."""
        if self.exists():
            raise FileExistsError(f"{self.root} already holds a warehouse")
        self._log.publish(Commit(1, "adopt", tables.paths, tables.marks))

    def apply(
        self,
        job: Callable[..., None],
        as_of: datetime,
        *args: Any,
        key: str | None = None,
    ) -> Outputs:
        """Run ``job(step, *args)`` and commit its changes, unless the step is already committed.

        The job name and ``key`` (default: ``as_of``) form the idempotency key. The step's outputs
        are returned whether it ran or was skipped.
        """
        step_name = f"{job.__name__}-{key or format(as_of, '%Y%m%dT%H%M%S.%f')}"
        with self._one_step_at_a_time:
            commit = self._log.find(step_name)
            if commit is None:
                commit = self._log.latest().followed_by(step_name)
                with releasing_shuffles(self.spark):
                    job(Step(self.spark, self.root, commit, as_of), *args)
                self._log.publish(commit)
        logger.info("%s is published as commit %d", step_name, commit.number)
        return Outputs(self.spark, commit)

    def unused_folders(self) -> list[str]:
        """List data folders that no table references. They can be deleted between runs."""
        data_root = f"{self.root}/data"
        depth = data_root.count("/") + 3
        paths = {
            path for table_paths in self.tables.paths.values() for path in table_paths
        }
        referenced = {"/".join(path.split("/")[:depth]) for path in paths}
        output_roots = [f"{data_root}/{name}" for name in self._files.names(data_root)]
        written = {
            f"{root}/{name}"
            for root in output_roots
            for name in self._files.names(root)
        }
        partly_referenced = {
            path.rpartition("/")[0] for path in paths if f"{BY_DATE}/" in path
        } - paths
        partitions = {
            f"{p}/{name}"
            for p in partly_referenced
            for name in self._files.names(p)
            if DAY in name
        }
        return sorted((written - referenced) | (partitions - paths))


def open_tables(spark: SparkSession, folder: str) -> Tables:
    """Open ``folder`` as a warehouse, or as an export with one ``<table>.parquet`` per table."""
    warehouse = Warehouse(spark, folder)
    if warehouse.exists():
        return warehouse.tables
    entries = SmallFiles(spark).names(folder)
    paths = {
        backing_table: [f"{warehouse.root}/{name}.parquet"]
        for name in INPUT_TABLES
        if f"{name}.parquet" in entries
        for backing_table in get_backing_tables(name)
    }
    if not paths:
        raise FileNotFoundError(
            f"{folder} holds neither a warehouse nor exported tables"
        )
    return Tables(spark, paths)
