"""Read a fleet's tables by name, regardless of where their Parquet files are stored.

Two layouts avoid full table rewrites. A table with ``dated_by`` is partitioned by measurement
date. A table with a ``key`` may have numbered revisions, which are merged on read: their rows
replace all earlier rows with the same key.
"""

import hashlib
from collections.abc import Container
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract

from sunsieve.sources.schemas import BACKING_TABLES, TABLES
from sunsieve.sources.small_files import SmallFiles

# Path components for the date-partitioned and revision layouts.
BY_DATE = "/by_date"
DAY = "day"
REVISION = "/revision="


def get_backing_tables(name: str) -> list[str]:
    """Return the tables that store the rows of ``name``."""
    return BACKING_TABLES.get(name, [name])


def compute_version(*path_lists: object) -> int:
    """Hash path lists into a version. Folders are immutable, so their paths identify the data."""
    return int(hashlib.sha256(repr(list(path_lists)).encode()).hexdigest()[:15], 16)


@dataclass(frozen=True)
class Tables:
    """A catalog of a fleet's tables and their ``paths``. A table without files is empty.

    ``marks`` holds the high-water marks of the IDs that jobs have assigned or processed.
    """

    spark: SparkSession
    paths: dict[str, list[str]]
    marks: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name != "raw_readings":
            return self.read(name, self.paths.get(name, []))
        # All rows in the pending queue's files are current, so shared files are read only once.
        pending_paths = self.paths.get("pending_readings", [])
        checked_paths = [
            path
            for path in self.paths.get("checked_readings", [])
            if path not in pending_paths
        ]
        df = self.read(name, pending_paths)
        return (
            df.union(self.read("checked_readings", checked_paths))
            if checked_paths
            else df
        )

    def has_files(self, name: str) -> bool:
        """Return whether the table has been written to since it was last cleared."""
        return any(self.paths.get(table) for table in get_backing_tables(name))

    def only(self, *names: str) -> "Tables":
        """Return a catalog restricted to the given tables; all others read as empty."""
        backing_tables = [table for name in names for table in get_backing_tables(name)]
        return Tables(
            self.spark, {table: self.paths.get(table, []) for table in backing_tables}
        )

    def version(self, *names: str) -> int:
        """Return a version that changes whenever any of the given tables is written or cleared."""
        return compute_version(*map(self.paths.get, names))

    def divide(
        self, name: str, dates: Container[str], skip: int = 0
    ) -> tuple[list, list]:
        """Split a table's folders into those that may contain the given ISO dates and the rest.

        The oldest ``skip`` paths always go in the second list.
        """
        paths = self.paths.get(name, [])
        matching_paths, other_paths = [], paths[:skip]
        for path in paths[skip:]:
            folders = [path]
            if path.endswith(BY_DATE):
                entries = SmallFiles(self.spark).names(path)
                folders = [
                    f"{path}/{entry}"
                    for entry in sorted(entries)
                    if entry.startswith(DAY)
                ]
            pruned = [
                p for p in folders if BY_DATE in p and p.rpartition("=")[2] not in dates
            ]
            matching_paths += [folder for folder in folders if folder not in pruned]
            other_paths += [path] if pruned == folders else pruned
        return matching_paths, other_paths

    def on_dates(self, name: str, dates: Container[str], skip: int = 0) -> DataFrame:
        """Read a table, pruning partitions outside ``dates``. Unpartitioned files are included."""
        return self.read(name, self.divide(name, dates, skip)[0])

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Read a table from the given paths, keeping the latest revision of each key."""
        table = TABLES[name]
        revision_paths = [path for path in paths if REVISION in path]
        partitioned_paths = [path for path in paths if BY_DATE in path]
        flat_paths = [
            path for path in paths if REVISION not in path and BY_DATE not in path
        ]

        def scan(folders: list[str]) -> DataFrame:
            reader = self.spark.read.schema(table.schema)
            return reader.parquet(
                *folders, recursiveFileLookup=folders is partitioned_paths
            )

        dfs = [
            scan(folders).filter(table.row_filter)
            for folders in (flat_paths, partitioned_paths)
            if folders
        ]
        if revision_paths:
            revision = regexp_extract(
                "_metadata.file_path", rf".*{REVISION}(\d+)/", 1
            ).cast("int")
            latest_df = (
                scan(revision_paths)
                .withColumn("revision", revision)
                .withColumn(
                    "newest", F.max("revision").over(Window.partitionBy(*table.key))
                )
                .filter("revision = newest" if len(revision_paths) > 1 else "true")
                .drop("revision", "newest")
            )
            keys_df = scan(revision_paths).select(*table.key)
            dfs = [
                latest_df,
                *(df.join(keys_df, list(table.key), "left_anti") for df in dfs),
            ]
        if not dfs:
            return self.spark.createDataFrame([], table.schema).limit(0)
        return reduce(DataFrame.unionByName, dfs)
