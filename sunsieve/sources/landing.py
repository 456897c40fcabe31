"""Landing zone for plant exports, backed by either folders or a table of whole files.

Both backends list files and read selected ones in line-aligned blocks, so a large export can be
parsed in parallel. Spark's file sources are unsuitable for the folder backend: they skip empty
files and names that start with ``_``, strip byte-order marks, and cannot use a join to select
the new files among millions.
"""

import copy
import io
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    decode,
    encode,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    when,
)

from sunsieve.functions.numbers import integer_divide
from sunsieve.functions.times import moment
from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize
from sunsieve.sources.stamps import modified_after

# Latin-1 decoding never fails and is reversible, so it lets string functions work on bytes.
LATIN_1 = "ISO-8859-1"
BLOCK_BYTES = 1 << 20
# A task flushes its read buffer once it reaches this size.
_MAX_BUFFER_BYTES = 2 << 20
# Placeholder listing entry, with a null size, for a folder that could not be listed.
UNLISTED_FILES = "*.csv"
UNKNOWN_FOLDER = "UNKNOWN_FOLDER"
SHARED_FOLDER = "SHARED_FOLDER"
# In the nested layout, a plant's folder has one subfolder for its exports and one for its reports.
INPUT_FOLDER, OUTPUT_FOLDER = "input", "output"


@dataclass(frozen=True)
class ExportStyle:
    """Parsing options for a fleet's exports. Each option adds a pass over the new files.

    With ``multiline``, quoted fields may contain line breaks. With ``drop_empty_columns``, columns
    that are empty throughout a file are dropped before sensors are mapped by position. This handles
    spacer columns, but if a sensor reports nothing all day, its file is rejected or it is assigned
    the adjacent column's values.
    """

    multiline: bool = False
    drop_empty_columns: bool = False


class Landing(ABC):
    """A fleet's input folders. ``report_root`` is their root if reports are written back there."""

    report_root: str | None = None

    def __init__(self, block_bytes: int, style: ExportStyle):
        self._block_bytes = block_bytes
        self.style = style

    @abstractmethod
    def until(self, as_of: datetime) -> "Landing":
        """Return a view that defers files arriving after ``as_of`` to a later load."""

    @abstractmethod
    def files(self, recursive: bool = False) -> DataFrame:
        """List files with ``file_id``, ``plant_id``, relative ``file_path`` and ``size_bytes``."""

    @abstractmethod
    def blocks(self, files: DataFrame, num_partitions: int) -> DataFrame:
        """Explode the listing into one row per zero-based ``block_no``, with its ``content``.

        Every file has at least one block, and unreadable content is null. Nothing is persisted:
        each action on the result rereads the files, using ``num_partitions`` tasks.
        """

    @abstractmethod
    def reread(self, blocks: Lookup, num_partitions: int) -> DataFrame:
        """Reread the blocks and add their ``content`` to the block metadata rows."""


class LandingTable(Landing):
    """A landing zone backed by the ``landing_files`` table."""

    def __init__(
        self,
        landing_files: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        style: ExportStyle = ExportStyle(),
    ):
        super().__init__(block_bytes, style)
        self._table = landing_files

    def until(self, as_of: datetime) -> "LandingTable":
        arrived_files = self._table.filter(col("arrived_at") <= moment(as_of))
        return LandingTable(arrived_files, self._block_bytes, self.style)

    def files(self, recursive: bool = False) -> DataFrame:
        size = octet_length("file_bytes").cast("bigint").alias("size_bytes")
        listing = self._table.select("file_id", "plant_id", "file_path", size)
        return listing if recursive else listing.filter(~col("file_path").contains("/"))

    def blocks(self, files: DataFrame, num_partitions: int) -> DataFrame:
        block_pattern = rf"(?s)\A\z|.{{1,{self._block_bytes}}}+[^\n]*+\n?"
        blocks = regexp_extract_all(
            decode("file_bytes", LATIN_1), lit(block_pattern), 0
        )
        contents = self._table.select("file_id", "file_bytes")
        return (
            join_lookup(contents, files, ["file_id"], spread_by="file_id")
            .select(*files.columns, posexplode(blocks).alias("block_no", "content"))
            .withColumn("content", encode("content", LATIN_1))
            .repartition(num_partitions, "file_id", "block_no")
        )

    def reread(self, blocks: Lookup, num_partitions: int) -> DataFrame:
        contents = self.blocks(blocks.rows.select("file_id").distinct(), num_partitions)
        return blocks.join(contents, ["file_id", "block_no"], spread_by="block_no")


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or URI to an Arrow filesystem and a path within it."""
    if not re.match(r"\w+:/", folder):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    filesystem, path = fs.FileSystem.from_uri(
        re.sub("^s3a:", "s3:", folder).replace(" ", "%20")
    )
    return filesystem, path.rstrip("/")


def folder_names(filesystem: fs.FileSystem, root: str) -> list[str]:
    """Return the names of the folders directly under ``root``."""
    entries = filesystem.get_file_info(fs.FileSelector(root))
    return [entry.base_name for entry in entries if not entry.is_file]


def _list_folder(
    filesystem: fs.FileSystem, folder: str, recursive: bool
) -> dict[str, int | None]:
    try:
        entries = filesystem.get_file_info(fs.FileSelector(folder, recursive=recursive))
        return {
            entry.path[len(folder) + 1 :]: entry.size
            for entry in entries
            if entry.is_file
        }
    except (OSError, UnicodeError):
        return {UNLISTED_FILES: None}


def _read_lines(
    filesystem: fs.FileSystem, path: str, start: int, length: int
) -> bytes | None:
    """Read the complete lines that begin in the byte range ``[start, start + length)``."""
    try:
        with io.BufferedReader(filesystem.open_input_file(path)) as file:
            if start > 0:
                file.seek(start - 1)
                file.readline(length + 1)
            content = file.read(max(0, start + length - file.tell()))
            return (
                content + file.readline()
                if content and content[-1:] != b"\n"
                else content
            )
    except OSError:
        return None


def _chunk_into_arrays(contents: Iterable[bytes | None]) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for content in contents:
        buffer.append(content)
        buffered_bytes += len(content or b"")
        if buffered_bytes >= _MAX_BUFFER_BYTES:
            yield pa.array(buffer, pa.binary())
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.array(buffer, pa.binary())


def _resolve_folder_owner() -> Column:
    """Resolve ``folder`` to a plant ID by unique code, or parse it as an ID if no code matches."""
    folder = col("folder")
    parsed_id = when(folder.rlike(r"\A(0|-?[1-9][0-9]*)\z"), folder.try_cast("bigint"))
    return when(col("owners") == 1, col("owner")).when(
        col("owners").isNull(), parsed_id
    )


class LandingFolders(Landing):
    """A landing zone with one folder per plant, listed and read on the executors.

    ``codes`` maps each ``plant_id`` to its ``folder`` name. Files are stored directly in a plant's
    folder or, if ``nested``, in its ``INPUT_FOLDER``. The listing includes each file's ``folder``.
    If a folder does not map to exactly one plant, ``plant_id`` is null and ``folder_verdict`` gives
    the reason. ``file_id`` is not stable across listings, and modification time is used as the
    arrival time.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        block_bytes: int = BLOCK_BYTES,
        codes: DataFrame | None = None,
        nested: bool = False,
        style: ExportStyle = ExportStyle(),
    ):
        super().__init__(block_bytes, style)
        self.root = root
        self.spark = spark
        self.inbox = f"/{INPUT_FOLDER}" if nested else ""
        self.report_root = root if nested else None
        self._system, self._path = open_folder(root)
        self.location = (
            self._path if isinstance(self._system, fs.LocalFileSystem) else root
        )
        self._codes, self._as_of = codes, None

    def _folder_names(self) -> list[str]:
        return folder_names(self._system, self._path)

    def folders(self) -> DataFrame:
        """Return one row per ``folder`` name."""
        names = pa.array(self._folder_names(), pa.string())
        return self.spark.createDataFrame(pa.table({"folder": names}))

    def until(self, as_of: datetime) -> "LandingFolders":
        view = copy.copy(self)
        view._as_of = as_of
        return view

    def is_ahead(self, stamp: Column) -> Column:
        """Return whether a file with this stamp is deferred to a later load; see ``until``."""
        return lit(False) if self._as_of is None else modified_after(stamp, self._as_of)

    def with_owners(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Add the ``plant_id`` and ``folder_verdict`` of each row's ``folder``."""
        if self._codes is None:
            joined = df.withColumns(
                dict.fromkeys(["owner", "owners"], lit(None).cast("long"))
            )
        else:
            owner_aggs = F.min("plant_id").alias("owner"), count("*").alias("owners")
            owners = self._codes.groupBy("folder").agg(*owner_aggs)
            joined = join_lookup(df, owners, ["folder"], "left", spread_by)
        verdict = when(col("owners") > 1, SHARED_FOLDER).when(
            _resolve_folder_owner().isNull(), UNKNOWN_FOLDER
        )
        owner_columns = _resolve_folder_owner().alias("plant_id"), verdict.alias(
            "folder_verdict"
        )
        return joined.select(*df.columns, *owner_columns)

    def files(self, recursive: bool = False) -> DataFrame:
        filesystem = self._system
        root = self._path
        input_subdir = self.inbox

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {"folder": "string", "file_path": "string", "size_bytes": "int64"}
            )
            for batch in batches:
                for folder in batch["folder"].to_pylist():
                    sizes = _list_folder(
                        filesystem, f"{root}/{folder}{input_subdir}", recursive
                    )
                    columns = [[folder] * len(sizes), list(sizes), list(sizes.values())]
                    yield pa.record_batch(columns, schema=schema)

        ddl_schema = "folder string, file_path string, size_bytes bigint"
        listing = self.with_owners(
            self.folders().mapInArrow(list_folders, ddl_schema), "file_path"
        )
        return materialize(listing.withColumn("file_id", monotonically_increasing_id()))

    def blocks(self, files: DataFrame, num_partitions: int) -> DataFrame:
        last_block = integer_divide(
            greatest(col("size_bytes") - 1, lit(0)), self._block_bytes
        )
        block_no = explode(sequence(lit(0), last_block.cast("int")))
        return self._with_content(
            files.withColumn("block_no", block_no), num_partitions
        )

    def reread(self, blocks: Lookup, num_partitions: int) -> DataFrame:
        return self._with_content(blocks.rows, num_partitions)

    def _with_content(self, blocks: DataFrame, num_partitions: int) -> DataFrame:
        filesystem = self._system
        root = self._path
        block_bytes = self._block_bytes

        @arrow_udf("binary")
        def read_blocks(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for paths, block_numbers in batches:
                yield from _chunk_into_arrays(
                    _read_lines(
                        filesystem,
                        f"{root}/{path}",
                        block_no * block_bytes,
                        block_bytes,
                    )
                    for path, block_no in zip(
                        paths.to_pylist(), block_numbers.to_pylist()
                    )
                )

        path = concat("folder", lit(f"{self.inbox}/"), "file_path")
        repartitioned = blocks.repartition(num_partitions, "file_id", "block_no")
        return repartitioned.withColumn("content", read_blocks(path, "block_no"))
