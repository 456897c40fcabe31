"""A streaming source over the plants' input folders.

Spark's built-in file source lists every file on each trigger, tracks them all on the driver, and
ignores empty and hidden files. This source polls only folder modification times. When any of them
changes, it emits all folders, and per-folder cursors then identify the new files.
"""

import hashlib
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from sunsieve.sources.landing import LandingFolders, folder_names, open_folder
from sunsieve.sources.stamps import file_info, outwait_clock_tick, stamp_of


class _FolderReader(DataSourceStreamReader):
    def __init__(self, root: str, inbox: str):
        self._root, self._inbox = root, inbox

    def initialOffset(self) -> dict:
        return {"state": ""}

    def latestOffset(self) -> dict:
        fs, root = open_folder(self._root)
        paths = (
            f"{root}/{name}{self._inbox}" for name in sorted(folder_names(fs, root))
        )
        folder_infos = [file_info(fs, path) for path in paths]
        outwait_clock_tick(folder_infos)
        fingerprints = [
            (info.path, stamp_of(info) or time.time_ns()) for info in folder_infos
        ]
        return {"state": hashlib.sha256(repr(fingerprints).encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._root)]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return ((name,) for name in folder_names(*open_folder(partition.value)))


class InputFoldersDataSource(DataSource):
    """Emits every ``folder`` under the ``root`` option whenever any folder's ``inbox`` changes."""

    def schema(self) -> str:
        return "folder string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderReader(self.options["root"], self.options["inbox"])


def read_folder_changes(landing: LandingFolders) -> DataFrame:
    """Return a stream that emits a batch of all landing zone folders whenever files arrive."""
    landing.spark.dataSource.register(InputFoldersDataSource)
    reader = landing.spark.readStream.format(InputFoldersDataSource.name())
    return reader.load(root=landing.location, inbox=landing.inbox)
