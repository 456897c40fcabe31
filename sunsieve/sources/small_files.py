"""Metadata file access using the same file systems and credentials as Spark."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class SmallFiles:
    """Lists, reads and creates small text files through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, so it resolves identically in every process."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the entry names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        if not fs.exists(hadoop_path):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files in a folder."""
        fs, hadoop_path = self._locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        """Create a folder if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)

    def read(self, path: str) -> str:
        """Return the contents of a text file."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def create(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        fs, hadoop_path = self._locate(path)
        temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not create {path}")
