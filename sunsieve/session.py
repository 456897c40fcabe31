"""Spark session setup and shared checkpoint storage for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20
_SETTINGS_LOCK = threading.Lock()
# Per session: the number of active ``releasing_shuffles`` blocks and the config value to restore.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}

# These settings affect only performance and cleanup, never results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.icu.caseMappings.enabled": "false",
    OPEN_FILES_SETTING: "32",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName("sunsieve")
    spark = builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        set_default_conf(spark, key, value)
    return spark


def set_default_conf(spark: SparkSession, key: str, value: str | int) -> None:
    """Set a config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def configure_small_batches(spark: SparkSession) -> None:
    """Default to small Arrow batches for wide rows; the JVM and Python each hold several copies."""
    set_default_conf(spark, _BATCH_BYTES_SETTING, _BATCH_BYTES)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sunsieve-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable immediate shuffle file cleanup for writes and DataFrames created in this block.

    Spark otherwise keeps shuffle files until the next garbage collection, so large shuffles from
    successive phases accumulate on disk. A DataFrame captures the setting at creation time.
    """
    with _SETTINGS_LOCK:
        ref_count, original = _SHUFFLE_CLEANUP_STATE.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_count, original = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original)


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files immediately."""
    with releasing_shuffles(df.sparkSession):
        df_with_cleanup = df.select("*")
    return materialize(df_with_cleanup)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently, so small jobs do not leave cores idle."""
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
