"""Ledger of accepted files, used to prevent loading a file twice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    struct,
    substring_index,
    zeroifnull,
)

from sunsieve.functions.text import trim
from sunsieve.operators.csv_scan import filter_csv_files
from sunsieve.operators.skew import join_lookup

ACCEPTED = "ACCEPTED"
_FILE_KEY = ["plant_id", "file_name"]


def ledger_names(ledger: DataFrame) -> DataFrame:
    """Extract ``file_name`` from each entry, which may be a padded POSIX or Windows path."""
    basename = substring_index(substring_index("entry", "/", -1), "\\", -1)
    return ledger.select("plant_id", trim(basename).alias("file_name"))


def accepted_names(verdicts: DataFrame) -> DataFrame:
    """Return the ``file_name`` used to record each accepted file."""
    accepted = verdicts.filter(col("verdict") == ACCEPTED)
    return accepted.select("plant_id", trim(col("file_path")).alias("file_name"))


def _drop_known_names(files: DataFrame, known_names: DataFrame) -> DataFrame:
    """Anti-join against ``known_names``, without shuffling them when ``files`` is small."""
    matched = join_lookup(
        known_names, files.select(*_FILE_KEY), _FILE_KEY, "semi", "file_name"
    )
    return files.join(matched.distinct(), _FILE_KEY, "left_anti")


def find_new_files(listing: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return the listed CSV files whose name is new for their plant, regardless of content."""
    csv_files = filter_csv_files(listing.dropna(subset="plant_id"))
    candidates = csv_files.withColumn("file_name", trim(col("file_path")))
    return _drop_known_names(candidates, known_names).select(*listing.columns)


def build_new_entries(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Build entries for accepted files missing from the ledger. Rejected files remain retryable."""
    missing = _drop_known_names(
        accepted_names(verdicts), ledger_names(ledger)
    ).distinct()
    return missing.withColumnRenamed("file_name", "entry")


def ledger_overview(ledger: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return the ledger's distinct file names, with ``is_new`` set for those in ``new_entries``."""
    new_names = ledger_names(new_entries).withColumn("is_new", lit(True))
    return (
        ledger_names(ledger).distinct().join(new_names, _FILE_KEY, "left").fillna(False)
    )


def get_latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Deduplicate verdicts per file, keeping the accepted one if any, otherwise the latest."""
    priority = struct(col("verdict") == ACCEPTED, "created_at")
    latest = max_by(struct("*"), priority).alias("latest")
    return verdicts.groupBy("plant_id", "file_path").agg(latest).select("latest.*")


def find_unmatched_folders(listing: DataFrame) -> DataFrame:
    """Return the ``verdict`` and file count of each folder not matched to exactly one plant."""
    unmatched = listing.select(
        "folder", col("folder_verdict").alias("verdict")
    ).dropna()
    return unmatched.groupBy("folder", "verdict").agg(count("*").alias("files"))


def get_file_outcomes(listing: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the load outcome of every listed file. Unprocessed files are marked ``SKIPPED``."""
    keys = ["plant_id", "file_path"]
    return listing.join(
        verdicts.select(*keys, "verdict", "clean_rows"), keys, "left"
    ).select(
        "folder",
        "file_path",
        "plant_id",
        coalesce("folder_verdict", "verdict", lit("SKIPPED")).alias("verdict"),
        zeroifnull("clean_rows").alias("loaded_rows"),
    )
