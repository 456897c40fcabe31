"""Build one trusted time series per plant from its dated archives and stored readings.

For each plant and timestamp, the first reading takes precedence: archived readings by date and ID,
then stored readings by ID. Every reading gets a ``standing`` and none is dropped, so readings and
exclusions can be merged incrementally, in any order, with the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when, zeroifnull

from sunsieve.operators.dedup import PLANT_TIME_KEY, find_duplicate_times
from sunsieve.operators.exclusions import TO_DELETE, compute_purge_outcomes
from sunsieve.operators.skew import Lookup
from sunsieve.session import materialize
from sunsieve.sources.schemas import LATER_COPY, TRUSTED

UNVALIDATED, PURGED = "unvalidated", "purged"
SOURCE_KEY = ["archive_date", "source_id"]
_HISTORY_COLUMNS = [
    *PLANT_TIME_KEY,
    *SOURCE_KEY,
    "reading_id",
    "sensor_values",
    "validated",
]


def from_archives(archived: DataFrame) -> DataFrame:
    """Map archived readings to the history schema. All archived readings are ``validated``."""
    source_cols = {"source_id": col("archived_id"), "validated": lit(True)}
    return archived.withColumns(source_cols).select(*_HISTORY_COLUMNS)


def from_store(readings: DataFrame) -> DataFrame:
    """Map stored readings to the history schema, with a null ``archive_date``."""
    source_cols = {
        "archive_date": lit(None).cast("date"),
        "source_id": col("reading_id"),
        "validated": col("row_status") == "success",
    }
    return readings.withColumns(source_cols).select(*_HISTORY_COLUMNS)


def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming readings into the existing history, keeping one version of each.

    A stored reading arrives again after validation or archiving, as a new version rather than a
    duplicate. Its earliest archived version is kept, or else its latest stored version.
    """
    combined = existing.select(
        *_HISTORY_COLUMNS, lit(True).alias("is_old")
    ).unionByName(incoming.select(*_HISTORY_COLUMNS, lit(False).alias("is_old")))
    # Readings that were never in this store have a null reading_id, so partition them by source_id.
    combined = combined.withColumn("identity", coalesce("reading_id", "source_id"))
    version_counts = combined.dropna(subset="reading_id").groupBy("identity").count()
    multi_version_ids = Lookup(version_counts.filter("count > 1").select("identity"))
    if multi_version_ids.rows.isEmpty():
        return combined.select(*_HISTORY_COLUMNS)
    unmatched, matched = (
        multi_version_ids.join(combined, ["identity"], how, "identity")
        for how in ("anti", "semi")
    )
    precedence = struct(col("archive_date").isNull(), "archive_date", "is_old")
    resolved = matched.groupBy("identity", col("reading_id").isNull()).agg(
        min_by(struct(*_HISTORY_COLUMNS), precedence).alias("reading")
    )
    return unmatched.select(*_HISTORY_COLUMNS).unionByName(resolved.select("reading.*"))


def judge(readings: DataFrame, exclusions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the readings classified by ``standing``, and one row per purged reading and exclusion.

    The first reading per plant and timestamp holds the ``later_copies`` count. It is trusted if it
    is validated and not purged. Later duplicates reference it in ``first`` and never replace it,
    even when it is not trusted.
    """
    precedence = struct(col("archive_date").isNull().alias("is_stored"), *SOURCE_KEY)
    duplicates = find_duplicate_times(readings, F.min(precedence).alias("first"))
    annotated = duplicates.join(readings, PLANT_TIME_KEY, "left", spread_by="source_id")
    is_first = coalesce(col("first") == precedence, lit(True))
    candidates = annotated.filter(is_first & col("validated"))
    outcomes = compute_purge_outcomes(
        candidates.withColumn("reading_id", col("source_id")), exclusions
    )
    removals = materialize(
        outcomes.filter(col("outcome") == TO_DELETE).select(
            *PLANT_TIME_KEY, col("reading_id").alias("source_id"), "exclusion_id"
        )
    )
    purged_keys = removals.select(
        *PLANT_TIME_KEY, lit(True).alias("is_purged")
    ).distinct()
    flagged = Lookup(purged_keys, sparse=True).join(
        annotated, PLANT_TIME_KEY, "left", "source_id", readings
    )
    return (
        flagged.select(
            *_HISTORY_COLUMNS,
            when(~is_first, LATER_COPY)
            .when(~col("validated"), UNVALIDATED)
            .when(col("is_purged"), PURGED)
            .otherwise(TRUSTED)
            .alias("standing"),
            when(is_first, zeroifnull(col("copies") - 1)).alias("later_copies"),
            when(~is_first, col("first").dropFields("is_stored")).alias("first"),
        ),
        removals,
    )
