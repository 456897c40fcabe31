"""Consolidate the dated archives and stored readings into each plant's long-term history.

The history is partitioned by measurement date, and all duplicates of a timestamp share a date. A
new archive, reading or exclusion is therefore merged by reprocessing only the dates it affects.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    row_number,
    struct,
)

from sunsieve.operators import history
from sunsieve.operators.exclusions import is_acceptance, is_purging
from sunsieve.operators.forms import EXCLUSION_KEY
from sunsieve.operators.periods import Dates, to_point_periods
from sunsieve.operators.skew import join_lookup
from sunsieve.plans.archiving import RETAINED_SNAPSHOTS
from sunsieve.plans.validating import PURGE_OPERATION
from sunsieve.session import materialize_with_metric, run_concurrently
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import Step

_EXCLUSION_EFFECT_COLUMNS = ["start_ts", "end_ts", "exclusion_type", "flag"]


def _upsert_exclusions(step: Step) -> DataFrame:
    """Upsert new and updated exclusions, and return the periods whose effect may have changed.

    The history keeps its own copy of the exclusions because archiving truncates the work table.
    """

    def select_effects(table: str, name: str) -> DataFrame:
        id_col = col("exclusion_id").alias(f"{name}_id")
        return step.tables[table].select(
            *EXCLUSION_KEY, id_col, struct(*_EXCLUSION_EFFECT_COLUMNS).alias(name)
        )

    changes, n_changes = materialize_with_metric(
        select_effects("exclusions", "new")
        .join(select_effects("folded_exclusions", "old"), EXCLUSION_KEY, "left")
        .filter(~col("new").eqNullSafe(col("old"))),
        count("*"),
    )
    if n_changes:
        stable_id = coalesce("old_id", "new_id").alias("exclusion_id")
        step.revise(
            "folded_exclusions", changes.select(stable_id, *EXCLUSION_KEY, "new.*")
        )
    periods = changes.select(inline(array("old", "new")))
    return periods.filter(is_purging() | is_acceptance()).select("start_ts", "end_ts")


def _get_unconsolidated_readings(tables: Tables) -> DataFrame:
    """Return readings from new archives, plus stored readings that are new or newly checked."""
    stored = history.from_store(tables["raw_readings"])
    if tables.has_files("folded_readings") and tables.has_files("raw_readings"):
        join_keys = ["reading_id", "validated"]
        merged = (
            tables.on_dates("folded_readings", Dates.of(stored))
            .select(*join_keys)
            .dropna()
        )
        stored = join_lookup(stored, merged, join_keys, "left_anti")
    return history.from_archives(tables["unfolded_archives"]).unionByName(stored)


def _refresh_archive_list(step: Step, retained: int) -> None:
    if not step.tables.has_files("unfolded_archives"):
        return
    keys = ["plant_id", "archive_date"]
    listings = [
        step.tables[name].select(*keys)
        for name in ("unfolded_archives", "all_archives")
    ]
    # A plant has at most one archive per day, which bounds the size of each window partition.
    recency_rank = row_number().over(
        Window.partitionBy("plant_id").orderBy(desc("archive_date"))
    )
    archives = DataFrame.union(*listings).distinct()
    step.replace(
        "all_archives", archives.withColumn("is_expired", recency_rank > retained)
    )


def consolidate_archives(step: Step, retained: int = RETAINED_SNAPSHOTS) -> None:
    """Incrementally update ``reading_history`` from the archives, stored readings and exclusions.

    Later duplicates of a timestamp go to ``history_quarantine``, and each removal is logged once in
    ``history_purge_log``. Consolidated archives older than a plant's latest ``retained`` are listed
    in ``expired_archives``. If nothing has changed, nothing is written.
    """
    tables = step.tables
    changed_periods, incoming, _ = run_concurrently(
        step.spark,
        partial(_upsert_exclusions, step),
        partial(_get_unconsolidated_readings, tables),
        partial(_refresh_archive_list, step, retained),
    )
    step.clear("unfolded_archives")
    dates = Dates(changed_periods.unionByName(to_point_periods(incoming)))
    if not dates:
        return
    readings = history.combine(tables.on_dates("folded_readings", dates), incoming)
    classified, removals = history.judge(readings, tables["folded_exclusions"])

    def log_removals() -> None:
        logged = tables.on_dates("history_purge_log", dates)
        unlogged = step.stamped(removals.join(logged, removals.columns, "left_anti"))
        entries = unlogged.withColumn("operation", lit(PURGE_OPERATION))
        step.append("history_purge_log", entries, gather_dates=True)

    rewrite = partial(
        step.replace_dates, "folded_readings", dates, classified, gather_dates=True
    )
    run_concurrently(step.spark, rewrite, log_removals)
