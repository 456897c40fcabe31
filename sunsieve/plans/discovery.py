"""Discover the files to load, and persist input folder state for the next load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from sunsieve.operators.ledger import (
    ACCEPTED,
    accepted_names,
    ledger_names,
    find_new_files,
)
from sunsieve.session import materialize, materialize_with_metric
from sunsieve.sources.cursors import FOLDER, advance_cursors, with_sizes
from sunsieve.sources.landing import LandingFolders
from sunsieve.sources.stamps import MISSING
from sunsieve.sources.tables import Tables
from sunsieve.sources.warehouse import Step


def find_unloaded_files(tables: Tables, listing: DataFrame) -> DataFrame:
    """Return listed CSV files not yet loaded, even by a run that stopped before its ledger step."""
    loaded = ledger_names(tables["file_ledger"]).union(
        accepted_names(tables["file_verdicts"])
    )
    return find_new_files(listing, loaded)


class IncrementalListing:
    """Files that arrived since the folder cursors, plus the ``waiting_files`` of earlier loads.

    A file stays waiting while it is rejected, has no plant or is dated after the landing zone's
    time. A run retries all of those. A watch, which passes the ``watched`` folders, retries only
    those that have changed. ``due`` lists the files to process, of which ``n_owned`` are matched to
    a plant and ``n_strays`` are unmatched.
    """

    def __init__(
        self, step: Step, landing: LandingFolders, watched: DataFrame | None = None
    ):
        self._step, tables = step, step.tables
        folders = landing.folders() if watched is None else watched
        self._found, self._n_cursors = materialize_with_metric(
            advance_cursors(landing, folders, tables["folder_cursors"]),
            count_if(col("file_path").isNull()),
        )
        files = self._candidates(tables)
        unloaded = find_unloaded_files(tables, files).unionByName(
            files.filter("plant_id IS NULL")
        )
        stamp = coalesce("flaw", "stamp")
        has_changed = ~stamp.eqNullSafe(col("tried"))
        is_future = landing.is_ahead(stamp)
        is_due = (
            (has_changed | (watched is None)) & ~stamp.eqNullSafe(MISSING) & ~is_future
        )
        self._files, (self.n_owned, self.n_strays, self._n_changed) = (
            materialize_with_metric(
                with_sizes(landing, unloaded).select(
                    monotonically_increasing_id().alias("file_id"),
                    *FOLDER,
                    "file_path",
                    "size_bytes",
                    when(~is_future, stamp).alias("stamp"),
                    has_changed.alias("changed"),
                    is_due.alias("is_due"),
                ),
                struct(
                    count_if(col("is_due") & col("plant_id").isNotNull()),
                    count_if(col("is_due") & col("plant_id").isNull()),
                    count_if(col("changed") | (col("stamp") == MISSING)),
                ),
            )
        )
        self.due = self._files.filter("is_due").drop("stamp", "changed", "is_due")

    def _candidates(self, tables: Tables) -> DataFrame:
        """Return each discovered or waiting file once, with the stamp its owner last ``tried``."""
        discovered = self._found.dropna(subset="file_path")
        discovered = discovered.select(*FOLDER, "file_path", col("stamp").alias("flaw"))
        if not tables.has_files("waiting_files"):
            return discovered.withColumn("tried", lit(None).cast("string"))
        owner = struct("plant_id", "folder_verdict")
        join_keys = ["folder", "file_path"]
        current = discovered.select(*join_keys, owner.alias("now"), "flaw")
        previous = tables["waiting_files"].select(
            *join_keys, owner.alias("before"), "stamp"
        )
        last_tried = when(col("owner") == col("before"), col("stamp")).alias("tried")
        return materialize(
            current.join(previous, join_keys, "full")
            .withColumn("owner", coalesce("now", "before"))
            .select(*join_keys, "owner.*", "flaw", last_tried)
        )

    def store_cursors(self) -> None:
        """Store the cursors of the scanned folders."""
        if self._n_cursors:
            self._step.revise("folder_cursors", self._found.filter("file_path IS NULL"))

    def store_waiting(self, verdicts: DataFrame) -> None:
        """Store the files not accepted in ``verdicts`` for a later retry.

        A deleted file is dropped only when it is found missing a second time, by which point its
        folder's cursor no longer records it as seen.
        """
        if self.n_owned or self._n_changed:
            accepted = verdicts.filter(col("verdict") == ACCEPTED)
            tracked = self._files.filter(
                col("changed") | ~col("stamp").eqNullSafe(MISSING)
            )
            waiting = tracked.join(accepted, ["plant_id", "file_path"], "left_anti")
            self._step.replace("waiting_files", waiting)
