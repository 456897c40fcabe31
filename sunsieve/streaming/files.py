"""Watch the plants' input folders, loading and validating each export as it arrives.

Batches are incremental: they process new files in modified folders, plus edited rule files and
sheets. A batch with no changes writes nothing.
"""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sunsieve.operators.ledger import ACCEPTED
from sunsieve.plans.fleet import RunOptions, settle_queue
from sunsieve.plans.loading import commit_ledger, load_files, update_inventory
from sunsieve.plans.syncing import sync_edited_settings
from sunsieve.plans.validating import purge_changes, validate_pending
from sunsieve.session import run_concurrently
from sunsieve.sources.landing import LandingFolders
from sunsieve.sources.warehouse import Step
from sunsieve.streaming.folder_source import read_folder_changes
from sunsieve.streaming.runner import StreamRunner

FileJob = Callable[[Step, DataFrame, LandingFolders, RunOptions], None]

_SWEEP_SECONDS = 3600


def _accepted_any(step: Step) -> bool:
    return (
        not step.outputs["file_verdicts"].filter(col("verdict") == ACCEPTED).isEmpty()
    )


def validate_files(
    step: Step, folders: DataFrame, landing: LandingFolders, options: RunOptions
) -> None:
    """Load new files and validate every row, including duplicates, against the stored rules."""
    load_files(step, landing, options.min_rows, folders)
    if _accepted_any(step):
        run_concurrently(
            step.spark, partial(update_inventory, step), partial(commit_ledger, step)
        )
        validate_pending(step, options.policy, grade_all=True)


def process_files(
    step: Step, folders: DataFrame, landing: LandingFolders, options: RunOptions
) -> None:
    """Run the stages before reporting: sync, load, deduplicate, validate and optionally purge.

    Settings changes apply even without new files. Pending readings are validated once a rule is
    added, and with ``purge``, a new exclusion period removes previously validated readings.
    """
    previous_rules_version = step.tables.version("validation_rules")
    run_concurrently(
        step.spark,
        partial(load_files, step, landing, options.min_rows, folders),
        partial(sync_edited_settings, step, options.settings_root),
    )
    process_pending = partial(settle_queue, step, options.policy, gather_dates=True)
    rules_changed = step.tables.version("validation_rules") != previous_rules_version
    if _accepted_any(step):
        run_concurrently(step.spark, process_pending, partial(commit_ledger, step))
    elif rules_changed and not step.tables["pending_readings"].isEmpty():
        process_pending()
    if options.purge:
        purge_changes(step)


def stream_folders(
    runner: StreamRunner,
    landing: LandingFolders,
    options: RunOptions = RunOptions(),
    job: FileJob = process_files,
) -> StreamingQuery:
    """Start a stream that runs ``job`` on the input folders whenever new files arrive."""
    return runner.start(
        read_folder_changes(landing), job, landing, options, name="folders"
    )


def watch_folders(
    runner: StreamRunner,
    landing: LandingFolders,
    options: RunOptions = RunOptions(),
    job: FileJob = process_files,
) -> None:
    """Stream the input folders until the query terminates.

    In-place edits to rejected files or settings do not change any input folder's modification
    time, so the job also runs hourly and when the query finishes.
    """
    query = stream_folders(runner, landing, options, job)
    try:
        finished = False
        while not finished:
            finished, step_key = (
                query.awaitTermination(_SWEEP_SECONDS),
                uuid.uuid4().hex,
            )
            args = landing.folders(), landing, options
            runner.warehouse.apply(job, runner.clock(), *args, key=step_key)
    finally:
        query.stop()
