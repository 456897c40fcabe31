"""Command-line interface, with one subcommand per scheduled or manually triggered job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from sunsieve import queries
from sunsieve.operators.catalog import get_plant_folders
from sunsieve.operators.validation import Policy
from sunsieve.plans import (
    archiving,
    consolidating,
    fleet,
    loading,
    reporting,
    syncing,
    validating,
)
from sunsieve.session import build_session
from sunsieve.sources.landing import ExportStyle, LandingFolders
from sunsieve.sources.warehouse import Warehouse, open_tables
from sunsieve.streaming.files import watch_folders
from sunsieve.streaming.runner import StreamRunner

_MAX_DISPLAY_ROWS = 50


def _is_query(signature: inspect.Signature) -> bool:
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    return has_query_params and signature.return_annotation is DataFrame


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in queries by name: functions from ``(spark, folder)`` to a DataFrame."""
    names = [module.name for module in pkgutil.iter_modules(queries.__path__)]
    modules = [importlib.import_module(f"{queries.__name__}.{name}") for name in names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _is_query(inspect.signature(function))
    }


def _landing(warehouse: Warehouse, given: argparse.Namespace) -> LandingFolders:
    codes = get_plant_folders(warehouse.tables["plants"])
    style = ExportStyle(given.multiline, getattr(given, "drop_empty_columns", False))
    return LandingFolders(
        warehouse.spark, given.landing, codes=codes, nested=given.nested, style=style
    )


def _build_run_options(given: argparse.Namespace) -> fleet.RunOptions:
    policy = Policy(blanket_waivers=given.blanket_waivers)
    return fleet.RunOptions(
        given.min_rows, policy, getattr(given, "purge", False), given.settings
    )


def _adopt(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Initialize a warehouse from exported Parquet tables."""
    warehouse.adopt(open_tables(warehouse.spark, given.export))


def _settings(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Import and sync the plant list and each plant's rule file, ledger and form export."""
    imported = warehouse.apply(
        syncing.import_settings, given.as_of, given.plant_list, given.plants_root
    )
    return imported["listed"].select("plant_id", "plant_code", "plant_name", "outcome")


def _onboard(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Infer the sensors of new plants from their CSV headers."""
    onboarded = warehouse.apply(
        loading.onboard_plants, given.as_of, _landing(warehouse, given)
    )
    return onboarded["sensor_catalog"]


def _run(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Load, validate and report for the whole fleet."""
    return fleet.run_fleet(
        warehouse, _landing(warehouse, given), given.as_of, _build_run_options(given)
    )


def _cycle(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Run the fleet pipeline and audit, then archive and clear the work tables."""
    return fleet.daily_cycle(
        warehouse, _landing(warehouse, given), given.as_of, _build_run_options(given)
    )


def _catch_up(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Backfill daily cycles from a start time, each using the files modified by its run time."""
    day_offsets = range(max((given.as_of - given.since).days, 0) + 1)
    run_times = [given.since + timedelta(days=offset) for offset in day_offsets]
    return fleet.catch_up(
        warehouse, _landing(warehouse, given), run_times, _build_run_options(given)
    )


def _consolidate(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Merge new archives, readings and exclusions into the long-term history."""
    merged = warehouse.apply(consolidating.consolidate_archives, given.as_of)[
        "folded_readings"
    ]
    return merged.groupBy("plant_id", "standing").count()


def _watch(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Sync, load, deduplicate and validate as files arrive; the next run reports on them."""
    runner = StreamRunner(warehouse, interval=given.every)
    watch_folders(runner, _landing(warehouse, given), _build_run_options(given))


def _audit(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Write the fleet audit summary."""
    return warehouse.apply(reporting.audit_fleet, given.as_of)["fleet_audits"]


def _purge(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Remove validated readings in retroactively excluded periods."""
    outcomes = validating.build_purge_report(
        warehouse.apply(validating.purge_excluded, given.as_of)
    )
    return outcomes.groupBy("plant_id", "outcome").count()


def _archive(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Snapshot all tables and clear the work tables."""
    return warehouse.apply(archiving.archive_tables, given.as_of)["snapshots"]


def _restore(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Restore an archived snapshot into an existing or new warehouse."""
    warehouse.apply(archiving.restore_snapshot, given.as_of, given.snapshot)


def _compact(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Compact tables fragmented by many small appends."""
    warehouse.apply(archiving.compact_tables, given.as_of)


def _unused(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """List data folders that are no longer referenced by any table."""
    for folder in warehouse.unused_folders():
        print(folder)


def _query(warehouse: Warehouse, given: argparse.Namespace) -> DataFrame:
    """Run a built-in, read-only query against a warehouse or an export."""
    query = discover_queries()[given.name]
    kwargs = (
        {"as_of": given.as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    return query(warehouse.spark, warehouse.root, **kwargs)


_ARGUMENTS = {
    "warehouse": {"help": "the folder that holds the fleet's tables"},
    "export": {"help": "a folder with one <table>.parquet for each table"},
    "snapshot": {
        "help": "one plant's snapshot folder, or its parent for the whole fleet"
    },
    "plant_list": {"help": "the JSON file that lists the plants"},
    "plants_root": {
        "help": "the folder with a subfolder of settings for each plant code"
    },
    "landing": {
        "help": "the folder with a subfolder of CSV exports for each plant code"
    },
    "since": {"type": datetime.fromisoformat, "help": "the time of the first cycle"},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time of the run, by default now; repeat it to resume a run that stopped",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet, instead of a preview"
    },
    "--min-rows": {
        "type": int,
        "default": 0,
        "help": "reject files with fewer clean rows",
    },
    "--blanket-waivers": {
        "action": "store_true",
        "help": "let exclusions without variables waive every sensor",
    },
    "--nested": {
        "action": "store_true",
        "help": "read exports from <code>/input, and write reports to <code>/output",
    },
    "--multiline": {
        "action": "store_true",
        "help": "let quoted fields hold line breaks",
    },
    "--drop-empty-columns": {
        "action": "store_true",
        "help": "ignore columns that are empty throughout a file; later ones move left",
    },
    "--settings": {
        "help": "read rule files and form exports anew from this folder first"
    },
    "--purge": {
        "action": "store_true",
        "help": "purge excluded periods after validating",
    },
    "--every": {"help": 'keep watching at this interval, such as "1 minute"'},
}
_LANDING_ARGS = ("landing", "--nested", "--multiline")
_VALIDATION_ARGS = (
    *_LANDING_ARGS,
    "--drop-empty-columns",
    "--settings",
    "--min-rows",
    "--blanket-waivers",
)
_DATED_OUTPUT_ARGS = ("--as-of", "--output")
_COMMANDS = {
    "adopt": (_adopt, "export"),
    "settings": (_settings, "plant_list", "plants_root", *_DATED_OUTPUT_ARGS),
    "onboard": (_onboard, *_LANDING_ARGS, *_DATED_OUTPUT_ARGS),
    "run": (_run, *_VALIDATION_ARGS, "--purge", *_DATED_OUTPUT_ARGS),
    "cycle": (_cycle, *_VALIDATION_ARGS, "--purge", *_DATED_OUTPUT_ARGS),
    "catch-up": (_catch_up, *_VALIDATION_ARGS, "since", "--purge", *_DATED_OUTPUT_ARGS),
    "watch": (_watch, *_VALIDATION_ARGS, "--purge", "--every"),
    "audit": (_audit, *_DATED_OUTPUT_ARGS),
    "purge": (_purge, *_DATED_OUTPUT_ARGS),
    "archive": (_archive, *_DATED_OUTPUT_ARGS),
    "consolidate": (_consolidate, *_DATED_OUTPUT_ARGS),
    "restore": (_restore, "snapshot"),
    "compact": (_compact,),
    "unused": (_unused,),
    "query": (_query, "name", *_DATED_OUTPUT_ARGS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sunsieve", description="Data quality for solar fleets."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (action, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for argument in ("warehouse", *arguments):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            action=action, as_of=datetime.now().replace(microsecond=0)
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then preview its result or write it to Parquet."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("sunsieve")
    logger.setLevel(logging.INFO)
    logger.info("Running as of %s", args.as_of.isoformat())
    warehouse = Warehouse(build_session(), args.warehouse)
    if (
        args.action not in (_adopt, _settings, _restore, _query)
        and not warehouse.exists()
    ):
        raise SystemExit(
            f"No warehouse in {warehouse.root}; start one with settings or adopt"
        )
    result = args.action(warehouse, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
        logger.info(
            "At most %d rows are shown; --output FOLDER stores them all",
            _MAX_DISPLAY_ROWS,
        )
