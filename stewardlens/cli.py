"""Command-line interface: `python -m stewardlens <command> <source> [options]` runs one of the plans."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from types import ModuleType

from pyspark.sql import DataFrame

from stewardlens import plans
from stewardlens.functions.times import utc_now
from stewardlens.session import build_session
from stewardlens.sources.reader import InputError
from stewardlens.sources.scratch import release_intermediates

log = logging.getLogger("stewardlens")


def seconds(text: str) -> timedelta:
    """Parse a number of seconds into a timedelta."""
    return timedelta(seconds=float(text))


def source_location(text: str) -> str:
    """Resolve the source argument. A bare name is treated as a schema unless it matches a local directory."""
    return os.path.abspath(text) if "/" not in text and os.path.isdir(text) else text


# argparse options for each plan keyword argument. Defaults in the plan signatures do not apply on the command line.
SETTINGS = {
    "catalog": {"required": True, "help": "name of the catalog"},
    "output": {"required": True, "help": "folder below which the job keeps its tables"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the time to report as of, in UTC (default: now)",
    },
    "owner": {"help": "business owner to select (default: all)"},
    "dates": {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "dates to select",
    },
    "size": {
        "type": int,
        "help": "multiple of the base sample size (default: match the ledger in the source)",
    },
    "split": {
        "type": date.fromisoformat,
        "required": True,
        "help": "learn before this date, and score from it on",
    },
    "through": {
        "type": date.fromisoformat,
        "nargs": "+",
        "required": True,
        "help": "last ingestion date to load",
    },
    "every": {
        "type": seconds,
        "metavar": "SECONDS",
        "help": "keep running, and look for new files this often",
    },
}


def discover_commands(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, source)` functions in `modules` (default: all plan modules), keyed by name."""
    module_infos = pkgutil.iter_modules(plans.__path__, prefix=f"{plans.__name__}.")
    modules = modules or [importlib.import_module(info.name) for info in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "source" in inspect.signature(function).parameters
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stewardlens", description="Data catalog governance analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, plan in sorted(discover_commands(*modules).items()):
        subparser = subparsers.add_parser(
            name, help=plan.__doc__, description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        settings = list(inspect.signature(plan).parameters)[2:]
        subparser.add_argument(
            "source",
            type=source_location,
            nargs="?" if "size" in settings else None,
            help="folder of input tables, or schema of stored ones",
        )
        for setting in settings:
            subparser.add_argument(
                f"--{setting.replace('_', '-')}", **SETTINGS[setting]
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print without --save",
        )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> int:
    """Run the requested command from `modules` (see `discover_commands`) and return the exit status."""
    parser = _build_parser(modules)
    settings = vars(parser.parse_args(argv))
    plan, source, save_path, num_rows = (
        settings.pop(name) for name in ("plan", "source", "save", "show")
    )
    if source is None and not settings["size"]:
        parser.error("give a source or --size")
    if "as_of" in settings:
        settings["as_of"] = settings["as_of"] or utc_now()

    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        result = plan(spark, source, **settings)
        if save_path:
            result.write.parquet(save_path)
        else:
            result.show(num_rows, truncate=False)
    except InputError as error:
        log.error("%s", error)
        return 1
    finally:
        release_intermediates(spark)
    return 0
