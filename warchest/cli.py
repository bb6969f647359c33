"""Run any job from the command line: ``python -m warchest JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from warchest.plans.dashboards import MART_CARDS
from warchest.session import build_session

_JOB_PACKAGES = ("ingest", "plans", "quality", "analytics", "streaming", "learning")


def _cycle_limit(text: str) -> tuple[int, int]:
    cycle, dollars = text.split("=")
    return int(cycle), int(dollars)


# argparse settings for each job keyword argument.
_OPTIONS = {
    "output": {
        "help": "warehouse folder to write to (default: scratch space, removed at exit)"
    },
    "cycle": {"type": int, "help": "two-year cycle, named by its even year"},
    "cycles": {
        "type": int,
        "nargs": "+",
        "help": "two-year cycles, named by their even years",
    },
    "dataset": {"help": "name of a dataset"},
    "datasets": {"nargs": "+", "help": "names of datasets"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "day of the run as YYYY-MM-DD (default: today)",
    },
    "extra_date_formats": {
        "nargs": "+",
        "help": "fixed-width patterns to try after MMddyyyy",
    },
    "sittings": {"type": int, "help": "number of parts to cut the backfill into"},
    "delimiter": {"choices": [",", "|"]},
    "model_names": {"nargs": "+", "help": "build only these models and what they read"},
    "statement": {"help": "Spark SQL over the datasets and models"},
    "candidates": {"nargs": "+", "help": "exact candidate names"},
    "office": {"help": "H, S or P"},
    "sponsor_kind": {"help": "org_tp code of the committees to start from"},
    "within_days": {
        "type": int,
        "help": "greatest gap between a payment and its receipt",
    },
    "threshold": {
        "type": float,
        "help": "least similarity or probability that counts as a match",
    },
    "card": {
        "choices": MART_CARDS,
        "metavar": "CARD",
        "help": "name of a dashboard card",
    },
    "limits": {
        "type": _cycle_limit,
        "nargs": "+",
        "metavar": "CYCLE=DOLLARS",
        "help": "limits per election",
    },
    "parties": {"nargs": 2, "help": "party codes for the leans 1 and 2"},
    "dictionaries": {
        "help": "folder of <dataset>.csv data dictionaries (default: the newest saved editions)"
    },
    "absent": {
        "nargs": "*",
        "help": "attributes that the lines lack (default: all that are not declared fields)",
    },
    "deliveries": {"type": int, "help": "number of batches to replay the table in"},
}


def discover_jobs(
    packages: Sequence[str] = _JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose positional parameters are ``(spark, data_dir)``."""
    jobs = {}
    for package in (importlib.import_module(f"warchest.{name}") for name in packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if not name.startswith("_") and inspect.getfullargspec(
                    function
                ).args == ["spark", "data_dir"]:
                    if function.__module__ == module_info.name:
                        jobs[name] = function
    return jobs


def build_parser(packages: Sequence[str] = _JOB_PACKAGES) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each of its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="warchest", description="Run a Spark job on a folder of data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir",
            help="folder of input tables or files, or a warehouse filled by ingest",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            command.add_argument(
                flag,
                default=argparse.SUPPRESS,
                required=required,
                **_OPTIONS[parameter.name],
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result as Parquet to this new folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        command.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine instead of the submitted master",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = _JOB_PACKAGES
) -> None:
    options = vars(build_parser(packages).parse_args(argv))
    job, save_path, show_rows, local_cores = (
        options.pop(name) for name in ("job", "save", "show", "local_cores")
    )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"warchest {job.__name__}", local_cores=local_cores)
    result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
        result = spark.read.parquet(save_path)
    result.show(show_rows, truncate=False)
