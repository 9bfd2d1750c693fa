"""Command-line interface: ``python -m kitstock <job> --source <folder> [options]``.

Every public function in :mod:`kitstock.jobs` is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from kitstock import jobs
from kitstock.rules import Rules
from kitstock.session import build_session
from kitstock.sources.inputs import MissingInput
from kitstock.sources.live import LiveSystems
from kitstock.sources.store import Store

Jobs = Mapping[str, Callable[..., DataFrame]]

# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "+"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "ISO_TIME"},
    "Rules": {"type": lambda path: _load_settings(Rules, path), "metavar": "JSON_FILE"},
    "LiveSystems": {
        "type": lambda path: _load_settings(LiveSystems, path),
        "metavar": "JSON_FILE",
    },
}

_OPTION_HELP = {
    "output": "folder of the tables that the job keeps; without it they end with the run",
    "rules": "the rule values that differ from the defaults",
    "landing": "folder where new files arrive; without it the source's archive is replayed",
    "stock_folder": "folder of stock export files, instead of the source's archive",
    "recipe_folder": "folder of recipe sheets, instead of the source's archive",
    "systems": "the live systems to read, write and send to",
    "recompute": "first work out the whole feed from the stored stock",
    "run_id": "the unfinished run to take up",
}


def discover_jobs() -> Jobs:
    names = [
        module.name
        for module in pkgutil.iter_modules(jobs.__path__)
        if not module.name.endswith("_sql")
    ]
    return collect_jobs(
        *[importlib.import_module(f"{jobs.__name__}.{name}") for name in names]
    )


def collect_jobs(*modules: ModuleType) -> Jobs:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kitstock", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        command.add_argument(
            "--source",
            required=True,
            help="folder that holds <table>.parquet for each input",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the result there, as a table named after the job",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=_OPTION_HELP.get(parameter.name, f"default: {parameter.default}"),
                **_OPTION_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
            )
    return parser


def main(argv: Sequence[str] | None = None, offered: Jobs | None = None) -> None:
    offered = offered or discover_jobs()
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kitstock").setLevel(logging.INFO)
    spark = build_session(f"kitstock {job_name}")
    try:
        result_df = offered[job_name](spark, **options)
    except MissingInput as error:
        parser.exit(1, f"kitstock: {error}\n")
    if save_path:
        result_df = Store(spark, save_path).replace(job_name, result_df)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=60)


def _load_settings(
    settings_class: type[Rules] | type[LiveSystems], path: str
) -> Rules | LiveSystems:
    try:
        return settings_class.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error
