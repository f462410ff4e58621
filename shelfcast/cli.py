"""CLI that exposes each job in `shelfcast.plans` as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from shelfcast.config import ForecastConfig
from shelfcast.errors import ShelfcastError
from shelfcast.plans import (
    backtest,
    calibration,
    deliveries,
    experiments,
    features,
    forecast,
    history,
    incremental,
    quality,
    reports,
    rules,
    staging,
    steps,
    streams,
)
from shelfcast.session import build_session

logger = logging.getLogger("shelfcast")

_JOB_MODULES = (
    forecast,
    staging,
    rules,
    quality,
    deliveries,
    incremental,
    streams,
    history,
    features,
    reports,
    calibration,
    experiments,
    backtest,
    steps,
)


def discover_jobs(
    plans: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: job
        for module in plans
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(
    argv: Sequence[str] | None = None, plans: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run one job, show or save its result, and return the exit status."""
    options = vars(_build_parser(plans).parse_args(argv))
    job, cores, out_dir, num_rows = (
        options.pop(name) for name in ("job", "local", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = job(build_session(cores), **options)
    except ShelfcastError as error:
        logger.error("%s", error)
        return 1
    if out_dir:
        result.write.parquet(out_dir)
    else:
        result.show(num_rows, truncate=False)
    return 0


def _build_parser(plans: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfcast", description="Runs one job on an input folder."
    )
    commands = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in discover_jobs(plans).items():
        description = inspect.getdoc(job)
        summary = description.split("\n")[0]
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        for parameter in inspect.signature(job).parameters.values():
            is_option = parameter.kind is not parameter.KEYWORD_ONLY
            if is_option and parameter.default is not parameter.empty:
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, default=parameter.default, **_option_kwargs(parameter.default)
                )
        command.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        command.add_argument(
            "--save", metavar="DIR", help="write the result to a new folder"
        )
        command.add_argument(
            "--rows", type=int, default=30, help="rows to show if it is not saved"
        )
    return parser


def _option_kwargs(default: object) -> dict:
    """Infer an option's `add_argument` keyword arguments from its default value."""
    match default:
        case None:
            return {"metavar": "DIR", "help": "default: a scratch folder"}
        case ForecastConfig():
            return {"type": _read_config, "metavar": "FILE", "help": "settings as TOML"}
        case bool():
            return {"action": "store_true"}
        case tuple():
            return {
                "type": type(default[0]),
                "nargs": "+",
                "help": "default: %(default)s",
            }
        case date():
            return {"type": type(default).fromisoformat, "help": "default: %(default)s"}
        case _:
            return {"type": type(default), "help": "default: %(default)s"}


def _read_config(path: str) -> ForecastConfig:
    try:
        return ForecastConfig.from_toml(Path(path).read_text())
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error
