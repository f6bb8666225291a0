"""Command-line interface with one subcommand per job or report.

Options are derived from each function's parameters. Parameters named after a raw table are loaded
from ``--data``, and ``warehouse`` is opened at ``--warehouse``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date, datetime
from itertools import groupby
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.experiments import Experiment
from tallyhouse.plans import (
    activity,
    actors,
    churn,
    data_quality,
    device_usage,
    erasure,
    event_log,
    experiments,
    games,
    graph,
    graph_upkeep,
    growth,
    maintenance,
    match_layouts,
    matches,
    messages,
    monthly_metrics,
    players,
    publishing,
    traffic,
)
from tallyhouse.plans.matches import MatchTables
from tallyhouse.scratch import releasing_scratch
from tallyhouse.session import build_session
from tallyhouse.sources.raw import SCHEMAS, read_raw
from tallyhouse.sources.warehouse import DEFAULT_DATABASE, Warehouse
from tallyhouse.streaming import reports, settings, user_activity
from tallyhouse.streaming.settings import read_settings

MODULES = (
    players,
    actors,
    games,
    graph,
    graph_upkeep,
    event_log,
    publishing,
    data_quality,
    activity,
    growth,
    churn,
    monthly_metrics,
    traffic,
    device_usage,
    experiments,
    match_layouts,
    matches,
    messages,
    erasure,
    maintenance,
    settings,
    user_activity,
    reports,
)
DATA_PARAMS = {"data_dir", *SCHEMAS}
INJECTED_PARAMS = {"spark", "warehouse", *DATA_PARAMS}
OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    str: {"type": str},
    str | None: {"type": str},
    tuple[str, ...]: {"nargs": "+"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Experiment: {
        "type": lambda path: Experiment(**read_settings(path)),
        "metavar": "TOML_FILE",
    },
    MatchTables: {
        "type": lambda buckets: MatchTables.declare(int(buckets)),
        "metavar": "BUCKETS",
    },
}
FLAG_OVERRIDES = {"tables": "--buckets"}


def discover_commands(modules: Sequence[ModuleType] = MODULES) -> dict[str, Callable]:
    """Return the public functions in ``modules`` that can be run from CLI options alone."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_runnable(function)
    }


def _is_runnable(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters
    return bool({"warehouse", "data_dir"} & parameters.keys()) and all(
        p.name in INJECTED_PARAMS
        or p.annotation in OPTION_TYPES
        or p.default is not p.empty
        for p in parameters.values()
    )


def build_parser(modules: Sequence[ModuleType] = MODULES) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function found by ``discover_commands``."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Run a job, which works on a warehouse, or a report on the raw tables.",
        epilog=_format_command_list(modules),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="COMMAND", help="one of those below"
    )
    for name, function in discover_commands(modules).items():
        subparser = subparsers.add_parser(name, description=inspect.getdoc(function))
        subparser.set_defaults(function=function)
        _add_options(subparser, function)
    return parser


def _format_command_list(modules: Sequence[ModuleType]) -> str:
    lines = []
    for module, functions in groupby(
        discover_commands(modules).values(), inspect.getmodule
    ):
        lines += ["", inspect.getdoc(module).splitlines()[0]]
        lines += [
            f"  {f.__name__:<28} {inspect.getdoc(f).splitlines()[0]}" for f in functions
        ]
    return "\n".join(lines)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    parameters = inspect.signature(function).parameters
    if DATA_PARAMS & parameters.keys():
        parser.add_argument(
            "--data", dest="data_dir", required=True, help="the raw tables"
        )
    if "warehouse" in parameters:
        parser.add_argument("--warehouse", required=True, help="the warehouse's folder")
        parser.add_argument(
            "--database", default=DEFAULT_DATABASE, help="its name in SQL"
        )
        parser.add_argument(
            "--snapshot-buckets", type=int, help="for a new, large warehouse"
        )
    for p in parameters.values():
        if p.name not in INJECTED_PARAMS and p.annotation in OPTION_TYPES:
            parser.add_argument(
                FLAG_OVERRIDES.get(p.name, f"--{p.name.replace('_', '-')}"),
                dest=p.name,
                required=p.default is p.empty,
                default=argparse.SUPPRESS,
                help=(
                    f"default: {p.default}"
                    if isinstance(p.default, int | date)
                    else None
                ),
                **OPTION_TYPES[p.annotation],
            )
    parser.add_argument(
        "--output", help="a new folder for the result, instead of a preview"
    )
    parser.add_argument(
        "--keep-scratch", action="store_true", help="keep the working tables"
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the command selected by ``options``, output its result and clean up scratch tables."""
    with nullcontext() if options.keep_scratch else releasing_scratch(spark):
        _deliver(spark, options)


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {}
    for name in inspect.signature(options.function).parameters:
        if name == "spark":
            kwargs[name] = spark
        elif name == "warehouse":
            kwargs[name] = Warehouse(
                spark, options.warehouse, options.database, options.snapshot_buckets
            )
        elif name in SCHEMAS:
            kwargs[name] = read_raw(spark, options.data_dir, name)
        elif name in options:
            kwargs[name] = getattr(options, name)
    match options.function(**kwargs):
        case DataFrame() as df if options.output:
            df.write.parquet(options.output)
        case DataFrame() as df:
            df.show(truncate=40)
        case result if result is not None:
            print(result)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    """Parse the command line, start a Spark session and run the command."""
    options = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    run(build_session(f"tallyhouse {options.function.__name__}"), options)
