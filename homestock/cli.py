"""Command-line interface. Each job is exposed as a subcommand, with its keyword arguments as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import sys
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from homestock.errors import DataError
from homestock.plans.archive import load_archive, read_archive
from homestock.plans.fact import read_fact
from homestock.plans.releases import expire_releases, read_release, roll_back_release
from homestock.plans.warehouse import (
    attach_outputs,
    load_table,
    publish_lake,
    rebuild_models,
)
from homestock.reports import distribution, wealth
from homestock.session import build_session
from homestock.settings import Settings
from homestock.sources.feeds import read_feeds
from homestock.storage.sinks import replace_folder
from homestock.streaming import feed, monthly

JOB_PACKAGES = ("plans", "reports", "quality", "models", "streaming")

FACT_REPORTS = {
    "rollup": wealth.roll_up,
    "states": wealth.state_growth,
    "zips": wealth.zip_growth,
    "top_zips": wealth.wealthiest_zips,
    "map": wealth.latest_by_zip,
    "metros": wealth.rank_metros,
    "rurality": wealth.wealth_by_rurality,
    "decomposition": wealth.decompose_growth,
    "concentration": distribution.concentration,
    "median_home": distribution.median_home,
}
STREAMS = {
    "files": feed.FileLoader,
    "deliveries": feed.DeliveryMonitor,
    "monthly_values": monthly.MonthEndValues,
    "jump_alerts": monthly.JumpAlerts,
    "condo_discount": monthly.CondoDiscount,
    "state_wealth": monthly.StateWealth,
    "imputed_panel": monthly.ImputedPanel,
}

Command = Callable[..., DataFrame]
_CHOICES = {"report_name": FACT_REPORTS, "stream_name": STREAMS}


def publish(spark: SparkSession, fact: str, lake: str) -> DataFrame:
    """Publish the fact table stored at `fact` to the data lake directory `lake`."""
    return publish_lake(read_fact(spark, fact), lake)


def report(spark: SparkSession, report_name: str, fact: str) -> DataFrame:
    """Run a report on the fact table stored at `fact`, without recomputing the estimate."""
    return FACT_REPORTS[report_name](read_fact(spark, fact))


def follow(
    spark: SparkSession,
    stream_name: str,
    inbox: str,
    target: str,
    source: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest new Parquet files from `inbox` into a streaming job's tables in `target`.

    Set `every` to a trigger interval, such as '5 minutes', to keep polling. ZIP-level jobs read their static feeds
    from `source`.
    """
    job_class = STREAMS[stream_name]
    if issubclass(job_class, monthly.ZipView):
        if source is None:
            raise SystemExit(f"{stream_name} needs --source")
        job = job_class(spark, read_feeds(spark, source), target)
    else:
        job = job_class(spark, target)
    job.start(inbox, every).awaitTermination()
    return job.read()


def discover_jobs() -> dict[str, Command]:
    """Return all jobs by name. A job is a public function whose first two parameters are `spark` and `source`."""
    jobs = {}
    for package in (
        importlib.import_module(f"homestock.{name}") for name in JOB_PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    is_job
                    and function.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def _get_type_parser(arg_type: type) -> Callable[[str], object]:
    return date.fromisoformat if arg_type is date else arg_type


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: typing.Any, default: object
) -> None:
    arg_type = next(iter(typing.get_args(hint)), hint)
    kwargs = (
        {"action": "store_true"}
        if arg_type is bool
        else {"type": _get_type_parser(arg_type)}
    )
    if typing.get_origin(hint) is tuple or typing.get_origin(hint) is Sequence:
        kwargs["nargs"] = "+"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=argparse.SUPPRESS,
        help=f"default: {default}",
        **kwargs,
    )


def build_parser(
    program: str, program_description: str, commands: Iterable[Command]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(prog=program, description=program_description)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in commands:
        description = inspect.getdoc(command)
        hints = typing.get_type_hints(command)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            command.__name__, help=summary, description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--output",
            help="store the result here as Parquet instead of showing its first rows",
        )
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            if parameter.default is inspect.Parameter.empty:
                subparser.add_argument(
                    name, type=_get_type_parser(hints[name]), choices=_CHOICES.get(name)
                )
            elif name == "target" and "database" in hints:
                # Catalog tables must not point to a temporary directory that is deleted when the application exits.
                subparser.add_argument("--target", required=True)
            elif hints[name] is Settings:
                subparser.set_defaults(settings=parameter.default)
                for field, hint in typing.get_type_hints(Settings).items():
                    _add_option(
                        subparser, field, hint, getattr(parameter.default, field)
                    )
            else:
                _add_option(subparser, name, hints[name], parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job or a command that operates on stored results."""
    output_commands = (
        publish,
        load_table,
        rebuild_models,
        attach_outputs,
        report,
        follow,
    )
    store_commands = (
        read_release,
        roll_back_release,
        expire_releases,
        load_archive,
        read_archive,
    )
    commands = (*output_commands, *store_commands, *discover_jobs().values())
    return run(
        build_parser(
            "homestock", "Home wealth per ZIP code and month, on Spark.", commands
        ),
        argv,
    )


def run(parser: argparse.ArgumentParser, argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parsed_args = vars(parser.parse_args(argv))
    kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in parsed_args.items()
    }
    command = kwargs.pop("command")
    output_path = kwargs.pop("output")
    if "settings" in kwargs:
        overridden_fields = [
            field.name for field in dataclasses.fields(Settings) if field.name in kwargs
        ]
        overrides = {name: kwargs.pop(name) for name in overridden_fields}
        kwargs["settings"] = dataclasses.replace(kwargs["settings"], **overrides)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("homestock").setLevel(logging.INFO)
    try:
        result_df = command(
            SparkSession.getActiveSession() or build_session(), **kwargs
        )
    except DataError as error:
        print(f"homestock: {error}", file=sys.stderr)
        return 1
    if output_path:
        replace_folder(result_df, output_path)
    else:
        result_df.show(truncate=False)
    return 0
