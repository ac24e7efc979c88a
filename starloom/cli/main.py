"""The arguments of the command line, and its exit status: 0 for success, 1 for a failed or refused job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

import starloom
from starloom.cli import commands
from starloom.functions.money import Discount
from starloom.plans.catalogue import BUILDS, REPORTS, Job, describe_job
from starloom.plans.end_to_end import STAGES
from starloom.quality.standard import CRITICAL, WARNING
from starloom.runtime.errors import ConcurrentChange, LoadRefused, NotFound
from starloom.runtime.session import get_or_create_session
from starloom.sources.systems import SYSTEMS
from starloom.streaming.feeds import Inbox

Command = Callable[[SparkSession, Namespace], None]
AddCommand = Callable[..., ArgumentParser]

_EXTRACTS_HELP = "folder of Parquet extracts"
_SYSTEM_ARG_OPTIONS = {"type": str.upper, "choices": SYSTEMS}


def _source(parser: ArgumentParser) -> None:
    parser.add_argument("--source", required=True, help=_EXTRACTS_HELP)


def _target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--target", required=True, help="folder that holds the published tables"
    )


def _extracts_or_documents(parser: ArgumentParser, required: bool = True) -> None:
    origin = parser.add_mutually_exclusive_group(required=required)
    origin.add_argument("--source", help=_EXTRACTS_HELP)
    origin.add_argument(
        "--documents", help="landing zone that 'copy' or 'extract' has filled"
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows",
        type=int,
        default=40,
        help="rows of the result to print (default: %(default)s)",
    )
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder, as Parquet, instead",
    )


def _database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        required=True,
        help="database in Spark's catalog, or schema behind JDBC",
    )
    parser.add_argument(
        "--jdbc-options",
        help="JSON file with Spark's JDBC options, such as url, user and password",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="JDBC connections per table (default: %(default)s)",
    )


def _add_job_name_arg(parser: ArgumentParser, jobs: Mapping[str, Job]) -> None:
    parser.add_argument(
        "name", choices=jobs, metavar="name", help="one of the names below"
    )
    parser.epilog = "\n".join(
        f"{name}\n    {describe_job(job)}" for name, job in jobs.items()
    )


def _add_load_commands(add: AddCommand) -> None:
    copy = add(commands.copy, _source, _target, _result)
    copy.add_argument("system", **_SYSTEM_ARG_OPTIONS)
    copy.add_argument(
        "--expect",
        action="append",
        default=[],
        help="a further table that the source must have",
    )

    extract = add(commands.extract, _database, _target, _result)
    extract.add_argument(
        "--name",
        help="the source's folder in the landing zone (default: the database's name)",
    )
    extract.add_argument(
        "--new-by",
        metavar="COLUMN",
        help="append only rows that are new by this timestamp column",
    )
    extract.add_argument(
        "--cut-to-day",
        action="store_true",
        help="set all timestamps to midnight of their day",
    )

    stars = add(commands.load_stars, _extracts_or_documents, _target, _result)
    stars.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any row would be quarantined",
    )

    add(commands.load_warehouse, _extracts_or_documents, _target, _result).add_argument(
        "systems", nargs="+", **_SYSTEM_ARG_OPTIONS
    )
    parts = ("sales", "master-data")
    add(commands.load_orders, _extracts_or_documents, _target, _result).add_argument(
        "part", choices=parts
    )
    add(commands.relink_payroll, _target, _result)

    marts = add(commands.refresh_marts, _target, _result)
    _extracts_or_documents(marts, required=False)
    marts.add_argument(
        "--discount",
        choices=[reading.value for reading in Discount],
        default=Discount.FRACTION.value,
    )

    add(commands.run_all, _source, _target).add_argument("--stop-after", choices=STAGES)
    _add_job_name_arg(add(commands.build, _source, _target, _result), BUILDS)

    delivery = add(commands.apply_delivery, _source, _target, _result)
    delivery.add_argument(
        "number", type=int, help="the delivery's own number; they may come in any order"
    )
    delivery.add_argument(
        "--delivery",
        required=True,
        help="folder with just this delivery's headers and lines",
    )

    stream = add(commands.stream, _source, _target)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which files arrive, with a subfolder per table",
    )
    stream.add_argument(
        "--every",
        help="keep running and look this often, such as '1 minute' (default: look once)",
    )
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)


def _add_governance_commands(add: AddCommand) -> None:
    governed = add(commands.governed_run, _target)
    governed.add_argument(
        "--source",
        help="load these extracts first, and execute the rules delivered with them",
    )

    add(commands.validate, _target, _result)

    rule = add(commands.add_rule, _target)
    rule.add_argument("name")
    rule.add_argument(
        "logic",
        help="a query over the warehouse's tables that gives one count of failures",
    )
    rule.add_argument("--severity", choices=(CRITICAL, WARNING), default=WARNING)
    rule.add_argument("--category")
    rule.add_argument("--description")

    switch = add(commands.switch_rule, _target)
    switch.add_argument("name")
    switch.add_argument("state", choices=("on", "off"))

    add(commands.runs, _target, _result)
    add(commands.unlisted, _target)


def _add_read_commands(add: AddCommand) -> None:
    _add_job_name_arg(add(commands.report, _source, _result), REPORTS)
    add(commands.dashboards, _target, _result)
    add(commands.query, _target, _result).add_argument("text")
    add(commands.export, _target, _database).add_argument(
        "tables", nargs="*", help="default: all"
    )

    publish = add(commands.publish, _target)
    _extracts_or_documents(publish, required=False)
    publish.add_argument(
        "--database",
        required=True,
        help="database in Spark's catalog that gets the names",
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=starloom.__doc__)
    parser.add_argument("--version", action="version", version=starloom.__version__)
    parser.add_argument(
        "--verbose", action="store_true", help="log the steps of each job"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *argument_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = describe_job(command)
        subparser = subcommands.add_parser(name, help=text, description=text)
        subparser.formatter_class = RawDescriptionHelpFormatter
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    _add_load_commands(add)
    _add_governance_commands(add)
    _add_read_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(starloom.__name__).setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    try:
        args.command(get_or_create_session(f"starloom {args.command.__name__}"), args)
    except (commands.CommandFailed, ConcurrentChange, LoadRefused, NotFound) as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    return 0
