"""Command-line interface for running jobs or the service, importing data and managing stored tables."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession

from lanewise.catalog import JOBS
from lanewise.endpoint import Endpoint
from lanewise.periods import DAY, today_midnight
from lanewise.service.weekly import ReportService
from lanewise.session import build_session
from lanewise.sinks.files import DOCUMENT_SIZE
from lanewise.sinks.targets import FolderTarget, Target, HttpTarget
from lanewise.sources.csv_export import read_export_files
from lanewise.sources.feed import read_feed
from lanewise.sources.tables import open_database, read_table
from lanewise.storage.location import Location
from lanewise.storage.versioned import (
    current_folders,
    load_table,
    find_unreferenced_folders,
)

log = logging.getLogger("lanewise")

_DURATION_UNITS = {
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
    "w": "weeks",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that the scheduler sees a non-zero exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    arguments.command(build_session(arguments.cores), arguments)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``1s``, ``30m`` or ``-7d``."""
    match = re.fullmatch(r"(-?\d+)([smhdw])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def consumer(text: str) -> tuple[str, str]:
    """Parse ``NAME=URL`` or ``NAME=FOLDER`` into a consumer's name and address."""
    match = re.fullmatch(r"([\w-]+)=(.+)", text)
    if not match:
        raise ValueError(text)
    return match[1], match[2]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Delivery lead-time analytics on Apache Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local threads instead of where spark-submit says",
    )
    subparsers = parser.add_subparsers(required=True)

    job_parsers = subparsers.add_parser(
        "run", help="run one job on a folder of tables"
    ).add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("%", "%%")
        _add_job_options(
            job_parsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    _add_service_options(
        subparsers.add_parser(
            "service", help="refresh the history and publish both reports"
        )
    )

    csv_cmd = subparsers.add_parser(
        "import-csv", help="turn CSV export files into the table delivery_csv_lines"
    )
    csv_cmd.add_argument("files", help="a CSV file, a folder of them or a glob")
    csv_cmd.add_argument("data_dir", help="the folder of tables")
    csv_cmd.set_defaults(command=_import_csv)

    database_cmd = subparsers.add_parser(
        "import-database", help="copy a database table to the table delivery_history"
    )
    database_cmd.add_argument("url", help="a JDBC URL or the path of a SQLite file")
    database_cmd.add_argument("table", help="the name of the database table")
    database_cmd.add_argument("data_dir", help="the folder of tables")
    database_cmd.set_defaults(command=_import_database)

    show_cmd = subparsers.add_parser(
        "show", help="read a table that a job has stored, such as its quarantine"
    )
    show_cmd.add_argument("table", help="the folder that holds the table's 'versions'")
    _add_save_option(show_cmd)
    show_cmd.set_defaults(command=_show_table)

    current_cmd = subparsers.add_parser(
        "current", help="list the folders that now make up a table or an export"
    )
    current_cmd.add_argument("table", help="the folder that holds the 'versions'")
    current_cmd.set_defaults(command=_list_current_folders)

    unused_cmd = subparsers.add_parser(
        "unused",
        help="list the folders of a table that its latest versions do not need",
    )
    unused_cmd.add_argument(
        "table", help="the folder that holds the table's 'versions'"
    )
    unused_cmd.add_argument(
        "--keep", type=int, default=10, help="the number of versions to keep readable"
    )
    unused_cmd.set_defaults(command=_list_unused_folders)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("data_dir", help="the folder of tables")
    _add_save_option(parser)
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif typing.get_origin(option.annotation) is Sequence:
            (element_type,) = typing.get_args(option.annotation)
            parser.add_argument(
                flag,
                nargs="+",
                type=_reader(element_type),
                **_get_default_kwargs(option),
            )
        else:
            parser.add_argument(
                flag, type=_reader(option.annotation), **_get_default_kwargs(option)
            )
    parser.set_defaults(command=_run_job)


def _get_default_kwargs(option: inspect.Parameter) -> dict:
    if option.name == "report_date":
        return {"default": today_midnight(), "help": "(today's midnight)"}
    if option.default is option.empty:
        return {"required": True}
    return {"default": option.default, "help": "(%(default)s)"}


def _add_save_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "state_dir",
        help="where the history, the reports and the delivery receipts are kept",
    )
    parser.add_argument(
        "--feed",
        required=True,
        help="the feed's URL, or a folder with the table feed_deliveries",
    )
    parser.add_argument(
        "--ranges-to", nargs="+", type=consumer, default=[], metavar="NAME=ADDRESS"
    )
    parser.add_argument(
        "--chart-to", nargs="+", type=consumer, default=[], metavar="NAME=ADDRESS"
    )
    parser.add_argument(
        "--report-date", type=datetime.fromisoformat, help="(today's midnight)"
    )
    parser.add_argument(
        "--zone", default="UTC", help="the time zone of the report date (%(default)s)"
    )
    parser.add_argument(
        "--step",
        type=duration,
        default=DAY,
        help="from the last receipt to the next period (1d)",
    )
    parser.add_argument(
        "--document-size",
        type=_reader(int | None),
        default=DOCUMENT_SIZE,
        help="or 'none' for one",
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on malformed times and codes, changing nothing",
    )
    bootstrap_group = parser.add_mutually_exclusive_group()
    bootstrap_group.add_argument(
        "--seed", help="a folder with the table delivery_history to start from"
    )
    bootstrap_group.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="fetch the first history from this date",
    )
    parser.set_defaults(command=_run_service)


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _reader(annotation) -> Callable[[str], object]:
    """Return the argparse type converter for a type annotation."""
    if isinstance(annotation, UnionType):
        (inner_type,) = set(typing.get_args(annotation)) - {NoneType}
        return lambda text: None if text == "none" else _reader(inner_type)(text)
    return {datetime: datetime.fromisoformat, timedelta: duration}.get(
        annotation, annotation
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    options = {
        option.name: getattr(arguments, option.name) for option in _get_job_options(job)
    }
    _write_or_show(job(spark, arguments.data_dir, **options), arguments.save)


def _show_table(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(load_table(Location(spark, arguments.table)), arguments.save)


def _write_or_show(df: DataFrame, save_dir: str | None) -> None:
    if save_dir:
        df.write.parquet(save_dir)
    else:
        df.show(truncate=40)


def _run_service(spark: SparkSession, arguments: argparse.Namespace) -> None:
    def build_target(name: str, address: str) -> Target:
        if _is_http_url(address):
            return HttpTarget(name, Endpoint.from_environment(address))
        return FolderTarget(name, Location(spark, address))

    feed = read_feed(
        spark,
        arguments.feed,
        url=arguments.feed if _is_http_url(arguments.feed) else None,
    )
    service = ReportService(
        Location(spark, arguments.state_dir),
        seed=(
            read_table(spark, arguments.seed, "delivery_history")
            if arguments.seed
            else None
        ),
        range_targets=[build_target(*spec) for spec in arguments.ranges_to],
        chart_targets=[build_target(*spec) for spec in arguments.chart_to],
        document_size=arguments.document_size,
        zone=arguments.zone,
        step=arguments.step,
        strict=arguments.strict,
    )
    report_date = arguments.report_date or today_midnight(arguments.zone)
    if arguments.start:
        service.bootstrap(feed, arguments.start, report_date)
    log.info("%s", service.run(feed, report_date))


def _import_csv(spark: SparkSession, arguments: argparse.Namespace) -> None:
    read_export_files(spark, arguments.files).write.parquet(
        f"{arguments.data_dir}/delivery_csv_lines.parquet"
    )


def _import_database(spark: SparkSession, arguments: argparse.Namespace) -> None:
    history = open_database(spark, arguments.url, arguments.table).read()
    history.write.parquet(f"{arguments.data_dir}/delivery_history.parquet")


def _list_current_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in current_folders(Location(spark, arguments.table)):
        print(folder.path)


def _list_unused_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    for folder in find_unreferenced_folders(
        Location(spark, arguments.table), arguments.keep
    ):
        print(folder.path)


def _is_http_url(address: str) -> bool:
    return address.startswith(("http://", "https://"))
