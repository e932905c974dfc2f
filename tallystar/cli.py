"""Load, maintain and report on a contract warehouse, and run the ready-made analyses."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from difflib import get_close_matches

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.plans.catalog import discover_jobs
from tallystar.plans.inputs import SCHEMAS
from tallystar.session import build_session
from tallystar.sources.csv_files import export_csv
from tallystar.sources.deliveries import LINES_SCHEMA, read_delivery
from tallystar.sources.scratch import scratch_scope
from tallystar.sources.snapshots import Snapshot, publish, save_result
from tallystar.warehouse import validation
from tallystar.warehouse.intake import append_contracts, merge_changes
from tallystar.warehouse.layout import CLUSTER_KEYS, write_clustered
from tallystar.warehouse.loading import FAILED_OUTCOMES, load_csv, reload_warehouse
from tallystar.warehouse.reports import get_report_builders, write_reports
from tallystar.warehouse.schema import DELIVERED_TABLES
from tallystar.warehouse.storage import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]


def load(spark: SparkSession, args: Namespace) -> int:
    """Reload the warehouse from CSV. The exit status is 1 if the newest delivery could not be loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    log = (
        load_csv(args.csv, warehouse)
        if args.csv
        else reload_warehouse(_read_delivered_lines(spark, args), warehouse)
    )
    newest_first = log.orderBy(F.desc("delivery_id"), "table_name")
    newest_first.show(args.rows, truncate=False)
    if args.database:
        print("database", warehouse.register(args.database))
    newest = newest_first.first()
    return int(newest is None or newest.outcome in FAILED_OUTCOMES)


def check(spark: SparkSession, args: Namespace) -> int:
    """Store what is wrong with deliveries, without loading them. The exit status is 1 if anything is."""
    lines = _read_delivered_lines(spark, args)
    findings = {
        "incomplete_deliveries": validation.summarize_deliveries(lines).where(
            "NOT complete"
        ),
        "column_faults": validation.column_faults(lines),
        "duplicate_keys": validation.duplicate_keys(lines),
        "orphaned_contracts": validation.orphaned_contracts(lines).where("orphans > 0"),
    }
    stored = publish(findings, args.output)
    for name in findings:
        stored.table(name).show(args.rows, truncate=False)
    return int(any(not stored.table(name).isEmpty() for name in findings))


def append(spark: SparkSession, args: Namespace) -> None:
    """Add newly reported contracts to the warehouse."""
    report = append_contracts(
        _read_messages(spark, args),
        Warehouse(spark, args.warehouse).star(),
        args.warehouse,
    )
    print(f"{report.appended} contracts appended, {report.unsound} messages unsound")


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge reported changes into a table of each contract's current state."""
    contracts = Warehouse(spark, args.warehouse).star().contracts
    merge_changes(_read_messages(spark, args), contracts, args.output).groupBy(
        "origin"
    ).count().show()


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the business reports, or the named ones, and store them."""
    _print_paths(
        write_reports(
            Warehouse(spark, args.warehouse).star(), args.as_of, args.output, args.only
        )
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the five warehouse tables as CSV, in place of an earlier export and ready to be loaded again."""
    for name, folder in export_csv(
        Warehouse(spark, args.warehouse).star().by_name(), args.output
    ).items():
        print(name, folder)


def find(spark: SparkSession, args: Namespace) -> None:
    """Show the contracts of one adviser, client, product or signing day."""
    Warehouse(spark, args.warehouse).contracts_of(args.key, args.value).show(
        args.rows, truncate=False
    )


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Store a copy of the contracts in which date and key filters skip data."""
    _print_paths(
        write_clustered(Warehouse(spark, args.warehouse).star().contracts, args.output)
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made jobs on a folder of Parquet tables."""
    job = discover_jobs()[args.job]
    if "output" in inspect.signature(job).parameters:
        result = job(spark, args.data, output=args.output)
    else:
        result = job(spark, args.data)
        result = save_result(args.job, result, args.output) if args.output else result
    result.show(args.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallystar", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to print"
    )
    commands = parser.add_subparsers(dest="name", required=True)
    commands.add_parser("jobs", help="List the ready-made jobs.")

    def add(command: Command, *locations: str) -> ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(f"--{location}", required=True, metavar="PATH")
        return options

    loading = add(load, "warehouse")
    checking = add(check, "output")
    for options in (loading, checking):
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--csv", metavar="PATH", help="a folder with the CSV files of one delivery"
        )
        source.add_argument(
            "--lines",
            metavar="PATH",
            help="a Parquet table with the lines of any deliveries",
        )
    loading.add_argument(
        "--database",
        help="also register the tables as the SQL database DATABASE_v<version>",
    )

    add(append, "warehouse", "messages")
    add(merge, "warehouse", "messages", "output")
    add(export, "warehouse", "output")
    add(cluster, "warehouse", "output")

    finding = add(find, "warehouse")
    finding.add_argument("key", choices=CLUSTER_KEYS)
    finding.add_argument("value", type=int)

    reporting = add(report, "warehouse", "output")
    reporting.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), metavar="YYYY-MM-DD"
    )
    reporting.add_argument(
        "--only",
        nargs="+",
        choices=list(get_report_builders(date.today())),
        metavar="REPORT",
    )

    running = add(run, "data")
    running.add_argument(
        "job", type=_job_name, help="a name that the jobs command lists"
    )
    running.add_argument(
        "--output",
        metavar="PATH",
        help="where to keep the result, and a stream's progress",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.name == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:36}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallystar").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, settings)
    try:
        with scratch_scope():
            return args.command(spark, args) or 0
    except FileNotFoundError as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _job_name(text: str) -> str:
    if text not in discover_jobs():
        raise ArgumentTypeError(
            f"unknown job; did you mean {get_close_matches(text, discover_jobs(), 1, 0)[0]}?"
        )
    return text


def _read_delivered_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.lines:
        return spark.read.schema(LINES_SCHEMA).parquet(args.lines)
    return read_delivery(spark, args.csv, 1, DELIVERED_TABLES)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["contract_intake"]).parquet(args.messages)


def _print_paths(stored: Snapshot) -> None:
    for name in stored.tables:
        print(name, *stored.paths(name))
