"""Command-line interface: ``python -m cartload <command>``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartload.catalog import QUERIES
from cartload.dashboard.selection import Selection
from cartload.models.warehouse import Warehouse
from cartload.plans import build, compare, erasure, publish, reports
from cartload.quality.checks import all_passed, run_checks
from cartload.quality.suite import ALL_CHECKS
from cartload.session import create_session
from cartload.storage.scratch import materialize
from cartload.storage.store import Store, publish_table

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def build_warehouse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build and validate the warehouse. Exits with 1 if a data quality check fails."""
    store = Store(spark, args.warehouse_dir)
    if args.csv:
        sources = build.load_delivery(args.source_dir, store)
    else:
        sources = Warehouse.from_exports(spark, args.source_dir)
    build_result = (build.build_gated if args.gated else build.build_all)(
        sources, store
    )
    _show(build_result.summary(), args)
    return _report_check_results(build_result.check_results, args)


def check_warehouse(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run data quality checks on an existing warehouse. Exits with 1 if any check fails."""
    warehouse = _open_warehouse(spark, args)
    checks = [check for check in ALL_CHECKS if all(map(warehouse.holds, check.tables))]
    return _report_check_results(materialize(run_checks(warehouse, checks)), args)


def report_business(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the business analyses from an existing warehouse."""
    _show(
        reports.publish_business(
            _open_warehouse(spark, args), Store(spark, args.output_dir)
        ),
        args,
    )


def refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables from an existing warehouse for the given filter."""
    warehouse = _open_warehouse(spark, args)
    if args.labels:
        warehouse = warehouse.with_tables(
            {"category_labels": spark.read.parquet(args.labels)}
        )
    selection = Selection(args.first_day, args.last_day, tuple(args.states))
    _show(
        reports.publish_dashboard(warehouse, Store(spark, args.output_dir), selection),
        args,
    )


def publish_warehouse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a warehouse to plain Parquet directories with a catalogue, for downstream tools."""
    publish.publish_tables(Store(spark, args.warehouse_dir), args.output_dir)


def compare_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a row-level diff of the marts against an earlier version."""
    old_store = Store(spark, args.warehouse_dir, args.since)
    new_store = Store(spark, args.warehouse_dir)
    output_store = Store(spark, args.output_dir)
    compare.publish_differences(old_store, new_store, output_store)
    _show(output_store.read("diff_counts"), args)


def erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase customers from a warehouse and print stale paths that must be deleted manually."""
    store = Store(spark, args.warehouse_dir)
    erasure.erase_persons(store, spark.read.parquet(args.persons))
    print(*store.unused_paths(), sep="\n")


def run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL statements against the tables in a warehouse or any other output directory."""
    Store(spark, args.warehouse_dir).register_views()
    for statement in args.statements:
        _show(spark.sql(statement), args)


def list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the published tables in an output directory, with their storage paths."""
    store = Store(spark, args.warehouse_dir)
    print("version", store.version)
    for name in store.names():
        print(name, *store.paths(name))


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query or job on a source directory."""
    query = QUERIES[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        result = query(spark, args.source_dir, output_dir=args.output_dir)
    else:
        result = query(spark, args.source_dir)
        if args.output_dir:
            result = publish_table(args.name, result, args.output_dir)
    _show(result, args)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")
        return 0
    spark = SparkSession.getActiveSession() or create_session(dict(args.conf))
    return args.command(spark, args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cartload", description="Marketplace analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *dir_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--rows", type=int, default=60, help="most result rows to print"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=lambda setting: setting.split("=", 1),
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for dir_arg in dir_args:
            subparser.add_argument(dir_arg)
        return subparser

    subparser = add_command("build", build_warehouse, "source_dir", "warehouse_dir")
    subparser.add_argument(
        "--csv", action="store_true", help="the sources are a CSV delivery"
    )
    subparser.add_argument(
        "--gated", action="store_true", help="withhold marts with faulty inputs"
    )
    add_command("check", check_warehouse, "warehouse_dir")
    add_command("report", report_business, "warehouse_dir", "output_dir")

    subparser = add_command(
        "dashboard", refresh_dashboard, "warehouse_dir", "output_dir"
    )
    subparser.add_argument(
        "--first-day", type=dt.date.fromisoformat, default=Selection.first_day
    )
    subparser.add_argument(
        "--last-day", type=dt.date.fromisoformat, default=Selection.last_day
    )
    subparser.add_argument(
        "--states", nargs="+", default=[], help="customer states; default: all"
    )
    subparser.add_argument(
        "--labels", help="a Parquet table of category_name and label"
    )

    add_command("publish", publish_warehouse, "warehouse_dir", "output_dir")
    subparser = add_command("diff", compare_versions, "warehouse_dir", "output_dir")
    subparser.add_argument(
        "--since", type=int, required=True, help="the earlier version's number"
    )
    subparser = add_command("erase", erase, "warehouse_dir")
    subparser.add_argument("persons", help="a Parquet table of customer_unique_id")

    add_command("sql", run_sql, "warehouse_dir").add_argument("statements", nargs="+")
    add_command("tables", list_tables, "warehouse_dir")

    subparser = add_command("run", run_query)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    subparser.add_argument("source_dir")
    subparser.add_argument("output_dir", nargs="?")
    subparsers.add_parser("queries", help="List the queries and jobs.").set_defaults(
        command=None
    )
    return parser


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    store = Store(spark, args.warehouse_dir)
    if not store.names():
        raise SystemExit(f"Nothing has been published in {args.warehouse_dir}")
    return Warehouse.from_store(store)


def _report_check_results(check_results: DataFrame, args: argparse.Namespace) -> int:
    _show(check_results.where("status != 'pass'"), args)
    return 0 if all_passed(check_results) else 1


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)
