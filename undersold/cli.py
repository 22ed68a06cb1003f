"""The command line: run the discount job, load deliveries, apply changes or run a query."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from undersold.catalog import all_queries
from undersold.plans.price_index import STUDY_PERIOD, Period
from undersold.plans.run import run_discount_job
from undersold.rules import CORRECTED_RULES, DEFAULT_RULES
from undersold.session import get_session
from undersold.sources.sales_csv import (
    load_deliveries,
    read_delivery_lines,
    summarize_deliveries,
)
from undersold.updates.register import SalesRegister


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(args: argparse.Namespace) -> None:
    discounts = run_discount_job(
        get_session(),
        args.sales,
        args.payloads,
        args.pages,
        args.data_folder,
        rules=CORRECTED_RULES if args.corrected else DEFAULT_RULES,
        period=Period(args.first_month, args.last_month),
        multi_line=args.multi_line,
        index_path=args.index,
        all_columns=args.all_columns,
    )
    _show_all(discounts.summary.orderBy("region"))


def _load(args: argparse.Namespace) -> None:
    lines = read_delivery_lines(get_session(), args.deliveries)
    load_result = load_deliveries(lines, args.out, args.strict)
    _show_all(summarize_deliveries(load_result).orderBy("file_name"))


def _apply_changes(args: argparse.Namespace) -> None:
    spark = get_session()
    register = SalesRegister(spark, args.register)
    if args.base:
        register.create(spark.read.parquet(args.base))
    register.apply(spark.read.parquet(args.changes))


def _query(args: argparse.Namespace) -> None:
    result = all_queries()[args.name](get_session(), args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _show_all(summary: DataFrame) -> None:
    summary.show(summary.count(), truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="undersold", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    run = commands.add_parser(
        "run", help="from the raw inputs to the discount per nation"
    )
    run.add_argument(
        "--sales", required=True, help="headerless CSV, or a .parquet table"
    )
    run.add_argument(
        "--payloads", help="JSON files or a .parquet table, unless already stored"
    )
    run.add_argument(
        "--pages", help="HTML files or a .parquet table, unless already stored"
    )
    run.add_argument(
        "--data-folder", required=True, help="where the job keeps its tables"
    )
    run.add_argument(
        "--first-month", type=date.fromisoformat, default=STUDY_PERIOD.start
    )
    run.add_argument("--last-month", type=date.fromisoformat, default=STUDY_PERIOD.end)
    run.add_argument(
        "--corrected", action="store_true", help="correct the three known quirks"
    )
    run.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in CSV text"
    )
    run.add_argument(
        "--index", help="a prepared index as Parquet, in place of --payloads"
    )
    run.add_argument(
        "--all-columns", action="store_true", help="keep all columns in the detail"
    )
    run.set_defaults(command=_run)

    load = commands.add_parser(
        "load", help="load CSV deliveries, setting broken lines aside"
    )
    load.add_argument("deliveries", help="a file, folder or pattern")
    load.add_argument(
        "out", help="a new folder for the loaded and the quarantined lines"
    )
    load.add_argument("--strict", action="store_true", help="fail on any broken line")
    load.set_defaults(command=_load)

    changes = commands.add_parser(
        "apply-changes", help="merge changes into a stored register"
    )
    changes.add_argument("register", help="the register's folder")
    changes.add_argument("changes", help="a Parquet table of changes")
    changes.add_argument(
        "--base", help="a Parquet table of raw sales to start a new register from"
    )
    changes.set_defaults(command=_apply_changes)

    query = commands.add_parser("query", help="run one query")
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("tables", help="the folder of input tables")
    query.add_argument(
        "--out", help="a new folder for the whole result; by default show its start"
    )
    query.set_defaults(command=_query)

    commands.add_parser("list", help="list the queries").set_defaults(command=_list)
    return parser
