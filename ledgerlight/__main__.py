"""Take payment disclosures from CSV files to a warehouse and reports, keep those current, and query them."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerlight.catalog import discover_queries
from ledgerlight.plans.full_run import revise, run
from ledgerlight.quality.checks import QualityGateError
from ledgerlight.reports.export import REPORT_SCHEMAS, read_report
from ledgerlight.session import build_session
from ledgerlight.sources.csv_feed import open_csv
from ledgerlight.sources.dataset import as_revision_feed
from ledgerlight.staging.extract import extract_states
from ledgerlight.staging.slicing import StateSlice
from ledgerlight.storage.scratch import materialize
from ledgerlight.storage.warehouse import Warehouse

log = logging.getLogger("ledgerlight")


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="ledgerlight", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    report_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    report_parser.add_argument(
        "--output", required=True, help="folder of the report files"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[report_parser], help="load, check, model and report"
    )
    run_parser.set_defaults(command=_run_job)
    source_group = run_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source",
        help="CSV file, folder or glob, plain or compressed; headers may differ",
    )
    source_group.add_argument(
        "--reuse-staging",
        action="store_true",
        help="start from the warehouse's staging table",
    )
    run_parser.add_argument("--states", nargs="+", help="load only these states")
    run_parser.add_argument(
        "--max-records",
        type=int,
        help="load only so many first rows, split evenly over the states",
    )
    run_parser.add_argument(
        "--quarantine",
        action="store_true",
        help="set bad rows aside instead of stopping",
    )

    revise_parser = subparsers.add_parser(
        "revise",
        parents=[report_parser],
        help="merge revisions, then model and report again",
    )
    revise_parser.set_defaults(command=_run_revision)
    revise_parser.add_argument(
        "revisions",
        help="Parquet file or folder of revised records, numbered by revision_seq",
    )
    revise_parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad rows instead of setting them aside",
    )

    extract_parser = subparsers.add_parser(
        "extract", help="store the raw records of some states as Parquet"
    )
    extract_parser.set_defaults(command=_run_extract)
    extract_parser.add_argument("source", help="CSV file, folder or glob")
    extract_parser.add_argument(
        "--states", nargs="+", required=True, help="the states to keep"
    )
    extract_parser.add_argument(
        "--output", required=True, help="new folder for the records"
    )

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[warehouse_parser],
        help="run Spark SQL on staging and the model tables",
    )
    sql_parser.set_defaults(command=_run_sql)
    sql_parser.add_argument("statement")

    query_parser = subparsers.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("data_dir")
    for subparser in (sql_parser, query_parser):
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; else the first rows are shown",
        )
    return parser.parse_args(argv)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    state_slice = StateSlice(
        options.states and tuple(options.states), options.max_records
    )
    source = rows_read = None
    if options.source:
        with open_csv(spark, options.source) as (feed, rows_read):
            source = materialize(feed.filter(state_slice.has_state()))
    warehouse = Warehouse(spark, options.warehouse)
    run(
        source,
        warehouse,
        options.output,
        state_slice,
        options.reuse_staging,
        options.quarantine,
        rows_read,
    )
    _show_reports(spark, options.output)


def _run_revision(spark: SparkSession, options: argparse.Namespace) -> None:
    revisions = as_revision_feed(spark.read.parquet(options.revisions))
    revise(
        revisions, Warehouse(spark, options.warehouse), options.output, options.strict
    )
    _show_reports(spark, options.output)


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    extract_states(spark, options.source, tuple(options.states), options.output)


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).create_views()
    _write_or_show(spark.sql(options.statement), options.output)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        discover_queries()[options.name](spark, options.data_dir), options.output
    )


def _show_reports(spark: SparkSession, output_dir: str) -> None:
    for name in REPORT_SCHEMAS:
        print(name)
        read_report(spark, output_dir, name).orderBy("position").drop("position").show(
            truncate=False
        )


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a quality gate fails."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except QualityGateError as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
