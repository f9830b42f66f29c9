"""Command-line interface for running a single stage, the full pipeline, or a query on a data folder."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from platbook.jobs.export import export_compat, export_slices
from platbook.jobs.full_run import run_all_stages
from platbook.jobs.ingest import (
    export_catalog,
    ingest,
    ingest_fields,
    read_staged_records,
)
from platbook.jobs.legacy_export import TITLES, export_legacy
from platbook.jobs.slicing import slice_staged
from platbook.jobs.workspace import Workspace
from platbook.session import build_session
from platbook.sources.layout import Layout, parse_positions
from platbook.sources.worklist import ALL_LISTED, ZipSelection
from platbook.storage.table_store import DEFAULT_ROWS_PER_FILE, TableStore

_QUERY_MODULES = (
    "jobs.queries",
    "sources.queries",
    "plans.queries",
    "plans.steps",
    "updates.queries",
    "quality.queries",
    "linkage.queries",
    "market.queries",
    "spatial.queries",
    "models.queries",
    "streaming.queries",
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("platbook").setLevel(logging.INFO)
    args.action(args)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = [import_module(f"platbook.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--out-dir", required=True, help="folder in which the stages keep their results"
    )

    ingest_options = argparse.ArgumentParser(add_help=False)
    ingest_options.add_argument(
        "--layout",
        required=True,
        help="field layout: CSV, Parquet, or a folder of CSV sheets",
    )
    ingest_options.add_argument(
        "--archives",
        required=True,
        help="a zip file, a folder of them, or a Parquet table of them",
    )
    ingest_options.add_argument(
        "--family-prefix",
        default="",
        help="what the vendor puts before 'Asmt' and 'Trans'",
    )
    ingest_options.add_argument(
        "--rows-per-file",
        type=int,
        default=DEFAULT_ROWS_PER_FILE,
        help="limit for staged files",
    )
    ingest_options.add_argument(
        "--strict",
        action="store_true",
        help="stop at malformed lines and unreadable archives",
    )

    zip_options = argparse.ArgumentParser(add_help=False)
    zip_options.add_argument(
        "--zip",
        default=ALL_LISTED,
        help=f"one ZIP, or '{ALL_LISTED}' (default) for the work list",
    )
    zip_options.add_argument(
        "--worklist",
        help="CSV file with a column 'zipcode' (default: OUT_DIR/worklist.csv)",
    )

    parser = argparse.ArgumentParser(
        prog="platbook", description="Spark jobs for property records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("ingest", _ingest, ingest_options, output_options).add_argument(
        "--fields",
        nargs="+",
        metavar="TABLE=POSITIONS",
        help="stage only these fields, as in asmt_main=0-4,29",
    )
    add_command("catalog", _catalog, output_options).add_argument(
        "--csv-dir", required=True, help="new folder for the catalog"
    )
    add_command("slice", _slice, output_options, zip_options).add_argument(
        "--refresh", action="store_true", help="redo finished slices"
    )
    export_parser = add_command("export", _export, output_options, zip_options)
    export_parser.add_argument(
        "--csv-dir", help="where to export (default: OUT_DIR/csv)"
    )
    export_parser.add_argument(
        "--compat", action="store_true", help="let repeated and null keys multiply rows"
    )
    export_parser.add_argument(
        "--headers-from", metavar="LAYOUT", help="spell the headers as this layout does"
    )
    export_parser.add_argument(
        "--legacy",
        action="store_true",
        help="--compat, as <ZIP>/za.csv etc. with capitalised headers",
    )
    add_command("run", _run, ingest_options, output_options, zip_options)
    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name",
        choices=available_queries(),
        metavar="name",
        help="see the command 'list'",
    )
    query_parser.add_argument(
        "--data-dir",
        "--out-dir",
        required=True,
        help="tables as <name>.parquet, or an ingested folder",
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: print the first rows)",
    )
    return parser


def _ingest(args: argparse.Namespace) -> None:
    """Load archives into staged tables."""
    spark = build_session()
    layout = _read_layout(spark, args)
    if args.fields:
        positions = {
            table: parse_positions(ranges)
            for table, ranges in (spec.split("=") for spec in args.fields)
        }
        ingest_fields(
            spark, layout, args.archives, args.out_dir, positions, args.rows_per_file
        )
    else:
        ingest(
            spark, layout, args.archives, args.out_dir, args.rows_per_file, args.strict
        )


def _catalog(args: argparse.Namespace) -> None:
    """Write the ZIPs of the staged parcels as CSV, to serve as a work list."""
    export_catalog(build_session(), args.out_dir, args.csv_dir)


def _slice(args: argparse.Namespace) -> None:
    """Partition the staged tables into slices by ZIP."""
    slice_staged(build_session(), args.out_dir, args.zip, args.worklist, args.refresh)


def _export(args: argparse.Namespace) -> None:
    """Assemble the slices and export three CSV outputs per ZIP."""
    spark = build_session()
    workspace = Workspace(args.out_dir)
    csv_dir = args.csv_dir or workspace.csv
    zips = _select_zips(spark, args)
    headers = (
        TITLES | Layout.read(spark, args.headers_from).spellings
        if args.headers_from
        else None
    )
    if args.legacy:
        export_legacy(
            read_staged_records(TableStore(spark, workspace.staged)), csv_dir, zips
        )
    elif args.compat:
        export_compat(
            read_staged_records(TableStore(spark, workspace.staged)),
            csv_dir,
            zips,
            headers,
        )
    else:
        export_slices(spark, workspace.slices, csv_dir, zips, headers)


def _run(args: argparse.Namespace) -> None:
    """Ingest, slice and export, skipping work completed by earlier runs."""
    spark = build_session()
    layout = _read_layout(spark, args)
    zips = _select_zips(spark, args)
    run_all_stages(
        spark,
        layout,
        args.archives,
        args.out_dir,
        zips,
        args.rows_per_file,
        args.strict,
    )


def _list(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in available_queries().items():
        print(f"{name:32}{query.__doc__}")


def _query(args: argparse.Namespace) -> None:
    """Run a query on a data folder."""
    result = available_queries()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_layout(spark: SparkSession, args: argparse.Namespace) -> Layout:
    return Layout.read(spark, args.layout, family_prefix=args.family_prefix)


def _select_zips(spark: SparkSession, args: argparse.Namespace) -> ZipSelection:
    return ZipSelection.choose(
        spark, args.zip, args.worklist or Workspace(args.out_dir).worklist
    )
