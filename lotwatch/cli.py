"""Command-line interface. See ``python -m lotwatch --help``."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lotwatch import schemas
from lotwatch.catalog import discover_queries
from lotwatch.plans.audit import run_audit
from lotwatch.plans.cycle import run_cycle, settled_history
from lotwatch.plans.load import LoadInputs, get_loaded_ids, run_load
from lotwatch.session import build_session, tune_shuffle_partitions
from lotwatch.settings import AuditSettings, LoadSettings
from lotwatch.sources import workbooks
from lotwatch.sources.csv_files import write_csv
from lotwatch.sources.database import DatabaseTable, read_database_history
from lotwatch.sources.tables import read_table, write_table

Settings = TypeVar("Settings", LoadSettings, AuditSettings)

_INPUT_PATHS = (
    "history",
    "exports",
    "reports",
    "offline",
    "family_map",
    "folder",
    "data",
)
_AUDIT_THRESHOLDS = {
    "recent_n": "passes in a row that clear an item or family",
    "gap_days": "a vendor silent for longer has a gap",
    "events_to_clear": "events after a gap that clear a vendor",
    "lookback_days": "how far back inspections establish an item",
    "min_inspections": "inspections that establish an item",
    "stale_days": "an item unseen for longer is stale",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        queries = discover_queries().items()
        print("\n".join(f"{name:28}{inspect.getdoc(query)}" for name, query in queries))
        return
    if spark is None:
        spark = build_session(f"lotwatch {args.command}")
        # Skip partition tuning for JDBC sources, whose size is unknown.
        if not getattr(args, "jdbc_url", None):
            tune_shuffle_partitions(
                spark, [getattr(args, name) for name in _INPUT_PATHS if name in args]
            )
    try:
        args.run(spark, args)
    except schemas.MissingColumnsError as error:
        parser.exit(1, f"lotwatch: {error}\n")


def _run_load_command(spark: SparkSession, args: Namespace) -> None:
    settings = _build_settings(LoadSettings, args)
    history = _resolve_history_source(spark, args)
    if isinstance(history, DatabaseTable):
        history = read_database_history(spark, history)
    loaded_ids = get_loaded_ids(history, settings)
    new_records = run_load(
        _read_load_inputs(spark, args), loaded_ids, args.output, settings
    )
    _report_outputs({schemas.NEW_RECORDS.name: new_records}, args)


def _run_audit_command(spark: SparkSession, args: Namespace) -> None:
    history = settled_history(spark, _resolve_history_source(spark, args), args.output)
    settings = _build_settings(AuditSettings, args)
    _report_outputs(
        run_audit(history, _read_family_map(spark, args), args.output, settings), args
    )


def _run_cycle_command(spark: SparkSession, args: Namespace) -> None:
    audit_tables = run_cycle(
        _read_load_inputs(spark, args),
        _resolve_history_source(spark, args),
        _read_family_map(spark, args),
        args.output,
        _build_settings(LoadSettings, args),
        _build_settings(AuditSettings, args),
        args.load_number,
    )
    _report_outputs(audit_tables, args)


def _run_ingest_command(spark: SparkSession, args: Namespace) -> None:
    files = workbooks.list_folders(spark, {args.kind: args.folder})
    df = workbooks.ingest(files, args.kind, args.output, args.promoted)
    _report_outputs({f"{args.kind}_rows": df}, args)


def _run_query_command(spark: SparkSession, args: Namespace) -> None:
    query = discover_queries()[args.name]
    writes_tables = "output" in inspect.signature(query).parameters
    df = (
        query(spark, args.data, args.output)
        if writes_tables
        else query(spark, args.data)
    )
    _report_outputs({"result": write_table(df, args.output, "result")}, args)


def _report_outputs(tables: dict[str, DataFrame], args: Namespace) -> None:
    headers = (
        json.loads(args.headers.read_text(encoding="utf-8")) if args.headers else None
    )
    for name, df in tables.items():
        if args.csv or headers:
            write_csv(df, args.output, f"{name}_csv", headers)
        print(f"{args.output}/{name}: {df.count()} rows")


def _build_settings(settings_cls: type[Settings], args: Namespace) -> Settings:
    arg_values = {
        field.name: getattr(args, field.name, None) for field in fields(settings_cls)
    }
    frozen_values = {
        name: tuple(v) if isinstance(v, list) else v for name, v in arg_values.items()
    }
    return settings_cls(
        **{name: value for name, value in frozen_values.items() if value is not None}
    )


def _read_load_inputs(spark: SparkSession, args: Namespace) -> LoadInputs:
    if args.workbooks:
        folders = {
            "status": args.exports,
            "ncmr": args.reports,
            "offline": args.offline,
        }
        files = workbooks.list_folders(spark, folders)
        return LoadInputs.from_workbooks(files, args.compare_undeclared, args.promoted)
    return LoadInputs(
        read_table(spark, args.exports, schemas.EXPORT_SHEET),
        read_table(spark, args.reports, schemas.REPORT_SHEET),
        read_table(spark, args.offline, schemas.OFFLINE),
    )


def _read_family_map(spark: SparkSession, args: Namespace) -> DataFrame:
    if not args.workbooks:
        return read_table(spark, args.family_map, schemas.FAMILY_MAP)
    files = workbooks.list_folders(spark, {"family": args.family_map})
    return workbooks.as_family_map(workbooks.ingest(files, "family", args.output))


def _resolve_history_source(
    spark: SparkSession, args: Namespace
) -> DataFrame | DatabaseTable:
    if not args.jdbc_url:
        return read_table(spark, args.history, schemas.HISTORY_SNAPSHOT)
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if "=" in line and line[0] != "#"
    )
    return DatabaseTable(
        args.jdbc_url,
        args.jdbc_table,
        args.jdbc_split_column,
        args.jdbc_connections,
        properties,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("lotwatch", description="Supplier quality inspection jobs.")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")
    load = subparsers.add_parser(
        "load", help="write the records that the history lacks"
    )
    audit = subparsers.add_parser(
        "audit", help="write the six lists of what to inspect next"
    )
    cycle = subparsers.add_parser(
        "cycle", help="load, append to the history, and audit"
    )
    ingest = subparsers.add_parser(
        "ingest", help="turn a folder of workbooks into one table"
    )
    query = subparsers.add_parser(
        "query", help="run a ready-made query over a data folder"
    )

    handlers = {
        load: _run_load_command,
        audit: _run_audit_command,
        cycle: _run_cycle_command,
        ingest: _run_ingest_command,
        query: _run_query_command,
    }
    for subparser, handler in handlers.items():
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--output", required=True, help="folder for the job's tables"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also write the results as CSV"
        )
        subparser.add_argument(
            "--headers",
            type=Path,
            help="write CSV under this JSON file's column-to-header map",
        )
    for subparser in (load, audit, cycle):
        subparser.add_argument(
            "--workbooks",
            action="store_true",
            help="inputs other than the history are XLSX files or folders of them, not Parquet",
        )
        _add_history_options(subparser)
    for subparser in (load, cycle, ingest):
        subparser.add_argument(
            "--promote",
            dest="promoted",
            action="append",
            default=[],
            metavar="COLUMN",
            help="give an undeclared workbook column a column of its own",
        )
    for subparser in (load, cycle):
        _add_load_options(subparser)
    for subparser in (audit, cycle):
        _add_audit_options(subparser)

    cycle.add_argument(
        "--load-number",
        type=int,
        required=True,
        help="rises per delivery; repeat it to restart",
    )
    ingest.add_argument("kind", choices=workbooks.LAYOUTS)
    ingest.add_argument("--folder", required=True, help="the XLSX files")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    return parser


def _add_history_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--history", help="the history as Parquet; never modified"
    )
    source_group.add_argument("--jdbc-url", help="the database that holds the history")
    add_arg = parser.add_argument_group("database").add_argument
    add_arg("--jdbc-table", default=schemas.HISTORY.name)
    add_arg(
        "--jdbc-split-column",
        help="integer column read in ranges (default: seq, or else id)",
    )
    add_arg("--jdbc-connections", type=int, default=8)
    add_arg(
        "--jdbc-properties",
        type=Path,
        help="file of key=value lines, such as user and password",
    )


def _add_load_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument_group("load").add_argument
    add_arg("--exports", required=True, help="the inspection system's exports")
    add_arg("--reports", required=True, help="the defect reports")
    add_arg("--offline", required=True, help="the offline list")
    add_arg(
        "--start-date",
        type=date.fromisoformat,
        required=True,
        help="ignore earlier inspections",
    )
    add_arg("--high-water-mark", type=int, help="take only higher inspection numbers")
    add_arg(
        "--exclude-id", dest="excluded_ids", type=int, action="append", metavar="ID"
    )
    add_arg("--exclude-inspectors", dest="excluded_inspectors", metavar="REGEX")
    add_arg("--item-width", type=int, help="zero-pad all-digit items to this length")
    add_arg(
        "--compare-undeclared",
        action="store_true",
        help="workbook rows are repeats only if their undeclared columns agree too",
    )
    add_arg(
        "--numbered-reports-only",
        dest="match_unnumbered_reports",
        action="store_false",
        help="do not pair inspections that cite no report with reports that have no number",
    )


def _add_audit_options(parser: ArgumentParser) -> None:
    add_arg = parser.add_argument_group("audit").add_argument
    add_arg("--family-map", required=True, help="the material-to-family map")
    add_arg(
        "--as-of",
        type=date.fromisoformat,
        required=True,
        help="the day that ages are measured to",
    )
    add_arg(
        "--exempt-item-key", dest="exempt_item_keys", action="append", metavar="KEY"
    )
    add_arg(
        "--watched-code",
        help=f"reject code to list (default: {AuditSettings.watched_code})",
    )
    add_arg(
        "--include-unaccepted",
        action="store_true",
        help="also list keys without a recent pass",
    )
    for name, help_text in _AUDIT_THRESHOLDS.items():
        default = getattr(AuditSettings, name)
        add_arg(
            f"--{name.replace('_', '-')}",
            type=int,
            help=f"{help_text} (default: {default})",
        )
