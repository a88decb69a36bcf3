"""Inventory and data-quality audit of a legacy database before its migration."""

import argparse
import inspect
import logging
import math
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tamiz.operators.catalog import LISTING, MASSIVE, NORMAL, RELATED, SENSITIVE
from tamiz.operators.joins import union_all
from tamiz.operators.row_rules import TableRules
from tamiz.plans.catalogs import (
    StoredCatalog,
    register_massive_tables,
    build_catalog,
    resolve_owner,
    refresh_catalog,
)
from tamiz.plans.inventory_run import Inventories, run_inventory
from tamiz.plans.landing import LandingLimits, land_schema
from tamiz.plans.log_ingest import ingest_logs
from tamiz.plans.master_report import (
    CONTENTS_NOTE,
    REPORT_FOLDER,
    MasterReport,
    consolidate,
)
from tamiz.plans.recovery import recover_report
from tamiz.plans.run_log import read_run_log
from tamiz.plans.table_inventory import audit_table, run_lake_inventory
from tamiz.plans.waves import ROWS_PER_WAVE
from tamiz.queries.estate import LEGACY_OWNER, OWNER_SETTING
from tamiz.queries.index import analyses
from tamiz.runtime.scratch import discarding_steps
from tamiz.runtime.session import build_session
from tamiz.sinks.csv_chunks import csv_options, export_csv
from tamiz.sinks.reports import export_sheets
from tamiz.sources.catalog_file import read_yaml_catalog
from tamiz.sources.jdbc import Database
from tamiz.sources.schema import SourceSchema
from tamiz.sources.tables import read_table
from tamiz.sources.text_files import read_logs, read_table_list

# JDBC property -> environment variable. Using the environment keeps credentials out of the process list.
CREDENTIAL_ENV_VARS = {"user": "TAMIZ_DB_USER", "password": "TAMIZ_DB_PASSWORD"}

_OPTIONS = {
    "data": {
        "required": True,
        "help": "folder that holds the tables as <name>.parquet",
    },
    "owner": {
        "help": f"owner (schema) of the audited tables; by default the catalog's, or else {LEGACY_OWNER}"
    },
    "output": {
        "required": True,
        "help": "folder to write to; earlier results in it are kept",
    },
    "catalog": {
        "default": NORMAL,
        "help": "normal (row audit, the default) or masivas (metadata only)",
    },
    "catalogs": {
        "help": "output folder of build-catalog; by default catalog_entries of --data is used"
    },
    "audit": {"required": True, "help": "output folder of the command inventory"},
    "earlier": {
        "action": "store_true",
        "help": "skip tables that have a workbook in inventory_files of --data",
    },
    "rows-per-wave": {
        "type": int,
        "default": ROWS_PER_WAVE,
        "help": "commit after so many rows; %(default)s",
    },
    "count-only-above": {
        "type": int,
        "default": math.inf,
        "help": "only count the nulls of tables with more rows",
    },
    "url": {
        "required": True,
        "help": f"JDBC URL; credentials come from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    },
    "listing": {"required": True, "help": "text file that names the tables"},
    "related": {"help": "text file that names the tables with relations, one per line"},
    "sensitive": {
        "help": "text file that names the tables with personal data, one per line"
    },
    "yaml": {"required": True, "help": "catalog file"},
    "logs": {"required": True, "help": "a log file, or a folder of them"},
    "cutoff": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "use only inventories older than this",
    },
    "table": {"required": True, "help": "name of the table"},
    "tables": {"required": True, "nargs": "+", "help": "names of tables in --data"},
    "key": {"nargs": "+", "default": (), "help": "the columns of the primary key"},
    "mandatory": {
        "nargs": "+",
        "default": (),
        "help": "the columns that must not be null",
    },
    "personal-data": {"action": "store_true", "help": "mark the table as sensitive"},
    "separator": {"default": ",", "help": "field separator"},
    "rows-per-file": {
        "type": int,
        "default": 500_000,
        "help": "rows in each file but the last",
    },
    "name": {
        "required": True,
        "choices": analyses(),
        "metavar": "NAME",
        "help": "see the command list",
    },
    "store-in": {
        "help": "folder for what the analysis itself writes, such as inventories or exports"
    },
    "save": {
        "help": "new folder for the whole result; without it the first rows are shown"
    },
    "format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "format for --save",
    },
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _resolve_owner(args: argparse.Namespace, *catalogs: DataFrame) -> str:
    """Resolve the schema owner from the CLI arguments and `catalogs`, exiting if they conflict."""
    owner = args.owner
    try:
        for entries in catalogs:
            owner = resolve_owner(entries, owner)
    except ValueError as error:
        raise SystemExit(str(error)) from error
    return owner or LEGACY_OWNER


def _open_catalog(
    spark: SparkSession,
    args: argparse.Namespace,
    folder: str,
    name: str,
    *related_entries: DataFrame,
) -> StoredCatalog:
    """Open catalog `name` in `folder`, preserving any owner already set in it or in `related_entries`."""
    catalog = StoredCatalog(spark, folder, _resolve_owner(args), name)
    catalog.owner = _resolve_owner(args, catalog.read(), *related_entries)
    return catalog


def _load_schema_and_entries(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[SourceSchema, DataFrame]:
    if args.catalogs is None:
        return SourceSchema.from_folder(
            spark, args.data, _resolve_owner(args)
        ), read_table(spark, args.data, "catalog_entries")
    catalog = _open_catalog(spark, args, args.catalogs, args.catalog)
    if not catalog.versions.paths():
        raise SystemExit(f"{args.catalogs} holds no catalog {args.catalog}.")
    return SourceSchema.from_folder(spark, args.data, catalog.owner), catalog.read()


def _read_table_lists(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = {LISTING: args.listing, RELATED: args.related, SENSITIVE: args.sensitive}
    return union_all(
        read_table_list(spark, path, name) for name, path in paths.items() if path
    )


def _open_output_catalog(
    spark: SparkSession, args: argparse.Namespace, *related_entries: DataFrame
) -> StoredCatalog:
    return _open_catalog(spark, args, args.output, args.catalog, *related_entries)


@_register_command("land", "url", "owner", "count-only-above", "output")
def _ingest_database(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy an owner's dictionary and rows from a live database into a data folder."""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    database = Database(spark, args.url, credentials)
    limits = LandingLimits(count_only_above=args.count_only_above)
    return (
        land_schema(database, _resolve_owner(args), args.output, limits)
        .groupBy("estado")
        .count()
    )


@_register_command(
    "build-catalog", "listing", "related", "sensitive", "owner", "catalog", "output"
)
def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn a listing of table names into a catalog."""
    catalog = build_catalog(
        _read_table_lists(spark, args), _open_output_catalog(spark, args)
    )
    return catalog.groupBy("destino_sugerido", "sensible").count()


@_register_command(
    "refresh-catalog", "listing", "related", "sensitive", "owner", "catalog", "output"
)
def _refresh_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a newer listing into a stored catalog."""
    return (
        refresh_catalog(
            _read_table_lists(spark, args), _open_output_catalog(spark, args)
        )
        .groupBy("accion")
        .count()
    )


@_register_command("import-catalog", "yaml", "owner", "catalog", "output")
def _import_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store a hand-kept YAML catalog."""
    entries = read_yaml_catalog(spark, args.yaml, args.catalog)
    catalog = _open_output_catalog(spark, args, entries)
    catalog.replace(entries)
    return catalog.read().groupBy("destino_sugerido", "sensible").count()


@_register_command(
    "inventory",
    "data",
    "owner",
    "catalog",
    "catalogs",
    "earlier",
    "rows-per-wave",
    "output",
)
def _inventory(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Audit a catalog's unfinished tables and rebuild its master report."""
    previous_files = (
        read_table(spark, args.data, "inventory_files") if args.earlier else None
    )
    schema, entries = _load_schema_and_entries(spark, args)
    run_log = run_inventory(
        schema,
        entries,
        args.output,
        args.catalog,
        earlier_files=previous_files,
        rows_per_wave=args.rows_per_wave,
    )
    return run_log.groupBy("resultado").count()


@_register_command("adopt-massive", "audit", "owner", "output")
def _add_massive_tables(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the tables that normal runs passed over for their size to the stored massive catalog."""
    normal_entries = _open_catalog(spark, args, args.output, NORMAL).read()
    massive_catalog = _open_catalog(spark, args, args.output, MASSIVE, normal_entries)
    return register_massive_tables(
        read_run_log(spark, args.audit), normal_entries, massive_catalog
    )


@_register_command("export-report", "audit", "catalog", "separator", "output")
def _export_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the current master report as CSV, one folder per part."""
    report = MasterReport.current(spark, f"{args.audit}/{args.catalog}/{REPORT_FOLDER}")
    print(
        export_sheets(
            spark,
            {name: report.part(name) for name in report.part_names()},
            args.output,
            args.separator,
        )
    )


@_register_command(
    "export-inventory", "audit", "catalog", "table", "separator", "output"
)
def _export_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one table's inventory as CSV, one folder per part."""
    sheets = Inventories(spark, args.audit, args.catalog).sheets(args.table)
    print(export_sheets(spark, sheets, args.output, args.separator))


@_register_command("report", "data", "owner", "catalog", "catalogs", "output")
def _build_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Consolidate the workbooks of earlier audits into a master report."""
    files = read_table(spark, args.data, "inventory_files")
    report = consolidate(
        *_load_schema_and_entries(spark, args), files, args.catalog, args.output
    )
    return report.part(CONTENTS_NOTE)


@_register_command("recover", "data", "logs", "cutoff", "catalog", "output")
def _recover_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild a lost master report from run logs and older workbooks."""
    lines = read_logs(spark, args.logs)
    files = read_table(spark, args.data, "inventory_files")
    return (
        recover_report(lines, files, args.cutoff, args.output, args.catalog)
        .groupBy("parte")
        .count()
    )


@_register_command("ingest-logs", "logs", "output")
def _ingest_logs(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read raw run logs into a table."""
    return ingest_logs(spark, args.logs, args.output).groupBy("nivel").count()


@_register_command(
    "audit-table", "data", "table", "key", "mandatory", "personal-data", "output"
)
def _audit_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the four-part inventory of one typed table."""
    table = read_table(spark, args.data, args.table)
    rules = TableRules(args.key, args.mandatory)
    return audit_table(table, args.table, args.output, rules, args.personal_data)


@_register_command("audit-lake", "data", "tables", "output")
def _audit_lake(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Inventory several typed tables, taking each one's first column as its key."""
    return run_lake_inventory(
        spark, partial(read_table, spark, args.data), args.tables, args.output
    )


@_register_command(
    "export-csv", "data", "table", "separator", "rows-per-file", "output"
)
def _export_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export a table as numbered CSV files with a manifest of checksums."""
    table = read_table(spark, args.data, args.table)
    return (
        export_csv(table, args.output, args.separator, args.rows_per_file)
        .manifest()
        .orderBy("fragmento")
    )


@_register_command("query", "name", "data", "owner", "store-in", "save", "format")
def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made analysis."""
    spark.conf.set(OWNER_SETTING, _resolve_owner(args))
    run_analysis = analyses()[args.name].run
    accepts_output = "output" in inspect.signature(run_analysis).parameters
    result = (
        run_analysis(spark, args.data, output=args.store_in)
        if accepts_output
        else run_analysis(spark, args.data)
    )
    if args.save is None:
        return result
    result.write.save(
        args.save, args.format, **(csv_options(",") if args.format == "csv" else {})
    )
    return None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamiz", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("list", help="List the ready-made analyses.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed, and show a summary of the result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, analysis in analyses().items():
            print(f"{name:30}{analysis.run.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(message)s")
    logging.getLogger("tamiz").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    handler, _ = _COMMANDS[args.command]
    with discarding_steps(spark):
        if (summary_df := handler(spark, args)) is not None:
            summary_df.show(truncate=60)
