"""Load electricity spreadsheets into a star schema, maintain it and run reports on it."""

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tidygrid.catalog import all_queries
from tidygrid.errors import TidygridError
from tidygrid.plans.loading.create import create_warehouse, open_working_copy
from tidygrid.plans.loading.delivery import summarize_sheets
from tidygrid.plans.loading.loads import (
    build_sheet_delivery,
    load_sheets,
    load_staged_rows,
)
from tidygrid.plans.loading.merge import merge_staged_rows
from tidygrid.plans.loading.replace import REFUSED_SOURCES
from tidygrid.plans.maintenance.backup import back_up_warehouse, restore
from tidygrid.plans.maintenance.consolidate import MERGED_MEMBERS, consolidate_members
from tidygrid.plans.maintenance.exchange import export_dump, import_dump
from tidygrid.plans.maintenance.inventory import describe_tables, load_summary
from tidygrid.plans.maintenance.national import national_star
from tidygrid.plans.maintenance.publish import jdbc_publish
from tidygrid.plans.maintenance.repair import QUARANTINED_FACTS, repair_facts
from tidygrid.plans.reports.dashboard import register_views
from tidygrid.session import build_session
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.store import TableStore
from tidygrid.sources.tables import open_tables

EXIT_SUCCESS = 0
EXIT_FAILURE = 1
EXIT_SOURCES_REJECTED = 3

# Maps each environment variable to the JDBC property it supplies.
CREDENTIAL_ENV_VARS = {"TIDYGRID_DB_USER": "user", "TIDYGRID_DB_PASSWORD": "password"}

_LOCATION_HELP = {
    "data": "folder of <table>.parquet inputs, or a location that a job has published to",
    "warehouse": "location of the warehouse",
    "backup": "folder of the backup",
    "dump": "folder of SQL files or, to read, also a single file that MySQL has written",
    "url": f"JDBC URL; the login comes from {' and '.join(CREDENTIAL_ENV_VARS)}",
    "statement": "SQL over the tables and the views star_generation, star_sales and star_capacity",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if usage_error := _get_usage_error(options):
        parser.error(usage_error)
    if options.run is None:
        for name, query in sorted(all_queries().items()):
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return EXIT_SUCCESS
    try:
        return (
            options.run(SparkSession.getActiveSession() or build_session(), options)
            or EXIT_SUCCESS
        )
    except (TidygridError, AnalysisException) as error:
        print(f"tidygrid: {error}", file=sys.stderr)
        return EXIT_FAILURE


def _create(spark: SparkSession, options: Namespace) -> None:
    """Create any missing warehouse tables."""
    release = create_warehouse(
        spark, options.warehouse, drop_existing=options.drop_existing
    )
    describe_tables(release).show(truncate=False)


def _load(spark: SparkSession, options: Namespace) -> int:
    """Replace the facts of every source whose data passes validation."""
    tables = open_tables(spark, options.data)
    read_options = {
        "from_workbooks": options.input == "workbooks",
        "realign_sheets": options.realign,
    }
    if options.dry_run:
        with Scratch(spark) as scratch:
            delivery = build_sheet_delivery(
                spark, tables, scratch, **read_options
            ).kept(scratch)
            summary_df = summarize_sheets(delivery)
            summary_df.orderBy(summary_df.status == "ok", "source_id").show(
                truncate=False
            )
            rejections_df = delivery.refusals(scratch)
            return _report_rejections(
                rejections_df, "A load would refuse some sources."
            )
    if options.input == "staged":
        warehouse = TableStore(spark, options.warehouse)
        release = load_staged_rows(
            tables, warehouse, drop_existing=options.drop_existing
        )
    else:
        release = load_sheets(
            spark,
            tables,
            options.warehouse,
            drop_existing=options.drop_existing,
            **read_options,
        )
    load_summary(spark, release).show()
    message = f"Some sources were refused; the table {REFUSED_SOURCES} lists them all."
    return _report_rejections(release[REFUSED_SOURCES], message)


def _report_rejections(rejections_df: DataFrame, message: str) -> int:
    if rejections_df.isEmpty():
        return EXIT_SUCCESS
    print(message)
    rejections_df.orderBy("source_id", "reason", "detail").show(truncate=False)
    return EXIT_SOURCES_REJECTED


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Upsert staged corrections and new periods without deleting anything."""
    release = merge_staged_rows(
        open_tables(spark, options.data), TableStore(spark, options.warehouse)
    )
    load_summary(spark, release).show()


def _clone(spark: SparkSession, options: Namespace) -> None:
    """Create a shallow clone that shares another warehouse's files, e.g. to test a load."""
    clone = open_working_copy(
        spark, open_tables(spark, options.data), options.warehouse
    )
    describe_tables(clone.latest()).show(truncate=False)


def _repair(spark: SparkSession, options: Namespace) -> None:
    """Quarantine facts that violate a constraint."""
    release = repair_facts(TableStore(spark, options.warehouse))
    counts_df = release[QUARANTINED_FACTS].groupBy("subject", "verdict").count()
    counts_df.orderBy("subject", "verdict").show()


def _consolidate(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate dimension members by name and remap their facts to the surviving member."""
    release = consolidate_members(TableStore(spark, options.warehouse))
    release[MERGED_MEMBERS].orderBy("table_name", "merged_id").show()


def _backup(spark: SparkSession, options: Namespace) -> None:
    """Copy the eight tables to a self-contained folder."""
    back_up_warehouse(spark, options.warehouse, options.backup)


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the eight tables from a backup."""
    load_summary(spark, restore(spark, options.backup, options.warehouse)).show()


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the warehouse as a SQL dump for MySQL."""
    export_dump(spark, options.warehouse, options.dump)


def _import(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the eight tables from a SQL dump."""
    release = import_dump(spark, options.dump, options.warehouse, options.source_id)
    load_summary(spark, release).show()


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Sync the star schema to a relational database."""
    inventory_df = jdbc_publish(
        spark,
        options.warehouse,
        options.url,
        _get_db_credentials(),
        strict=options.strict,
    )
    inventory_df.groupBy("table_name").sum("row_count").orderBy("table_name").show(
        truncate=False
    )


def _national(spark: SparkSession, options: Namespace) -> None:
    """Publish totals across all sources to a database that enforces every constraint."""
    totals_df = national_star(
        spark, options.warehouse, options.url, _get_db_credentials(), options.output
    )
    totals_df.groupBy("subject").count().orderBy("subject").show()


def _get_db_credentials() -> dict[str, str]:
    return {
        key: os.environ[env_var]
        for env_var, key in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List the folders that recent releases no longer reference. Nothing is deleted."""
    for folder in TableStore(spark, options.warehouse).unused_folders(options.releases):
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a query, a job or a stream by name."""
    _save_or_show(
        all_queries()[options.name](spark, options.data, **_query_options(options)),
        options,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against a snapshot of the warehouse."""
    tables = open_tables(spark, options.warehouse)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    register_views(tables)
    _save_or_show(spark.sql(options.statement), options)


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show(options.rows, truncate=60)


def _query_options(options: Namespace) -> dict[str, str]:
    return {
        name: value for name in ("output", "every") if (value := getattr(options, name))
    }


def _get_usage_error(options: Namespace) -> str | None:
    """Return an error message if the combination of options is invalid, otherwise None."""
    if (
        options.run is _load
        and options.input == "staged"
        and (options.dry_run or options.realign)
    ):
        return "--dry-run and --realign apply to sheets; preview staged rows with: query load_diff"
    if options.run is _load and not (options.warehouse or options.dry_run):
        return "give a warehouse, or --dry-run"
    if options.run is _unused and options.releases < 1:
        return "at least one release must stay"
    if options.run is _query:
        query_params = inspect.signature(all_queries()[options.name]).parameters
        if unsupported := [
            f"--{name}" for name in _query_options(options) if name not in query_params
        ]:
            return f"{options.name} does not take {' or '.join(unsupported)}"
    return None


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidygrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for arg_name in positionals:
            command_parser.add_argument(arg_name, help=_LOCATION_HELP[arg_name])
        return command_parser

    create_parser = add_command("create", _create, "warehouse")
    load_parser = add_command("load", _load, "data")
    load_parser.add_argument("warehouse", nargs="?", help=_LOCATION_HELP["warehouse"])
    load_parser.add_argument(
        "--input",
        choices=("workbooks", "cells", "staged"),
        default="workbooks",
        help=".xlsx files or a workbooks table (default), sheet_cells, or staged_rows",
    )
    load_parser.add_argument(
        "--dry-run", action="store_true", help="check and summarise only"
    )
    load_parser.add_argument(
        "--realign", action="store_true", help="move shifted tables back first"
    )
    for subparser in (create_parser, load_parser):
        subparser.add_argument(
            "--drop-existing", action="store_true", help="start from empty tables"
        )

    add_command("merge", _merge, "data", "warehouse")
    add_command("clone", _clone, "data", "warehouse")
    add_command("repair", _repair, "warehouse")
    add_command("consolidate", _consolidate, "warehouse")
    add_command("backup", _backup, "warehouse", "backup")
    add_command("restore", _restore, "backup", "warehouse")
    add_command("export", _export, "warehouse", "dump")
    import_parser = add_command("import", _import, "dump", "warehouse")
    import_parser.add_argument(
        "--source-id", type=int, default=0, help="for facts that name no source"
    )
    publish_parser = add_command("publish", _publish, "warehouse", "url")
    publish_parser.add_argument(
        "--strict",
        action="store_true",
        help="let the database enforce unique natural keys too",
    )
    national_parser = add_command("national", _national, "warehouse", "url")
    national_parser.add_argument(
        "--output", help="where to publish the table uncounted_facts"
    )
    unused_parser = add_command("unused", _unused, "warehouse")
    unused_parser.add_argument(
        "--releases", type=int, default=3, help="how many releases must stay whole"
    )

    subparsers.add_parser("list", help="Name the queries.").set_defaults(run=None)
    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="see: list"
    )
    query_parser.add_argument("data", help=_LOCATION_HELP["data"])
    query_parser.add_argument(
        "--output", help="where a job that writes publishes its tables"
    )
    query_parser.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '1 minute'"
    )
    for subparser in (query_parser, add_command("sql", _sql, "warehouse", "statement")):
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print otherwise"
        )
    return parser
