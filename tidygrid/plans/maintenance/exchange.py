"""Export and import the warehouse as MySQL dumps, without a database connection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.errors import IncompleteDumpError
from tidygrid.model.star import DIM_DATE, TABLES, Fact, Table
from tidygrid.operators import union_all
from tidygrid.plans.maintenance.backup import fingerprints
from tidygrid.session import map_concurrently
from tidygrid.sources.dump_reader import DumpReader
from tidygrid.sources.dump_writer import write_dump
from tidygrid.sources.scratch import Scratch, new_scratch_path
from tidygrid.sources.store import UNPARTITIONED, Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import DataSource, open_tables

_TABLE_NAMES = [table.name for table in TABLES]


def export_dump(spark: SparkSession, warehouse: DataSource, dump: str) -> None:
    """Export a warehouse snapshot, including invalid rows, to a new directory of SQL files."""
    write_dump(open_tables(spark, warehouse), dump)


def import_dump(
    spark: SparkSession, dump: str, warehouse_path: str, source_id: int | None = None
) -> Snapshot:
    """Replace the warehouse tables with those from a dump file or an exported directory.

    Schemas come from the dump. If `source_id` is given, tables are cast to the standard warehouse
    schemas, and fact tables without a `source_id` column get that value. If the dump is truncated
    or a row does not match its schema, raises `IncompleteDumpError` and leaves the warehouse
    unchanged.
    """
    store = TableStore(spark, warehouse_path)
    base = store.latest()
    with Scratch(spark) as scratch:
        written = _write_tables(
            DumpReader(spark, dump, _TABLE_NAMES, scratch), store, source_id
        )
    return store.publish(written, base, job="import")


def sql_dump_exchange(
    spark: SparkSession,
    data: DataSource,
    output: str | None = None,
    dump: str | None = None,
) -> DataFrame:
    """Export the warehouse, import the dump into a new one and verify the round trip.

    Returns each row's raw dump text along with its imported source, measure or name.
    """
    tables = open_tables(spark, data)
    dump = dump or new_scratch_path(spark, "dump")
    export_dump(spark, tables, dump)
    reader = DumpReader(spark, dump, _TABLE_NAMES, Scratch(spark))
    store = TableStore(spark, output)
    written = _write_tables(reader, store)
    imported_dfs = {name: table.read(spark) for name, table in written.items()}
    expected, actual = map_concurrently(
        spark,
        lambda dfs: fingerprints({name: dfs[name] for name in _TABLE_NAMES}),
        [tables, imported_dfs],
    )
    if mismatched := [name for name in _TABLE_NAMES if expected[name] != actual[name]]:
        raise IncompleteDumpError(
            f"The rows of {', '.join(mismatched)} have changed in {dump}."
        )
    store.publish(written, job="import")

    row_text_df = union_all(
        reader.typed(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            f"row.{table.id} AS row_id",
            "text AS row_text",
        )
        for table in TABLES
    )
    summary_df = union_all(
        _summarize_rows(table, imported_dfs[table.name]) for table in TABLES
    )
    return row_text_df.join(summary_df, ["table_name", "row_id"])


def _write_tables(
    dump: DumpReader, warehouse: TableStore, source_id: int | None = None
) -> dict[str, StoredTable]:
    def write_table(table: Table) -> tuple[str, StoredTable]:
        df = dump.typed(table.name).select("row.*", "fits")
        if source_id is not None:
            if "source_id" not in df.columns:
                df = df.withColumn("source_id", F.lit(source_id))
            df = df.to(table.schema.toNullable().add("fits", "boolean"))
        written = warehouse.write_parts(table.name, df, "fits")
        if written.without("true").parts:
            malformed_text = dump.typed(table.name).where("NOT fits").first().text
            raise IncompleteDumpError(
                f"A row does not fit {table.name}: {malformed_text[:200]}"
            )
        paths = {UNPARTITIONED: path for path in written.parts.values()}
        return table.name, StoredTable(written.schema.toNullable(), paths)

    return dict(map_concurrently(warehouse.spark, write_table, TABLES))


def _summarize_rows(table: Table, df: DataFrame) -> DataFrame:
    if isinstance(table, Fact):
        summary_exprs = ["source_id", table.measure, "NULL"]
    else:
        summary_exprs = [
            "NULL",
            "NULL",
            "nombre_mes" if table is DIM_DATE else table.label,
        ]
    summary_df = df.selectExpr(f"'{table.name}'", table.id, *summary_exprs)
    return summary_df.toDF("table_name", "row_id", "source_id", "medida", "name")
