"""Back up and restore the eight tables as they are, including ids and invalid rows."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidygrid.errors import IncompleteBackupError
from tidygrid.model.star import TABLES
from tidygrid.operators import union_all
from tidygrid.session import run_concurrently
from tidygrid.sources import files
from tidygrid.sources.store import Snapshot, TableStore
from tidygrid.sources.tables import DataSource, Tables, open_tables

_TABLE_NAMES = [table.name for table in TABLES]


def back_up_warehouse(
    spark: SparkSession, data: DataSource, backup_path: str
) -> Snapshot:
    """Copy a warehouse snapshot to a self-contained backup directory.

    The manifest of schemas and fingerprints is written last, so an interrupted backup has none.
    """
    tables = open_tables(spark, data)
    source_dfs = {name: tables[name] for name in _TABLE_NAMES}
    store = TableStore(spark, backup_path)
    written, source_fingerprints = run_concurrently(
        spark, lambda: store.write_all(source_dfs), lambda: fingerprints(source_dfs)
    )
    return store.publish(written, job="backup", fingerprints=source_fingerprints)


def restore(spark: SparkSession, backup_path: str, warehouse_path: str) -> Snapshot:
    """Replace the warehouse tables with those from a backup, recreating any that are missing.

    Restored rows are read back and verified against the original fingerprints. If a table is
    missing from the backup or differs, raises `IncompleteBackupError` and leaves the warehouse
    unchanged.
    """
    backup = TableStore(spark, backup_path).latest()
    expected = backup.notes.get("fingerprints", {})
    if missing := [
        name
        for name in _TABLE_NAMES
        if name not in expected or _has_missing_files(backup, name)
    ]:
        raise IncompleteBackupError(
            f"The backup in {backup_path} lacks {', '.join(missing)}."
        )
    store = TableStore(spark, warehouse_path)
    base = store.latest()
    written = store.write_all({name: backup[name] for name in _TABLE_NAMES})
    actual = fingerprints({name: table.read(spark) for name, table in written.items()})
    if mismatched := [name for name in _TABLE_NAMES if actual[name] != expected[name]]:
        raise IncompleteBackupError(
            f"In {backup_path}, the rows of {', '.join(mismatched)} have changed."
        )
    return store.publish(written, base, job="restore")


def _has_missing_files(backup: Snapshot, table_name: str) -> bool:
    return not all(
        files.list_names(backup.spark, path)
        for path in backup.stored(table_name).parts.values()
    )


def fingerprints(tables: Tables) -> dict[str, str]:
    """Return each table's row count and order-independent checksum of all values, as a string."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hashes_df = union_all(
        df.select(
            F.lit(name).alias("name"),
            F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias("hash"),
        )
        for name, df in tables.items()
    )
    summary = F.expr(
        "concat(count(*), ' rows, checksum ', sum(CAST(hash AS DECIMAL(28, 0))))"
    )
    return dict.fromkeys(tables, "0 rows") | dict(
        hashes_df.groupBy("name").agg(summary).collect()
    )
