"""Create the eight tables of the star schema."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from tidygrid.model.star import TABLES, Table
from tidygrid.sources.store import Snapshot, StoredTable, TableStore
from tidygrid.sources.tables import Tables


def create_warehouse(
    spark: SparkSession, location: str, *, drop_existing: bool = False
) -> Snapshot:
    """Create any missing tables at `location` as empty tables, leaving existing ones untouched.

    With `drop_existing`, all eight are recreated empty, so the next load assigns ids from 1.
    """
    warehouse = TableStore(spark, location)
    base = warehouse.latest()
    empty_tables = {
        name: table.read(spark)
        for name, table in _get_tables_to_create(base, drop_existing).items()
    }
    return (
        warehouse.publish(warehouse.write_all(empty_tables), base, job="create")
        if empty_tables
        else base
    )


def plan_initial_release(
    snapshot: Snapshot, *, drop_existing: bool = False
) -> Snapshot:
    """Return a snapshot with the tables `create_warehouse` would produce, without publishing it.

    Loads start from this snapshot so that readers see drop, create and load as one atomic change.
    """
    return replace(
        snapshot,
        tables={**snapshot.tables, **_get_tables_to_create(snapshot, drop_existing)},
    )


def _get_tables_to_create(
    snapshot: Snapshot, drop_existing: bool
) -> dict[str, StoredTable]:
    tables_to_create = [
        table for table in TABLES if drop_existing or table.name not in snapshot
    ]
    return {table.name: StoredTable(table.schema) for table in tables_to_create}


def open_working_copy(
    spark: SparkSession,
    tables: Tables,
    location: str | None,
    tables_to_copy: Sequence[Table] = TABLES,
) -> TableStore:
    """Open the warehouse at `location`, seeding it with the star tables in `tables` if it is new.

    Stored files are immutable, so cloning a snapshot shares its files without copying any data.
    """
    warehouse = TableStore(spark, location)
    base = warehouse.latest()
    names = [table.name for table in tables_to_copy if table.name in tables]
    if names and not any(table.name in base for table in TABLES):
        if isinstance(tables, Snapshot):
            copies = {name: tables.stored(name) for name in names}
        else:
            copies = warehouse.write_all({name: tables[name] for name in names})
        warehouse.publish(copies, base, job="copy")
    return warehouse
