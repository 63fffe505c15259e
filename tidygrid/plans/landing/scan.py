"""Parse landed workbooks into the cell table."""

from pyspark.sql import DataFrame, SparkSession

from tidygrid.model.inputs import POSITION_KEYS
from tidygrid.sources.store import Snapshot, TableStore
from tidygrid.sources.tables import DataSource, open_tables
from tidygrid.sources.workbooks import read_workbooks, write_cells


def scan_workbooks(workbooks: DataFrame, store: TableStore) -> Snapshot:
    """Publish `sheet_cells`, `scanned_workbooks` and `unreadable_workbooks`."""
    scanned = write_cells(workbooks, store)
    tables = {
        "sheet_cells": scanned.cells,
        "scanned_workbooks": scanned.readable,
        "unreadable_workbooks": scanned.unreadable,
    }
    return store.publish(tables, job="scan")


def workbook_scan(
    spark: SparkSession, data: DataSource, output: str | None = None
) -> DataFrame:
    """Return the non-blank cells of all readable workbooks and quarantine unreadable files.

    `data` either contains a `workbooks` table or is a directory of .xlsx files.
    """
    workbooks = read_workbooks(spark, open_tables(spark, data))
    cells = scan_workbooks(workbooks, TableStore(spark, output))["sheet_cells"]
    return cells.select(*POSITION_KEYS, "source_id", "layout", "kind", "cell_value")
