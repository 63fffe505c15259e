"""Reshape between the cell table and sheet rows, independent of sheet content.

The largest window partition is one panel of one sheet, which the .xlsx format limits to 1,048,576
rows. Even a source with a third of all files therefore causes no skew here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidygrid.functions import ColumnOrName

# A panel is one table on a sheet. Side-by-side panels are identified by their first column.
PANEL_KEYS = ("file_seq", "sheet_no", "panel", "source_id", "layout_no")


def panel_start_column(first_columns: Sequence[int], width: int) -> Column:
    """Return the first column of the panel containing a cell; null if it is outside all panels."""
    cases = (
        f"WHEN col_no BETWEEN {start} AND {start + width - 1} THEN {start}"
        for start in first_columns
    )
    return F.expr(f"CASE {' '.join(cases)} END")


def group_cells_by_row(cells_df: DataFrame) -> DataFrame:
    """Collect each panel row's non-blank cells into an unordered `cells` array.

    With map-side aggregation, the shuffle carries each row's keys once and no duplicate cells.
    """
    return (
        cells_df.where("cell_value IS NOT NULL")
        .groupBy("file_seq", "sheet_no", "row_no", "panel", "source_id", "layout_no")
        .agg(F.collect_set(F.struct("col_no", "kind", "cell_value")).alias("cells"))
    )


def cell_at(column: int | str) -> Column:
    """Return a grouped row's cell at a column number (int or SQL expression); null if blank."""
    return F.expr(_cell_at_sql(column))


def row_values_array(width: int) -> Column:
    """Return a grouped row's first `width` values in column order, with nulls for blank cells."""
    return F.expr(
        f"transform(sequence(panel, panel + {width - 1}), at -> {_cell_at_sql('at')}.cell_value)"
    )


def _cell_at_sql(column: int | str) -> str:
    return f"get(cells, int(array_position(cells.col_no, {column})) - 1)"


def forward_fill(value: ColumnOrName) -> Column:
    """Return the last non-null value up to and including the current row within its panel."""
    window = (
        Window.partitionBy(*PANEL_KEYS)
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(value, ignorenulls=True).over(window)


def opens_panel() -> Column:
    """Return whether a grouped row is the first in its panel."""
    return F.row_number().over(Window.partitionBy(*PANEL_KEYS).orderBy("row_no")) == 1


def unpivot_rows(df: DataFrame, cells_col: ColumnOrName = "cells") -> DataFrame:
    """Explode `cells_col` into one row per cell, keeping all row-level columns."""
    return df.select("*", F.inline(cells_col))
