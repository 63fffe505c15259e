"""Extract readings from sheet cells: numeric values with their date, grid, item and region.

A load must also track which files exist, including those with no readings. With `receipts=True`,
the same scan emits *receipts*: marker rows with no cell data, at least one per file.
"""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidygrid.functions.numbers import (
    amount,
    as_measure,
    is_numeric,
    number_text,
    range_violation,
    parse_year,
)
from tidygrid.functions.text import header_key, trimmed
from tidygrid.model.inputs import POSITION_KEYS
from tidygrid.operators.layouts import (
    DATA_ROW,
    LAYOUTS,
    Layout,
    per_layout,
    with_layout_no,
)
from tidygrid.operators.lookups import broadcast_if_small
from tidygrid.operators.reshape import (
    cell_at,
    forward_fill,
    group_cells_by_row,
    opens_panel,
    unpivot_rows,
    row_values_array,
)

# Radixes for encoding cell positions: larger than any layout's column span and any row number.
_COLUMN_RADIX = 2**10
_ROW_RADIX = 2**31

# Upper bound on encoded positions in a file's first 44 sheets; no layout reads further.
_MAX_POSITION = 10**17 - 1

# Replacement values for irrelevant cells, so the scan deduplicates them to one cell per file.
_PLACEHOLDER_CELL = {
    "sheet_no": -1,
    "row_no": -1,
    "col_no": -1,
    "kind": "",
    "cell_value": "",
}


def is_receipt() -> Column:
    return F.isnull("col_no")


def build_sheet_rows(
    cells_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, receipts: bool = False
) -> DataFrame:
    """Group cells into panel rows, each with its `role` and forward-filled year and headers.

    `stub` is the row's first cell. `headers` and `header_keys` have one element per panel column.
    """
    by_layout = partial(per_layout, layouts)
    is_covered = reduce(operator.or_, (layout.covers() for layout in layouts))
    layout_cells_df = with_layout_no(cells_df, layouts)
    panel = by_layout(lambda layout: layout.panel())
    if receipts:
        placeholder_cols = {
            name: F.expr(f"if(panel IS NULL, {value!r}, {name})")
            for name, value in _PLACEHOLDER_CELL.items()
        }
        is_relevant = is_covered & F.isnotnull("cell_value")
        panel_cells_df = layout_cells_df.withColumn(
            "panel", F.when(is_relevant, panel)
        ).withColumns(placeholder_cols)
    else:
        panel_cells_df = layout_cells_df.withColumn("panel", panel).where(
            is_covered & F.isnotnull("panel")
        )
    max_width = max(layout.width for layout in layouts)
    header_values = F.when(
        by_layout(lambda layout: layout.is_header()).cast("boolean"),
        row_values_array(max_width),
    )
    return (
        group_cells_by_row(panel_cells_df)
        .withColumn("stub", cell_at("panel"))
        .withColumn("stub_number", number_text("stub.kind", "stub.cell_value"))
        .withColumn("own_year", parse_year("stub_number"))
        .withColumn("headers", header_values)
        .withColumn("header_keys", F.transform("headers", header_key))
        .withColumns(
            {
                "last_year": forward_fill("own_year"),
                "headers": forward_fill("headers"),
                "header_keys": forward_fill("header_keys"),
                "opens_panel": opens_panel(),
            }
        )
        .withColumns(
            {
                "layout": by_layout(lambda layout: layout.name),
                "label": F.when(
                    F.col("stub.kind") == "text", trimmed("stub.cell_value")
                ),
                "mes": by_layout(lambda layout: layout.month()).cast("int"),
                "has_detail": by_layout(lambda layout: layout.has_detail()).cast(
                    "boolean"
                ),
            }
        )
        .withColumn("role", by_layout(lambda layout: layout.role()))
    )


def extract_measure_cells(
    cells_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, receipts: bool = False
) -> DataFrame:
    """Return every non-blank cell in a measure position, numeric or not."""
    by_layout = partial(per_layout, layouts)
    row_attributes = {
        "subject": by_layout(lambda layout: layout.subject),
        "fecha": by_layout(lambda layout: layout.period()),
        "region": by_layout(lambda layout: layout.region()).cast("string"),
        "nivel_geografico": by_layout(lambda layout: layout.level).cast("string"),
    }
    sheet_rows_df = build_sheet_rows(cells_df, layouts, receipts).withColumns(
        row_attributes
    )
    # As a column or filter, Spark would duplicate this expression and evaluate `role` repeatedly.
    data_cells_sql = f"if(role = '{DATA_ROW}', cells, array())"
    if receipts:
        data_cells_sql = (
            f"if(opens_panel, {data_cells_sql} || array(NULL), {data_cells_sql})"
        )
    return (
        unpivot_rows(sheet_rows_df, F.expr(data_cells_sql))
        .where(by_layout(lambda layout: layout.is_measure()) | is_receipt())
        .select(
            *POSITION_KEYS,
            "panel",
            "source_id",
            "layout",
            "layout_no",
            "kind",
            "cell_value",
            *row_attributes,
            by_layout(lambda layout: layout.system()).alias("sistema"),
            by_layout(lambda layout: layout.client()).cast("string").alias("client"),
            F.expr("get(headers, col_no - panel) AS header"),
            F.expr("get(header_keys, col_no - panel) AS header_key"),
        )
    )


def extract_numeric_cells(
    cells_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS, receipts: bool = False
) -> DataFrame:
    """Return numeric measure cells. Zeros are kept; values such as '-' or '1,5' are dropped."""
    measures_df = extract_measure_cells(cells_df, layouts, receipts)
    return measures_df.where(is_numeric("kind", "cell_value") | is_receipt())


def with_technology(df: DataFrame, vocabulary_df: DataFrame) -> DataFrame:
    """Add `tecnologia` by looking up `header_key` in the vocabulary's aliases; null if unknown."""
    aliases_df = vocabulary_df.where("topic = 'alias'").selectExpr(
        "term AS header_key", "meaning AS tecnologia"
    )
    return df.join(broadcast_if_small(aliases_df), "header_key", "left")


def extract_readings(
    cells_df: DataFrame,
    vocabulary_df: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    receipts: bool = False,
) -> DataFrame:
    """Return numeric measure cells with their `item` and either a `medida` or a rejection `reason`.

    Rejected readings stay in the result, so that a caller can report all of them at once.
    """
    item = F.coalesce("client", "tecnologia")
    is_unknown = item.isNull() & ~is_receipt()
    reason = F.when(is_unknown, "unknown_technology").otherwise(
        range_violation("amount")
    )
    numeric_df = (
        extract_numeric_cells(cells_df, layouts, receipts)
        .withColumn("number", trimmed("cell_value"))
        .withColumn("amount", amount("number"))
    )
    return (
        with_technology(numeric_df, vocabulary_df)
        .withColumns({"item": item, "reason": reason, "medida": as_measure("amount")})
        .drop("client", "tecnologia", "number", "amount")
    )


def position_in_file() -> Column:
    """Return a numeric sort key that orders a file's readings by sheet, panel, row and column."""
    return F.expr(
        f"((sheet_no * {_COLUMN_RADIX}L + panel) * {_ROW_RADIX} + row_no) * {_COLUMN_RADIX} + col_no"
    )


def extraction_order() -> Column:
    """Return a sort key that orders a source's readings by layout, file_seq and `position_in_file`.

    The key is a single decimal, exact for every file_seq. This allows hash aggregation, whereas a
    struct would force Spark to sort all readings.
    """
    file_order = F.expr(f"CAST(layout_no * {2**64}BD + file_seq AS DECIMAL(20, 0))")
    return file_order * F.expr(f"{_MAX_POSITION}BD") + position_in_file()
