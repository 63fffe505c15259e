"""Diagnostics on how each sheet was parsed, for tracing an unexpected value back to its cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import is_numeric
from tidygrid.model.inputs import POSITION_KEYS
from tidygrid.operators.layouts import (
    CAPACITY_BY_REGION_LAYOUT,
    DATA_ROW,
    LAYOUTS_WITH_HEADERS,
    HEADER_ROW,
    SALES_LAYOUT,
)
from tidygrid.operators.readings import build_sheet_rows, with_technology
from tidygrid.operators.reshape import PANEL_KEYS, cell_at, forward_fill, unpivot_rows
from tidygrid.sources.tables import DataSource, open_tables, read_cells, read_vocabulary

_YEAR_ROW_SQL = "if(own_year IS NULL, NULL, row_no)"


def sheet_headers(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every cell parsed as a header, with its resolved technology.

    An unknown header is harmless until a number appears below it; this report surfaces it earlier.
    """
    tables = open_tables(spark, data)
    header_rows_df = build_sheet_rows(read_cells(tables), LAYOUTS_WITH_HEADERS).where(
        F.col("role") == HEADER_ROW
    )
    headers_df = (
        unpivot_rows(header_rows_df)
        .where("col_no > panel")
        .selectExpr(
            *POSITION_KEYS,
            "source_id",
            "layout",
            "cell_value AS header",
            "header_keys[col_no - panel] AS header_key",
        )
    )
    resolved_df = with_technology(headers_df, read_vocabulary(spark, tables))
    return resolved_df.select(*headers_df.columns, "tecnologia")


def carried_years(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each monthly sales row with its forward-filled year and the row that supplied it.

    `ignored_label` is a closer value in the year column that is not a valid year, such as '2018*'.
    The affected months are assigned to the previous year and overwrite its values.
    """
    nearest_stub = forward_fill(
        F.when(F.isnotnull("stub"), F.struct("own_year", "stub.cell_value"))
    )
    return (
        build_sheet_rows(read_cells(open_tables(spark, data)), [SALES_LAYOUT])
        .withColumns(
            {
                "year_row_no": forward_fill(F.expr(_YEAR_ROW_SQL)),
                "nearest": nearest_stub,
            }
        )
        .where("mes IS NOT NULL")
        .selectExpr(
            "file_seq",
            "sheet_no",
            "row_no",
            "source_id",
            "mes",
            "last_year AS anio",
            "year_row_no",
            "if(nearest.own_year IS NULL, nearest.cell_value, NULL) AS ignored_label",
        )
    )


def region_blocks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each yearly block of the regional sheets, with its panel and range of region rows."""
    region_row_no = F.when(F.col("role") == DATA_ROW, F.col("row_no"))
    return (
        build_sheet_rows(
            read_cells(open_tables(spark, data)), [CAPACITY_BY_REGION_LAYOUT]
        )
        .withColumn("header_row_no", forward_fill(F.expr(_YEAR_ROW_SQL)))
        .where("header_row_no IS NOT NULL")
        .groupBy(*PANEL_KEYS, "header_row_no", F.col("last_year").alias("anio"))
        .agg(
            F.count(region_row_no).alias("regions"),
            F.min(region_row_no).alias("first_row_no"),
            F.max(region_row_no).alias("last_row_no"),
        )
        .select(
            "file_seq",
            "sheet_no",
            "panel",
            "header_row_no",
            "source_id",
            "anio",
            "regions",
            "first_row_no",
            "last_row_no",
        )
    )


def total_fallbacks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count totals used in place of missing details and totals suppressed, per sales file and year."""
    total_cell = cell_at(SALES_LAYOUT.total_column)
    return (
        build_sheet_rows(read_cells(open_tables(spark, data)), [SALES_LAYOUT])
        .where(
            (F.col("role") == DATA_ROW)
            & is_numeric(total_cell["kind"], total_cell["cell_value"])
        )
        .groupBy("file_seq", "source_id", F.col("last_year").alias("anio"))
        .agg(
            F.expr("count_if(NOT has_detail) AS totals_used"),
            F.expr("count_if(has_detail) AS totals_suppressed"),
        )
    )


def dropped_rows(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return sheet rows that contain numbers but produce no readings, with the reason.

    Dropping subtotals is intended. Losing a year such as '2018*' or a month such as 'Sep' is not.
    """
    sheet_rows_df = build_sheet_rows(read_cells(open_tables(spark, data)))
    is_month_cell = (F.col("layout") == SALES_LAYOUT.name) & (
        F.col("col_no") == SALES_LAYOUT.month_column
    )
    return (
        unpivot_rows(sheet_rows_df.where(~F.col("role").isin(DATA_ROW, HEADER_ROW)))
        .where(
            (F.col("col_no") > F.col("panel"))
            & ~is_month_cell
            & is_numeric("kind", "cell_value")
        )
        .groupBy(
            "file_seq",
            "sheet_no",
            "panel",
            "row_no",
            "source_id",
            "layout",
            F.col("role").alias("reason"),
            F.col("stub.cell_value").alias("first_cell"),
        )
        .agg(F.count("*").alias("numbers"))
    )
