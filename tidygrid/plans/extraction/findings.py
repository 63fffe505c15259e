"""Reports on data that extraction rejects, skips or overwrites, so providers can fix their sheets."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidygrid.functions.numbers import amount, as_total, is_numeric, number_text, total
from tidygrid.model.inputs import FILE_KEYS, MEASURE_TYPE, POSITION_KEYS
from tidygrid.operators.layouts import (
    LAYOUTS_WITH_HEADERS,
    LAYOUTS,
    Layout,
    per_layout,
    with_layout_no,
)
from tidygrid.operators.readings import (
    extract_readings,
    extract_measure_cells,
    extract_numeric_cells,
    position_in_file,
    with_technology,
)
from tidygrid.operators.reshape import PANEL_KEYS, group_cells_by_row, unpivot_rows
from tidygrid.plans.extraction.tidy import REJECTED_COLUMNS
from tidygrid.sources.tables import DataSource, open_tables, read_cells, read_vocabulary

# Allowed difference between a printed total and its detail values, which are rounded for display.
TOTAL_TOLERANCE = Decimal("0.01")

# 2^14 registers per sketch: a standard error below 1 percent, in at most 16 KiB.
_HLL_PRECISION_BITS = 14


def rejected_readings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every cell that would fail its source's load, with its position and the reason."""
    tables = open_tables(spark, data)
    readings_df = extract_readings(read_cells(tables), read_vocabulary(spark, tables))
    return readings_df.where("reason IS NOT NULL").select(*REJECTED_COLUMNS)


def skipped_cells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return measure cells silently dropped as non-numeric, flagging those with a decimal comma."""
    normalized_value = F.translate("cell_value", ",", ".")
    return (
        extract_measure_cells(read_cells(open_tables(spark, data)))
        .where(~is_numeric("kind", "cell_value"))
        .select(*POSITION_KEYS, "source_id", "layout", "fecha", "kind", "cell_value")
        .withColumn("decimal_comma", is_numeric("kind", normalized_value))
    )


def header_inventory(spark: SparkSession, data: DataSource) -> DataFrame:
    """List technology headers that have readings, with the resolved technology and usage counts."""
    tables = open_tables(spark, data)
    usage_df = (
        extract_numeric_cells(read_cells(tables), LAYOUTS_WITH_HEADERS)
        .groupBy(*FILE_KEYS, "header_key", "header")
        .count()
        .groupBy("layout", "header_key")
        .agg(
            F.count_distinct("header").alias("spellings"),
            F.count_distinct("source_id").alias("sources"),
            F.count_distinct("file_seq").alias("files"),
            F.sum("count").alias("readings"),
        )
    )
    return with_technology(usage_df, read_vocabulary(spark, tables)).select(
        "layout",
        "header_key",
        "tecnologia",
        "spellings",
        "sources",
        "files",
        "readings",
    )


def overwritten_readings(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find values overwritten within a workbook by duplicate headers or repeated or mistyped years."""
    tables = open_tables(spark, data)
    reading_keys = ("fecha", "sistema", "item", "region")
    dedup_window = Window.partitionBy(*FILE_KEYS, *reading_keys).orderBy(F.desc("seq"))
    latest_cols = {
        f"winner_{c}": F.first(c).over(dedup_window)
        for c in ("row_no", "col_no", "medida")
    }
    return (
        extract_readings(read_cells(tables), read_vocabulary(spark, tables))
        .where("reason IS NULL")
        .withColumn("seq", position_in_file())
        .withColumns({**latest_cols, "place": F.row_number().over(dedup_window)})
        .where("place > 1")
        .select(
            *POSITION_KEYS, "source_id", "layout", *reading_keys, "medida", *latest_cols
        )
    )


def printed_total_check(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find sheet rows whose printed total is not the sum of their details, regardless of label."""
    layouts_with_totals = [
        layout for layout in LAYOUTS if layout.total_column is not None
    ]
    cells_df = read_cells(open_tables(spark, data)).where(
        " OR ".join(map(_totals_range_sql, layouts_with_totals))
    )
    cells_df = with_layout_no(cells_df, layouts_with_totals).withColumn(
        "panel", F.lit(0)
    )
    is_total = F.col("col_no") == per_layout(
        layouts_with_totals, lambda layout: layout.total_column
    )
    value = F.col("value")
    return (
        unpivot_rows(group_cells_by_row(cells_df))
        .withColumn("number", number_text("kind", "cell_value"))
        .withColumn("value", amount("number").try_cast(MEASURE_TYPE.simpleString()))
        .groupBy(*PANEL_KEYS, "row_no")
        .agg(
            F.max(F.when(is_total, value)).alias("printed"),
            total(value, ~is_total).alias("computed"),
            F.count(F.when(~is_total, value)).cast("int").alias("details"),
        )
        .withColumn("difference", as_total(F.col("printed") - F.col("computed")))
        .where(F.abs("difference") > F.lit(TOTAL_TOLERANCE))
        .select(
            "source_id",
            per_layout(layouts_with_totals, lambda layout: layout.name).alias("layout"),
            "file_seq",
            "sheet_no",
            "row_no",
            "printed",
            "computed",
            "details",
            "difference",
        )
    )


def _totals_range_sql(layout: Layout) -> str:
    return f"""(layout = '{layout.name}'
        AND sheet_no IN ({', '.join(map(str, layout.sheets))})
        AND row_no > {layout.header_row}
        AND col_no IN {(*layout.summed_columns, layout.total_column)})"""


def approx_cell_profile(spark: SparkSession, data: DataSource) -> DataFrame:
    """Profile the size and cardinality of each sheet column across workbooks to detect layout drift.

    Distinct counts are HyperLogLog estimates, so the job shuffles sketches instead of cells.
    """
    value_hash = F.when(F.isnotnull("cell_value"), F.xxhash64("cell_value"))
    return (
        open_tables(spark, data)["sheet_cells"]
        .groupBy("layout", "sheet_no", "col_no", "kind")
        .agg(
            F.count("*").alias("cells"),
            F.max(F.length("cell_value")).alias("max_length"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(value_hash, _HLL_PRECISION_BITS)
            ).alias("distinct_values"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("file_seq", _HLL_PRECISION_BITS)
            ).alias("distinct_files"),
        )
    )
