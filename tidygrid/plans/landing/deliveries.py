"""Audit source deliveries for missing inputs, duplicate workbooks and changes between versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidygrid.functions.numbers import sum_or_zero
from tidygrid.model.inputs import FILE_KEYS
from tidygrid.operators import union_all, windows
from tidygrid.operators.dedupe import (
    CHANGE_TYPES,
    change_count_aggs,
    pair_old_and_new_values,
)
from tidygrid.operators.facts import union_facts
from tidygrid.operators.layouts import LAYOUT_NAMES, missing_layouts_agg
from tidygrid.operators.readings import extract_readings, position_in_file
from tidygrid.sources.scratch import Scratch
from tidygrid.sources.tables import DataSource, open_tables, read_cells, read_vocabulary

_MEASURE_KEYS = ("fecha", "sistema", "item", "region")


def missing_inputs(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the required workbooks that each known source has not delivered.

    A source is known if it appears in the cells, landed files or stored facts. A landed file
    counts as delivered if its content is not null, even if it is unreadable.
    """
    tables = open_tables(spark, data)
    delivered_layout = "if(content IS NULL, NULL, layout) AS layout"
    source_layouts = [
        tables["sheet_cells"].selectExpr("source_id", "layout", "false AS stored"),
        tables["workbooks"].selectExpr(
            "source_id", delivered_layout, "false AS stored"
        ),
        union_facts(tables).selectExpr("source_id", "NULL AS layout", "true AS stored"),
    ]
    return (
        union_all(source_layouts)
        .groupBy("source_id")
        .agg(
            missing_layouts_agg().alias("absent"),
            F.bool_or("stored").alias("has_stored_facts"),
        )
        .select("source_id", F.explode("absent").alias("layout"), "has_stored_facts")
    )


def duplicate_workbooks(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return files whose cells are identical to those of an earlier file from any source."""
    digests = Scratch(spark).keep(
        compute_content_digests(read_cells(open_tables(spark, data)))
    )
    grouped = windows.with_window_columns(
        digests,
        ["digest", "cells"],
        ["file_seq"],
        original_file_seq=windows.group_aggregate(F.min, "file_seq"),
        copies=windows.group_size(),
    )
    return grouped.where("file_seq > original_file_seq").select(
        "file_seq", "original_file_seq", "copies", "cells"
    )


def compute_content_digests(cells: DataFrame) -> DataFrame:
    """Compute the count of distinct non-blank `cells` and their 240-bit `digest` per file_seq.

    Each sheet row's position and cells are hashed with SHA-256. Row hashes are combined with XOR,
    which is order-independent and avoids holding a whole file in memory.
    """
    content = F.sort_array(F.collect_set(F.struct("col_no", "kind", "cell_value")))
    serialized = F.expr(
        """concat_ws(':', sheet_no, row_no, transform(content, cell -> concat_ws(':',
            cell.col_no, cell.kind, octet_length(cell.cell_value), cell.cell_value)))"""
    )
    chunks = [
        F.conv(F.substring("hash", pos, 15), 16, 10).cast("bigint")
        for pos in (1, 16, 31, 46)
    ]
    return (
        cells.where("cell_value IS NOT NULL")
        .groupBy("file_seq", "sheet_no", "row_no")
        .agg(content.alias("content"))
        .select(
            "file_seq",
            F.sha2(serialized, 256).alias("hash"),
            F.size("content").alias("cells"),
        )
        .groupBy("file_seq")
        .agg(
            F.array(*map(F.bit_xor, chunks)).alias("digest"),
            F.sum("cells").alias("cells"),
        )
    )


def edition_changes(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the added, removed, changed and unchanged measures in each workbook version.

    Each measure is emitted as the new value for its own version and as the old value for the next,
    so all versions are compared in parallel even when a source has many of them.
    """
    tables = open_tables(spark, data)
    versions = _get_adjacent_versions(tables["sheet_cells"])
    readings = extract_readings(read_cells(tables), read_vocabulary(spark, tables))
    stack_expr = """stack(2,
        if(previous_file_seq IS NULL, NULL, file_seq), true,
        next_file_seq, false) AS (file_seq, is_new)"""
    comparison_rows = (
        readings.where("reason IS NULL")
        .withColumn("seq", position_in_file())
        .join(versions, list(FILE_KEYS))
        .selectExpr("source_id", "layout", *_MEASURE_KEYS, "medida", "seq", stack_expr)
        .where("file_seq IS NOT NULL")
    )
    changes = (
        pair_old_and_new_values(comparison_rows, [*FILE_KEYS, *_MEASURE_KEYS])
        .groupBy(*FILE_KEYS)
        .agg(
            *change_count_aggs(),
            sum_or_zero(F.col("new") - F.col("old")).alias("net_change")
        )
    )
    metric_columns = [*CHANGE_TYPES, "net_change"]
    return (
        versions.where("previous_file_seq IS NOT NULL")
        .join(changes, list(FILE_KEYS), "left")
        .fillna(0, metric_columns)
        .select("source_id", "layout", "file_seq", "previous_file_seq", *metric_columns)
    )


def _get_adjacent_versions(cells: DataFrame) -> DataFrame:
    """Return each file with the previous and next file_seq for the same source and layout."""
    files = (
        cells.where(F.col("layout").isin(LAYOUT_NAMES)).select(*FILE_KEYS).distinct()
    )
    return windows.with_window_columns(
        Scratch(cells.sparkSession).keep(files),
        ["source_id", "layout"],
        ["file_seq"],
        previous_file_seq=windows.lag("file_seq"),
        next_file_seq=windows.lead("file_seq"),
    )
